"""Edge cases: risk rule boundaries, metric groupings, lenient CSV lines, sketches, sources."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import forecast, metrics, risk, search, sketches
from fleetlens.plans import jobs
from fleetlens.sources import files
from fleetlens.sources.fault_exports import parse_export_lines
from fleetlens.tables import read_fleet_tables, read_table

HEALTH = (
    "pump_id string, model string, service_age_days int, warranty_expiry_date date, warranty_days_remaining int, "
    "total_incidents bigint, total_faults bigint, last_incident_date date, last_fault_date date, avg_vibration double, "
    "avg_flow_rate double, avg_pressure double, avg_chlorine double"
)


def _health(spark, rows):
    return spark.createDataFrame(
        [(f"P{i}", "M", age, None, wd, n, 0, None, None, v, f, None, None) for i, (v, f, age, n, wd) in enumerate(rows)],
        HEALTH,
    )


def test_score_ladder_first_match_and_boundaries(spark):
    cases = [
        # (vibration, flow, age, incidents, days left) -> score, category, action line text
        ((5.51, 50.0, 1401, 0, 1), 95, "HIGH", risk.ACTION_IMMEDIATE),
        ((5.5, 50.0, 1401, 0, 1), 85, "HIGH", risk.ACTION_BEARING),
        ((5.0, 50.0, 1201, 0, 1), 70, "MEDIUM", risk.ACTION_MONITOR),
        ((4.0, 39.9, 1000, 2, 1), 40, "MEDIUM", risk.ACTION_IMPELLER),
        ((None, None, None, 3, None), 75, "HIGH", risk.ACTION_RETIRE),
        ((None, None, None, 2, None), 60, "MEDIUM", risk.ACTION_MONITOR),
        ((3.5, 40.0, 900, 1, 0), 25, "LOW", risk.ACTION_MONITOR),
        ((float("nan"), 50.0, 100, 0, 0), 70, "HIGH", risk.ACTION_IMMEDIATE),
        ((4.0, 42.0, 1200, 1, 0), 55, "MEDIUM", risk.ACTION_MONITOR),
    ]
    got = risk.failure_risk_prediction(_health(spark, [c[0] for c in cases])).orderBy("pump_id").collect()
    got = sorted(got, key=lambda r: int(r.pump_id[1:]))
    for row, (_, score, category, action) in zip(got, cases):
        assert (row.failure_risk_score, row.risk_category, row.recommended_action) == (score, category, action)


def test_high_risk_filter_is_strict(spark):
    rows = [(4.0, 42.0, 1200, 1, 0), (4.01, 50.0, 0, 0, 0), (1.0, 41.9, 0, 0, 0), (1.0, 50.0, 1201, 0, 0), (1.0, 50.0, 0, 2, 0)]
    got = {r.pump_id: r.risk_factor for r in risk.high_risk_pumps(_health(spark, rows)).collect()}
    assert got == {"P1": "ELEVATED_RISK", "P2": "ELEVATED_RISK", "P3": "ELEVATED_RISK", "P4": "ELEVATED_RISK"}
    attention = {r.pump_id for r in risk.pumps_needing_attention(_health(spark, [(1.0, 50.0, 0, 0, 0), (1.0, 50.0, 0, 0, -1)])).collect()}
    assert attention == {"P1"}


def test_metrics_reject_unrelated_grouping(spark, data_root):
    t = read_fleet_tables(spark, f"{data_root}/sf0.001")
    with pytest.raises(ValueError):
        metrics.table_metrics(t, ["avg_vibration"], ["incident_type"])
    with pytest.raises(ValueError):
        metrics.table_metrics(t, ["no such metric"], ["model"])


def test_metric_counts_add_up(spark, data_root):
    t = read_fleet_tables(spark, f"{data_root}/odd")
    by_component = metrics.table_metrics(t, ["fault count"], ["part"])
    assert by_component.agg(F.sum("total_faults")).first()[0] == t.faults.count()
    no_by = metrics.table_metrics(t, ["total_faults"])
    assert no_by.first()[0] == t.faults.count()


def test_lenient_csv_lines(spark):
    # Made-up export lines for the test, covering each dirty-field rule.
    lines = [
        ("f.csv", 1, "fault_history_id,pump_id,fault_code,fault_date,reset_method"),
        ("f.csv", 2, ' FH_1 , PUMP_1 ,FC_001,2024-01-02,"A, ""B"""\r'),
        ("f.csv", 3, "FH_2,N/A,null,,n/a"),
        ("f.csv", 4, "FH_3,PUMP\\,X,FC_002"),
        ("f.csv", 5, "FH_4,PUMP_4,FC_003,2024-02-30,X"),
        ("f.csv", 6, "FH_5,PUMP_5,FC_003,03/04/2024,X,EXTRA"),
        ("f.csv", 7, ""),
        ("f.csv", 8, "FH_6,PUMP_6,FC_004,2024-03-04,X,EXTRA"),
    ]
    df = spark.createDataFrame(
        [(f, n, line, dt.datetime(2024, 1, 1)) for f, n, line in lines],
        "file_name string, line_number int, line string, file_modified timestamp_ntz",
    )
    good, bad = parse_export_lines(df)
    rows = {r.line_number: r for r in good.collect()}
    assert (rows[2].fault_history_id, rows[2].pump_id, rows[2].reset_method) == ("FH_1", "PUMP_1", 'A, "B"')
    assert rows[2].fault_date == dt.date(2024, 1, 2)
    assert (rows[3].pump_id, rows[3].fault_code, rows[3].fault_date, rows[3].reset_method) == (None, None, None, None)
    assert (rows[4].pump_id, rows[4].fault_code, rows[4].fault_date) == ("PUMP,X", "FC_002", None)
    assert rows[8].reset_method == "X"
    assert sorted(r.line_number for r in bad.collect()) == [5, 6]
    assert set(rows) == {2, 3, 4, 8}


def test_percentiles_are_within_one_percent_of_rank(spark, data_root):
    t = read_fleet_tables(spark, f"{data_root}/sf0.1")
    got = {r.model: r for r in sketches.vibration_percentiles_by_model(t.telemetry, t.assets).collect()}
    models = t.assets.select("pump_id", "model").distinct()
    values = (
        t.telemetry.where(F.col("pump_vibration_rms").isNotNull() & ~F.isnan("pump_vibration_rms"))
        .join(models, "pump_id", "left")
        .groupBy("model")
        .agg(F.sort_array(F.collect_list("pump_vibration_rms")).alias("v"))
        .collect()
    )
    for row in values:
        v, r = row.v, got[row.model]
        assert r.readings == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * len(v))
            lo = v.index(est) + 1
            hi = len(v) - v[::-1].index(est)
            assert lo - 0.01 * len(v) <= exact_rank <= hi + 0.01 * len(v)


def test_daily_pumps_within_three_percent(spark, data_root):
    tel = read_table(spark, f"{data_root}/sf0.1", "pump_telemetry")
    exact = {
        r.d: (r.n, r.rows)
        for r in tel.groupBy(F.to_date("timestamp").alias("d"))
        .agg(F.count_distinct("pump_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    for r in sketches.daily_reporting_pumps(tel).collect():
        n, rows = exact[r.reading_date]
        assert r.rows == rows
        assert abs(r.pumps - n) <= 0.03 * n


def test_csv_and_text_sources_round_trip(spark, data_root, scratch_dir):
    assets = read_table(spark, f"{data_root}/sf0.001", "asset_master")
    out = os.path.join(scratch_dir, "assets_csv")
    assets.write.option("header", True).csv(out)
    back = files.load_csv(spark, out, assets.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, assets.collect()), key=repr)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Made-up report files for the test, one of them empty.
    for name, text in (("MSR_1_PUMP_000000001.txt", "Pump ID: PUMP_000000001\r\nline"), ("empty.txt", "")):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    texts = {os.path.basename(r.path): r for r in files.read_text_files(spark, landing).collect()}
    assert texts["empty.txt"].content == ""
    assert texts["MSR_1_PUMP_000000001.txt"].content.endswith("line")
    listing = {os.path.basename(r.path): r.length for r in files.list_files(spark, landing).collect()}
    assert listing == {"MSR_1_PUMP_000000001.txt": 29, "empty.txt": 0}


def test_load_fleet_tables_counts(spark, data_root, scratch_dir):
    got = {r.table_name: r.row_count for r in jobs.load_fleet_tables(spark, f"{data_root}/odd", scratch_dir).collect()}
    assert got["PUMP_TELEMETRY"] == read_table(spark, f"{data_root}/odd", "pump_telemetry").count()
    assert got["MAINTENANCE_REPORTS"] == read_table(spark, f"{data_root}/odd", "report_files").count()
    assert len(got) == 6


def test_vectors_of_reports_keep_rare_words(spark):
    texts = {"a": "seal leak", "b": "seal leak corrosion", "c": "seal worn", "d": ""}
    reports = spark.createDataFrame([(k, None, None, t) for k, t in texts.items()], "file_name string, pump_id string, incident_id string, content string")
    found = [{r.file_name: r.vector for r in search.embed_reports(reports.repartition(n)).collect()} for n in (1, 3)]
    assert found[0] == found[1] and found[0].keys() == texts.keys()
    assert search.embed_reports(reports.limit(0)).count() == 0
    # The word that occurs once tells b from a, and weighs more than the one they share.
    rare = set(found[0]["b"].indices) - set(found[0]["a"].indices)
    assert len(rare) == 1 and found[0]["b"][int(rare.pop())] == max(found[0]["b"].values)


def test_forecast_is_evaluated_on_held_out_days(spark, data_root):
    out = jobs.failure_forecast_model(spark, f"{data_root}/sf0.01").collect()
    assert out and all(0.0 <= r.incident_probability <= 1.0 for r in out)
    auc = out[0].holdout_auc
    # Held-out days carry real signal: recent incidents and age predict the next ones.
    assert auc is not None and 0.6 < auc <= 1.0
    assert len({r.pump_id for r in out}) == len(out)


def test_forecast_scores_every_pump_on_one_day(spark, data_root):
    t = read_fleet_tables(spark, f"{data_root}/sf0.01")
    assets = t.assets.union(t.assets.limit(1).withColumn("pump_id", F.lit("SILENT")))
    quiet = assets.where("pump_id != 'SILENT'").select(F.min("pump_id")).first()[0]
    telemetry = t.telemetry.where((F.col("pump_id") != quiet) | (F.col("timestamp") < "2024-10-01"))
    out = forecast.failure_forecast(telemetry, assets, t.incidents).predictions.collect()
    assert {r.pump_id for r in assets.collect()} <= {r.pump_id for r in out} and len({r.pump_id for r in out}) == len(out)
    assert {r.day for r in out} == {dt.date(2024, 12, 31)} and all(0 < r.incident_probability < 1 for r in out)


def test_lenient_csv_files_into_a_schema(spark, scratch_dir):
    from fleetlens import schemas
    from fleetlens.sources.fault_exports import load_csv_lenient

    # Made-up asset file for the test: padded fields, null tokens, a short row, a bad number.
    text = (
        "pump_id,model,latitude,longitude,warranty_expiry_date,service_age_days\n"
        " PUMP_1 , M1 ,40.5,-70.25,2025-01-31,120\n"
        "PUMP_2,NULL,n/a,,2025-02-30,\n"
        "PUMP_3,M3\n"
        "PUMP_4,M4,north,1.0,2025-01-01,5\n"
    )
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "assets.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows, bad = load_csv_lenient(spark, folder, schemas.ASSET_MASTER)
    got = {r.pump_id: r for r in rows.collect()}
    assert got["PUMP_1"].model == "M1" and got["PUMP_1"].longitude == -70.25 and got["PUMP_1"].service_age_days == 120
    assert got["PUMP_3"].latitude is None and set(got) == {"PUMP_1", "PUMP_3"}
    assert sorted(r.line_number for r in bad.collect()) == [3, 5]


def test_saved_queries_run_over_registered_views(spark, data_root):
    from fleetlens.plans import views

    t = read_fleet_tables(spark, f"{data_root}/sf0.001")
    views.register_views(spark, t, read_table(spark, f"{data_root}/sf0.001", "report_files"), "2024-11-30")
    for row in views.sample_queries(spark).collect():
        spark.sql(row.query_sql).collect()


def test_write_table_and_retirement_mentions(spark, data_root, scratch_dir):
    assets = read_table(spark, f"{data_root}/sf0.001", "asset_master")
    assert files.write_table(assets, os.path.join(scratch_dir, "a"), ("model",)).exceptAll(assets).isEmpty()
    found = jobs.reports_recommending_retirement(spark, f"{data_root}/sf0.01").collect()
    assert all(r.matched_phrases == ["retirement"] for r in found)


def test_vibration_trends_by_day_agree_with_hours(spark, data_root):
    from fleetlens.operators import health

    tel = read_table(spark, f"{data_root}/sf0.001", "pump_telemetry").where(~F.isnan("pump_vibration_rms"))
    by_day = {(r.pump_id, r.day.date()): r.avg_vibration for r in health.vibration_trends(tel, "day").collect()}
    direct = tel.groupBy("pump_id", F.to_date("timestamp").alias("d")).agg(F.avg("pump_vibration_rms").alias("v")).collect()
    assert len(by_day) == len(direct)
    for r in direct:
        got = by_day[(r.pump_id, r.d)]
        assert (got is None and r.v is None) or math.isclose(got, r.v)
    with pytest.raises(ValueError):
        health.vibration_trends(tel, "week")

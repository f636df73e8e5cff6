"""Streaming jobs read a table whole, whether it is one file or a folder of part files."""

import datetime as dt
import os

import pytest

from fleetlens import schemas
from fleetlens.operators import metrics, quality, reports
from fleetlens.plans import jobs, views
from fleetlens.sources.fault_exports import parse_export_lines
from fleetlens.streaming import fault_exports
from fleetlens.tables import FleetTables, read_table
from tests.compare import assert_same_rows

STREAMED = ("pump_telemetry", "incident_log", "fault_history", "fault_export_lines", "report_files", "asset_master")


@pytest.fixture(scope="module")
def in_parts(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for table in STREAMED:
        read_table(spark, f"{data_root}/sf0.001", table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    ["ingest_fault_exports", "upsert_fault_history", "stream_telemetry_ingest", "stream_pump_health", "stream_vibration_alerts", "refresh_report_search_index"],
)
def test_part_files_give_the_rows_of_one_file(spark, data_root, in_parts, job):
    one = getattr(jobs, job)(spark, f"{data_root}/sf0.001")
    assert one.count() > 0
    assert_same_rows(getattr(jobs, job)(spark, in_parts), one.collect())


def _lines(spark, *texts, name="made-up.csv", first=2):
    when = dt.datetime(2024, 1, 5)
    return spark.createDataFrame([(name, first + i, t, when) for i, t in enumerate(texts)], "file_name string, line_number int, line string, file_modified timestamp_ntz")


def test_empty_first_field_and_very_long_fields(spark):
    long = "x" * 100_000
    typed, bad = parse_export_lines(_lines(spark, ",PUMP_1,FC_001,2024-01-02,X", f'F1,PUMP_1,FC_001,2024-01-02,"{long}"', f"F2,,,,{long}"))
    got = {r.line_number: r for r in typed.collect()}
    assert got[2].fault_history_id is None and got[2].pump_id == "PUMP_1" and got[2].reset_method == "X"
    assert got[3].reset_method == got[4].reset_method == long and bad.count() == 0


def test_a_file_spread_over_batches_is_loaded_whole(spark, scratch_dir):
    source, store = f"{scratch_dir}/in", f"{scratch_dir}/store"
    for k in range(3):
        rows = _lines(spark, *(f"F{k}{i},PUMP_1,FC_001,2024-01-02,X" for i in range(4)), first=2 + 4 * k)
        rows.select(*schemas.FAULT_EXPORT_LINES.fieldNames()).coalesce(1).write.mode("append").parquet(source)
    fault_exports.ingest_fault_exports(spark, source, store, max_files_per_trigger=1)
    assert fault_exports.read_typed_exports(spark, store).count() == 12


def test_new_history_rows_are_merged_on_a_rerun(spark, scratch_dir):
    exports, _ = parse_export_lines(_lines(spark, "F1,PUMP_9,FC_001,2024-01-02,X"))
    row = ("PUMP_1", "FC_001", dt.date(2024, 1, 1), "RESET")
    history = spark.createDataFrame([("F1", *row), ("F2", *row)], schemas.FAULT_HISTORY)
    table = f"{scratch_dir}/history"
    fault_exports.update_fault_history_table(spark, table, history.where("fault_history_id = 'F1'"), exports)
    fault_exports.update_fault_history_table(spark, table, history, exports)
    assert {r.fault_history_id: r.pump_id for r in fault_exports.read_fault_history(spark, table).collect()} == {"F1": "PUMP_9", "F2": "PUMP_1"}


@pytest.fixture(scope="module")
def small_fleet(spark):
    """Made-up tables: a pump registered twice under one model, and one not registered."""
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    t = dt.datetime(2024, 3, 10, 2, 30)
    return FleetTables(
        telemetry=frame([("P1", t, 1.0, 2.0, 3.0, 4.0, t), ("P1", t, 3.0, 2.0, 3.0, 4.0, t), ("P2", t, 5.0, 2.0, 3.0, 4.0, t)], schemas.PUMP_TELEMETRY),
        assets=frame([("P1", "M", 1.0, 1.0, None, 10), ("P1", "M", 2.0, 1.0, None, 20)], schemas.ASSET_MASTER),
        incidents=frame([("I1", "P1", dt.date(2024, 1, 1), "SEAL_LEAK", "HIGH")], schemas.INCIDENT_LOG),
        fault_codes=frame([("FC", "seal", "SEAL")], schemas.FAULT_CODES),
        faults=frame([("F1", "P1", "FC", dt.date(2024, 1, 1), "RESET")], schemas.FAULT_HISTORY),
    )


def test_metrics_group_by_pump_and_day_and_count_once_per_model(small_fleet):
    by_pump = {r.pump_id: r.total_incidents for r in metrics.table_metrics(small_fleet, ["total_incidents"], ["pump"]).collect()}
    assert by_pump == {"P1": 1}
    days = metrics.table_metrics(small_fleet, ["avg_vibration"], [("timestamp", "day")]).collect()
    assert [tuple(r) for r in days] == [(dt.date(2024, 3, 10), 3.0)]
    found = metrics.table_metrics(small_fleet, ["total_incidents"], ["model"], "latitude > 0").collect()
    assert [tuple(r) for r in found] == [("M", 1)]


def test_fact_rows_take_the_pump_and_a_choice_of_facts(small_fleet):
    rows = metrics.fact_rows(small_fleet, "telemetry", ["pump_id", "model"], facts=["vibration"])
    assert rows.columns.count("pump_id") == 1 and "flow_rate" not in rows.columns and rows.count() == 3
    with pytest.raises(ValueError):
        metrics.fact_rows(small_fleet, "telemetry", [], facts=["incident_count"])


def test_repeated_keys_are_reported_as_stored_in_any_time_zone(spark, small_fleet):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        keys = [r.key for r in quality.key_violations(small_fleet).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert "P1|2024-03-10 02:30:00.000000" in keys


def test_priorities_of_a_report_without_recommendations(spark):
    health = spark.createDataFrame([("P1", 6.0, 1500, 3)], "pump_id string, avg_vibration double, service_age_days int, total_incidents long")
    report = spark.createDataFrame([("f", "Service Date: 2024-01-02\n\nROOT CAUSE ANALYSIS:\nworn\n", "P1", None)], "file_name string, content string, pump_id string, incident_id string")
    (row,) = reports.maintenance_priorities(health, report, "2024-11-30").collect()
    assert row.latest_report == "f" and row.recommendations is None


def test_saved_queries_give_their_operators_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    counts = {r.query_name: r.row_count for r in jobs.saved_query_results(spark, folder).collect()}
    named = ("high_risk_by_vibration", "ranked_failure_risk", "recent_critical_incidents", "pumps_needing_attention", "vibration_trends", "fault_analysis_by_component")
    for (name, text), job in zip(views.SAMPLE_QUERIES, named):
        rows = getattr(jobs, job)(spark, folder)
        assert counts[name] == rows.count()
        assert_same_rows(spark.sql(text), rows.collect())


def test_written_summaries_of_empty_tables_are_empty(spark, scratch_dir, small_fleet):
    empty = spark.createDataFrame([], "pump_id string, reading_date date, readings long, avg_vibration double, max_vibration double, avg_flow_rate double, max_flow_rate double, avg_pressure double, max_pressure double, avg_chlorine double, max_chlorine double")
    assert views.write_daily_rollup(empty, os.path.join(scratch_dir, "rollup")).count() == 0

"""Sensor forecasts, constrained loads and search by meaning against the laws they keep."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import daily, forecast, meaning, metrics
from fleetlens.operators.quality import key_violations, orphan_rows
from fleetlens.operators.reports import maintenance_reports
from fleetlens.plans import jobs
from fleetlens.sources.loader import read_constrained_tables
from fleetlens.tables import read_fleet_tables, read_table

ORIGIN = "2024-12-17"


@pytest.mark.parametrize("origin", [ORIGIN, "2024-09-01"])
def test_forecast_beats_the_last_value(spark, sf001, origin):
    telemetry = read_fleet_tables(spark, sf001).telemetry
    made = daily.sensor_forecast(telemetry, origin).cache()
    past = daily.daily_sensor_values(telemetry).where(F.col("day") <= origin)
    last = past.groupBy("pump_id", "sensor").agg(F.max_by("value", "day").alias("last"))
    errors = made.join(last, ["pump_id", "sensor"]).groupBy("sensor").agg(
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("ours"), F.avg(F.abs(F.col("actual") - F.col("last"))).alias("repeated")
    )
    errors = errors.collect()
    assert len(errors) == 4 and all(e.ours <= 0.95 * e.repeated for e in errors), errors
    assert made.count() == 14 * last.count() and made.where("forecast is null or isnan(forecast)").isEmpty()


def test_later_readings_do_not_change_a_forecast(spark, odd_dir):
    telemetry = read_fleet_tables(spark, odd_dir).telemetry
    of = lambda rows: {(r.pump_id, r.sensor, r.day): round(r.forecast, 9) for r in daily.sensor_forecast(rows, ORIGIN).collect()}
    assert of(telemetry) == of(telemetry.where(F.to_date("timestamp") <= ORIGIN)) != {}
    assert daily.sensor_forecast(telemetry.limit(0), ORIGIN).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_loaded_tables_keep_keys_and_relationships(spark, data_root, scratch_dir, which):
    source = f"{data_root}/{which}"
    first = jobs.load_constrained_tables(spark, source, f"{scratch_dir}/a").collect()
    assert sorted(first) == sorted(jobs.load_constrained_tables(spark, source, f"{scratch_dir}/b").collect())
    loaded, stored = read_constrained_tables(spark, f"{scratch_dir}/a"), read_fleet_tables(spark, source)
    assert key_violations(loaded).isEmpty() and orphan_rows(loaded).isEmpty()
    rejected = spark.read.parquet(f"{scratch_dir}/a/incident_log").where("outcome != 'loaded'").drop("outcome")
    assert loaded.incidents.unionByName(rejected).exceptAll(stored.incidents).isEmpty()
    assert next(r for r in first if r.table_name == "incident_log").loaded == loaded.incidents.count()


def test_search_by_meaning(spark, sf001):
    reports = maintenance_reports(read_table(spark, sf001, "report_files"))
    queries = read_table(spark, sf001, "report_queries")
    some = reports.where("length(content) > 0").orderBy("file_name").first()
    repeated = spark.createDataFrame([("repeated", some.content, None, None), ("unknown", "zzqx qqzv", None, None)], queries.schema)
    asked = queries.unionByName(repeated)
    found = meaning.search_by_meaning(reports, asked).collect()
    everywhere = meaning.search_by_meaning(reports, asked.withColumn("pump_id", F.lit(None).cast("string")).withColumn("incident_id", F.lit(None).cast("string")), 10**6)
    scores = {(r.query_id, r.file_name): r.score for r in everywhere.collect()}
    assert all(scores[r.query_id, r.file_name] == r.score for r in found)
    filters = {q.query_id: (q.pump_id, q.incident_id) for q in asked.collect()}
    for query_id, (pump_id, incident_id) in filters.items():
        passing = reports.where("length(content) > 0")
        if pump_id is None and incident_id is None:
            continue
        passing = passing.where(F.lit(pump_id is None) | (F.col("pump_id") == pump_id)).where(F.lit(incident_id is None) | (F.col("incident_id") == incident_id))
        mine = [r for r in found if r.query_id == query_id]
        assert not mine or len(mine) == min(10, passing.count())
    assert next(r for r in found if r.query_id == "repeated" and r.rank == 1).score == 1
    assert not [r for r in found if r.query_id == "unknown"]


def test_found_reports_hold_words_of_the_request(spark, sf001):
    """Of the reports found without filters, at least 80 % of the most possible share a word with the request."""
    from fleetlens.functions.columns import tokens

    reports = maintenance_reports(read_table(spark, sf001, "report_files"))
    queries = read_table(spark, sf001, "report_queries").where("pump_id is null and incident_id is null")
    words = queries.select("query_id", F.explode(F.array_distinct(tokens("query_text"))).alias("word"))
    sharing = reports.select("file_name", F.explode(F.array_distinct(tokens("content"))).alias("word")).join(words, "word").select("query_id", "file_name").distinct()
    possible = sharing.groupBy("query_id").count().select(F.sum(F.least("count", F.lit(10)))).first()[0]
    got = meaning.search_by_meaning(reports, queries).join(sharing, ["query_id", "file_name"]).count()
    assert got >= 0.8 * possible


def test_failure_forecast_without_history(spark, odd_dir):
    t = read_fleet_tables(spark, odd_dir)
    scored = forecast.failure_forecast(t.telemetry.limit(0), t.assets, t.incidents.limit(0))
    assert scored.holdout_auc is None and scored.predictions.where("incident_probability is not null").isEmpty()
    assert scored.predictions.count() == t.assets.select("pump_id").distinct().count()


def test_quoted_values_are_no_dimensions(spark, odd_dir):
    t = read_fleet_tables(spark, odd_dir)
    assert metrics.table_metrics(t, ("total_incidents",), (), "incident_type = 'component'").first().total_incidents == 0

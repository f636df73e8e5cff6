"""Published tables: rerunning a date replaces only that date; views answer SQL by name."""

from pyspark.sql import functions as F

from fleetlens.plans import jobs


def test_snapshot_rewrites_only_its_date(spark, data_root, scratch_dir):
    root = f"{data_root}/sf0.001"
    first = jobs.publish_health_views(spark, root, "2024-11-30", scratch_dir).count()
    jobs.publish_health_views(spark, root, "2024-12-31", scratch_dir)
    again = jobs.publish_health_views(spark, root, "2024-11-30", scratch_dir)
    assert again.count() == first
    stored = spark.read.parquet(scratch_dir)
    assert stored.where(F.col("snapshot_date") == "2024-12-31").count() == first
    assert stored.count() == 2 * first
    # The views are registered by name and case-insensitive.
    assert spark.sql("select count(*) from pump_health_summary").first()[0] == first
    assert spark.sql("select count(*) from FAILURE_RISK_PREDICTION").first()[0] == first
    assert spark.sql("select * from high_risk_pumps").columns[-1] == "risk_factor"


def test_rollup_rerun_replaces_partitions(spark, data_root, scratch_dir):
    root = f"{data_root}/sf0.001"
    once = jobs.telemetry_daily_rollup(spark, root, scratch_dir).count()
    twice = jobs.telemetry_daily_rollup(spark, root, scratch_dir).count()
    assert once == twice == jobs.telemetry_daily_rollup_frame(spark, root).count()

"""Catalog plans: tables and analytical views queryable by name, and dated health snapshots."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import analyses, health, risk
from fleetlens.operators.reports import maintenance_reports
from fleetlens.tables import FleetTables


def register_views(spark: SparkSession, t: FleetTables, report_files: DataFrame, as_of=None) -> None:
    """Register the six tables, the four analytical views and the saved queries' results as temporary views.

    View names are case-insensitive in Spark SQL, so ``PUMP_HEALTH_SUMMARY`` and
    ``pump_health_summary`` are the same view.
    """
    tables = {
        "ASSET_MASTER": t.assets,
        "PUMP_TELEMETRY": t.telemetry,
        "INCIDENT_LOG": t.incidents,
        "FAULT_CODES": t.fault_codes,
        "FAULT_HISTORY": t.faults,
        "MAINTENANCE_REPORTS": maintenance_reports(report_files),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    summary = health.pump_health_summary(t.telemetry, t.assets, t.incidents, t.faults, as_of)
    summary.createOrReplaceTempView("PUMP_HEALTH_SUMMARY")
    health.recent_telemetry(t.telemetry, t.assets).createOrReplaceTempView("RECENT_TELEMETRY")
    risk.high_risk_pumps(summary).createOrReplaceTempView("HIGH_RISK_PUMPS")
    risk.failure_risk_prediction(summary).createOrReplaceTempView("FAILURE_RISK_PREDICTION")
    results = {
        "high_risk_by_vibration": risk.high_risk_by_vibration(summary),
        "ranked_failure_risk": risk.ranked_failure_risk(summary),
        "recent_critical_incidents": analyses.recent_critical_incidents(t.incidents, t.assets),
        "pumps_needing_attention": risk.pumps_needing_attention(summary),
        "vibration_trends": health.vibration_trends(t.telemetry),
        "fault_analysis_by_component": analyses.fault_analysis_by_component(t.faults, t.fault_codes),
    }
    for name, df in results.items():
        df.createOrReplaceTempView(name)


# Saved queries by name. Each reads the registered result of its operator.
SAMPLE_QUERIES = (
    ("High Risk Pumps", "SELECT * FROM high_risk_by_vibration"),
    ("Failure Risk Predictions", "SELECT * FROM ranked_failure_risk"),
    ("Recent Critical Incidents", "SELECT * FROM recent_critical_incidents"),
    ("Pumps Needing Attention", "SELECT * FROM pumps_needing_attention"),
    ("Vibration Trends", "SELECT * FROM vibration_trends"),
    ("Fault Analysis by Component", "SELECT * FROM fault_analysis_by_component"),
)


def sample_queries(spark: SparkSession) -> DataFrame:
    """The saved queries as a table of (query_name, query_sql)."""
    return spark.createDataFrame(list(SAMPLE_QUERIES), "query_name string, query_sql string")


def saved_query_results(spark: SparkSession) -> DataFrame:
    """Rows of each saved query's result: query_name, row_count. The results stay readable as views."""
    counts = [
        spark.sql(text).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("query_name"), "row_count")
        for name, text in SAMPLE_QUERIES
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_health_snapshot(
    health_rows: DataFrame, target: str, as_of: str | dt.date | Column | None = None
) -> DataFrame:
    """Write the health rows as the ``snapshot_date = as_of`` partition of ``target``.

    Only that date's partition is replaced; other snapshot dates stay. Returns the stored
    snapshot of that date.
    """
    day = health.as_of_date(as_of)
    snapshot = health_rows.select(day.alias("snapshot_date"), *health.HEALTH_COLUMNS)
    (
        snapshot.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(target)
    )
    stored = health_rows.sparkSession.read.schema(snapshot.schema).parquet(target)
    return stored.where(F.col("snapshot_date") == day).select("snapshot_date", *health.HEALTH_COLUMNS)


def write_daily_rollup(rollup: DataFrame, target: str) -> DataFrame:
    """Write the daily rollup partitioned by reading_date, replacing only the dates present.

    Rows are clustered by date first, and a large date is split among several tasks.
    """
    (
        rollup.hint("rebalance", "reading_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("reading_date")
        .parquet(target)
    )
    stored = rollup.sparkSession.read.schema(rollup.schema).parquet(target)
    return stored.select(
        "pump_id",
        "reading_date",
        "readings",
        "avg_vibration",
        "max_vibration",
        "avg_flow_rate",
        "max_flow_rate",
        "avg_pressure",
        "max_pressure",
        "avg_chlorine",
        "max_chlorine",
    )

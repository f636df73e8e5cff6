"""Pump health: one row per registered pump with counts, latest dates and sensor averages.

The health summary aggregates each child table by ``pump_id`` on its own and only then
joins the three small per-pump results to the assets (eager aggregation). Joining the raw
children first, as a single SQL view would, multiplies incidents x faults x readings per
pump and grows with the cube of history. Every aggregate here is partial-aggregated on the
map side, so one busy pump sends one partial row per task through the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import hour_start

ASSET_KEY = ("pump_id", "model", "service_age_days", "warranty_expiry_date")

HEALTH_COLUMNS = (
    "pump_id",
    "model",
    "service_age_days",
    "warranty_expiry_date",
    "warranty_days_remaining",
    "total_incidents",
    "total_faults",
    "last_incident_date",
    "last_fault_date",
    "avg_vibration",
    "avg_flow_rate",
    "avg_pressure",
    "avg_chlorine",
)


def as_of_date(as_of: str | dt.date | Column | None) -> Column:
    """A date column for an evaluation date; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def distinct_assets(assets: DataFrame) -> DataFrame:
    """Distinct asset rows on the four health key columns, clustered by ``pump_id``.

    Hash-partitioning on ``pump_id`` first satisfies both the distinct and the later joins
    on ``pump_id``, so the per-pump child aggregates join without another exchange.
    """
    return assets.select(*ASSET_KEY).repartition("pump_id").dropDuplicates(list(ASSET_KEY))


def telemetry_by_pump(telemetry: DataFrame) -> DataFrame:
    """Per-pump sensor means over all stored rows (NaN propagates, nulls are skipped)."""
    return telemetry.groupBy("pump_id").agg(
        F.avg("pump_vibration_rms").alias("avg_vibration"),
        F.avg("flow_rate_lps").alias("avg_flow_rate"),
        F.avg("pipe_pressure_psi").alias("avg_pressure"),
        F.avg("chlorine_level_ppm").alias("avg_chlorine"),
    )


def incidents_by_pump(incidents: DataFrame) -> DataFrame:
    return (
        incidents.where(F.col("pump_id").isNotNull())
        .groupBy("pump_id")
        .agg(
            F.count_distinct("incident_id").alias("total_incidents"),
            F.max("date").alias("last_incident_date"),
        )
    )


def faults_by_pump(faults: DataFrame) -> DataFrame:
    return (
        faults.where(F.col("pump_id").isNotNull())
        .groupBy("pump_id")
        .agg(
            F.count_distinct("fault_history_id").alias("total_faults"),
            F.max("fault_date").alias("last_fault_date"),
        )
    )


def pump_health_summary(
    telemetry: DataFrame,
    assets: DataFrame,
    incidents: DataFrame,
    faults: DataFrame,
    as_of: str | dt.date | Column | None = None,
) -> DataFrame:
    """One health row per distinct (pump_id, model, service_age_days, warranty_expiry_date).

    Children match ``pump_id`` exactly as stored; children of unknown pumps drop out.
    ``warranty_days_remaining`` is expiry minus ``as_of`` in days (0 on the expiry day).
    """
    return assemble_health(
        assets, incidents_by_pump(incidents), faults_by_pump(faults), telemetry_by_pump(telemetry), as_of
    )


def assemble_health(
    assets: DataFrame,
    incident_figures: DataFrame,
    fault_figures: DataFrame,
    sensor_figures: DataFrame,
    as_of: str | dt.date | Column | None = None,
) -> DataFrame:
    """Join per-pump figures (one row per pump_id each) onto the distinct asset rows."""
    joined = (
        distinct_assets(assets)
        .join(incident_figures, "pump_id", "left")
        .join(fault_figures, "pump_id", "left")
        .join(sensor_figures, "pump_id", "left")
    )
    return joined.select(
        "pump_id",
        "model",
        "service_age_days",
        "warranty_expiry_date",
        F.datediff(F.col("warranty_expiry_date"), as_of_date(as_of)).alias("warranty_days_remaining"),
        F.coalesce("total_incidents", F.lit(0)).cast("bigint").alias("total_incidents"),
        F.coalesce("total_faults", F.lit(0)).cast("bigint").alias("total_faults"),
        "last_incident_date",
        "last_fault_date",
        "avg_vibration",
        "avg_flow_rate",
        "avg_pressure",
        "avg_chlorine",
    )


def recent_telemetry(telemetry: DataFrame, assets: DataFrame, lookback: str = "1 day") -> DataFrame:
    """Readings at or after (latest timestamp of the whole table) minus ``lookback``.

    The anchor is an uncorrelated scalar subquery evaluated once by Spark; readings of
    unregistered pumps move the anchor but drop out of the inner join.
    """
    anchor = telemetry.select(F.max("timestamp")).scalar()
    recent = telemetry.where(F.col("timestamp") >= anchor - F.expr(f"INTERVAL {lookback}"))
    return recent.join(assets.select("pump_id", "model", "service_age_days"), "pump_id", "inner").select(
        "pump_id",
        "timestamp",
        "pump_vibration_rms",
        "flow_rate_lps",
        "pipe_pressure_psi",
        "chlorine_level_ppm",
        "received_at",
        "model",
        "service_age_days",
    )


def _period_start(ts: Column, grain: str) -> Column:
    """Start of the hour, day or month of a zone-less timestamp, still zone-less."""
    if grain == "hour":
        return hour_start(ts)
    if grain == "day":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0), F.lit(0), F.lit(0))
    if grain == "month":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    raise ValueError(f"unknown grain {grain!r}; use hour, day or month")


def vibration_trends(telemetry: DataFrame, grain: str = "hour") -> DataFrame:
    """Average vibration per pump and period (default: clock hour) with readings.

    The period column is named after the grain; rows are ordered by pump and period.
    """
    return (
        telemetry.groupBy("pump_id", _period_start(F.col("timestamp"), grain).alias(grain))
        .agg(F.avg("pump_vibration_rms").alias("avg_vibration"))
        .orderBy(F.asc_nulls_last("pump_id"), F.asc_nulls_last(grain))
    )


def telemetry_daily_rollup(telemetry: DataFrame) -> DataFrame:
    """Daily per-pump sensor summary: readings plus mean and maximum of each sensor.

    Late rows count on the day of their reading timestamp, not their arrival.
    """
    sensors = (
        ("vibration", "pump_vibration_rms"),
        ("flow_rate", "flow_rate_lps"),
        ("pressure", "pipe_pressure_psi"),
        ("chlorine", "chlorine_level_ppm"),
    )
    aggs = [F.count(F.lit(1)).alias("readings")]
    for name, column in sensors:
        aggs += [F.avg(column).alias(f"avg_{name}"), F.max(column).alias(f"max_{name}")]
    return telemetry.groupBy("pump_id", F.to_date("timestamp").alias("reading_date")).agg(*aggs)

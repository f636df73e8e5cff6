"""Check the risk categories against what happened after past dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.risk import DEFAULT_LIMITS, RiskLimits, risk_category_expr


def _next_cutoff(when: Column, cutoffs: Column) -> Column:
    """The first cutoff after a time; null if none is."""
    return F.array_min(F.filter(cutoffs, lambda c: when < c))


def failure_risk_backtest(
    assets: DataFrame, telemetry: DataFrame, incidents: DataFrame, cutoffs: Sequence[str | dt.date], days: int = 30, limits: RiskLimits = DEFAULT_LIMITS
) -> DataFrame:
    """By cutoff and risk category: pumps, and those with an incident in the next ``days`` days.

    Categories use what was known when the cutoff day began: readings received and incidents
    dated before it. Each table is read once. Its rows are summed up to the cutoff they come
    before, and running sums over the cutoffs give the figures known at each. Asset values are
    taken as stored, so a pump registered with several ages can count in several categories.
    """
    dates = F.array(*(F.lit(str(c)).cast("date") for c in sorted(set(map(str, cutoffs)))))
    times = F.transform(dates, lambda d: d.cast("timestamp_ntz"))
    readings = telemetry.groupBy("pump_id", _next_cutoff(F.col("received_at"), times).cast("date").alias("cutoff")).agg(
        F.sum("pump_vibration_rms").alias("vibration"), F.count("pump_vibration_rms").alias("readings")
    )
    logged = incidents.where("pump_id is not null and date is not null").select("pump_id", "incident_id", "date")
    first = logged.groupBy("pump_id", "incident_id").agg(F.min("date").alias("date"))
    known = first.groupBy("pump_id", _next_cutoff(F.col("date"), dates).alias("cutoff")).agg(F.count("incident_id").alias("incidents"))
    ahead = F.filter(dates, lambda c: (F.col("date") >= c) & (F.col("date") < F.date_add(c, days)))
    followed = logged.select("pump_id", F.explode(ahead).alias("cutoff")).distinct().withColumn("failed", F.lit(True))

    pumps = assets.select("pump_id").distinct().withColumn("cutoff", F.explode(dates))
    so_far = Window.partitionBy("pump_id").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    figures = pumps.join(readings, ["pump_id", "cutoff"], "left").join(known, ["pump_id", "cutoff"], "left").join(followed, ["pump_id", "cutoff"], "left")
    figures = figures.select(
        "pump_id", "cutoff", "failed",
        (total("vibration") / F.nullif(total("readings"), F.lit(0))).alias("avg_vibration"),
        F.coalesce(total("incidents"), F.lit(0)).alias("total_incidents"),
    )
    rated = assets.select("pump_id", "service_age_days").distinct().join(figures, "pump_id")
    rated = rated.select("cutoff", risk_category_expr(limits).alias("risk_category"), "pump_id", "failed").distinct()
    counted = rated.groupBy("cutoff", "risk_category").agg(F.count(F.lit(1)).alias("pumps"), F.count("failed").alias("pumps_with_incident"))
    return counted.withColumn("incident_rate", F.col("pumps_with_incident") / F.col("pumps"))

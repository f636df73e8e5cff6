"""The table that failure models learn from: each pump as it was known on each past day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.daily import SENSORS, usable_value
from fleetlens.session import spread

#: Columns of the means, by sensor.
MEANS = {"vibration": "avg_vibration", "flow": "avg_flow_rate", "pressure": "avg_pressure", "chlorine": "avg_chlorine"}


def known_readings(telemetry: DataFrame, window: int) -> DataFrame:
    """Sums and counts of usable values by pump and day, split by when they became known.

    Readings received on their own day are summed under that day (``<sensor>_sum``, ``<sensor>_n``).
    Those that came later are summed under each day that knows them and still has them in its
    window (``<sensor>_late_sum``, ``<sensor>_late_n``).
    """
    measured, received = F.to_date("timestamp"), F.to_date("received_at")
    figures = [f(usable_value(s)).alias(f"{s}_{name}") for s in SENSORS for name, f in (("sum", F.sum), ("n", F.count))]
    readings = telemetry.select("pump_id", measured.alias("day"), F.greatest(measured, received).alias("known"), *SENSORS.values())
    daily = spread(readings, "pump_id", "day").groupBy("pump_id", "day", "known").agg(*figures)
    names = [f"{s}_{name}" for s in SENSORS for name in ("sum", "n")]
    late = daily.where((F.col("known") > F.col("day")) & (F.col("known") < F.date_add("day", window)))
    days = F.explode(F.sequence(F.date_add("known", 1), F.date_add("day", window)))
    late = late.withColumn("day", days).select("pump_id", "day", *(F.col(n).alias(n.replace("_", "_late_")) for n in names))
    return daily.where("known = day").drop("known").unionByName(late, allowMissingColumns=True)


def failure_training_set(
    assets: DataFrame, telemetry: DataFrame, incidents: DataFrame, faults: DataFrame, first_day: str, last_day: str, window: int = 30, horizon: int = 30
) -> DataFrame:
    """Each registered pump on each day: sensor means, faults and incidents known by then, and whether an incident followed.

    Means and faults cover the ``window`` days before the day, incidents all time before it. Nothing
    received or dated on the day or later changes a column, except ``incident_follows``, which looks
    ``horizon`` days ahead from the day itself. All rows are first reduced to one for each pump and
    day; frames over those give every figure without joining a day to its past.
    """
    every_day = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    n_days = assets.sparkSession.range(1).select(F.datediff(F.lit(last_day).cast("date"), F.lit(first_day).cast("date"))).first()[0] or 0
    # The pumps are a small table, but not once each has a row for every day.
    pumps = spread(assets.select("pump_id").distinct(), "pump_id", times=max(0, n_days) + 1)
    asked = pumps.select("pump_id", every_day.alias("day"), F.lit(True).alias("asked"))
    logged = incidents.where("date is not null").select("pump_id", F.col("date").alias("day"), "incident_id")
    parts = [
        known_readings(telemetry, window),
        faults.where("fault_date is not null").groupBy("pump_id", F.col("fault_date").alias("day")).agg(F.count_distinct("fault_history_id").alias("faults")),
        logged.groupBy("pump_id", "incident_id").agg(F.min("day").alias("day")).groupBy("pump_id", "day").agg(F.count(F.lit(1)).alias("incidents")),
        logged.select("pump_id", "day", F.col("day").alias("incident_day")).distinct(),
    ]
    found = asked
    for part in parts:
        found = found.unionByName(part, allowMissingColumns=True)
    sums = [c for c in found.columns if c not in ("pump_id", "day", "asked", "incident_day")]
    days = found.groupBy("pump_id", "day").agg(F.max("asked").alias("asked"), F.max("incident_day").alias("incident_day"), *(F.sum(c).alias(c) for c in sums))

    by_day = Window.partitionBy("pump_id").orderBy(F.unix_date("day"))
    recent, past = by_day.rangeBetween(-window, -1), by_day.rangeBetween(Window.unboundedPreceding, -1)

    def total(column: str):
        return F.coalesce(F.sum(column).over(recent), F.lit(0))

    means = []
    for sensor, name in MEANS.items():
        n = total(f"{sensor}_n") + F.coalesce(f"{sensor}_late_n", F.lit(0))
        means.append(((total(f"{sensor}_sum") + F.coalesce(f"{sensor}_late_sum", F.lit(0))) / F.when(n > 0, n)).alias(name))
    return days.select(
        "pump_id", "day", "asked", *means,
        total("faults").alias("faults"),
        F.coalesce(F.sum("incidents").over(past), F.lit(0)).alias("incidents"),
        F.datediff("day", F.max("incident_day").over(past)).alias("days_since_incident"),
        (F.count("incident_day").over(by_day.rangeBetween(0, horizon - 1)) > 0).alias("incident_follows"),
    ).where("asked").drop("asked")

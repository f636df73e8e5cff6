"""Daily figures of each pump: metrics side by side, and how sensors moved before incidents.

Readings are summed by pump and day first. Everything after that runs on at most one row for
each pump and day, however many readings a busy pump sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize

#: Sensors and their columns in the telemetry.
SENSORS = {
    "vibration": "pump_vibration_rms",
    "flow": "flow_rate_lps",
    "pressure": "pipe_pressure_psi",
    "chlorine": "chlorine_level_ppm",
}


def usable_value(sensor: str) -> Column:
    """A sensor's value, or null where it is NaN or a known glitch (flow below 0, pressure of 1000 or more)."""
    c = F.col(SENSORS[sensor])
    usable = ~F.isnan(c)
    if sensor == "flow":
        usable &= c >= 0
    if sensor == "pressure":
        usable &= c < 1000
    return F.when(usable, c)


def daily_sensor_sums(telemetry: DataFrame) -> DataFrame:
    """Sum and number of usable values by pump_id and day: ``<sensor>_sum`` and ``<sensor>_n``."""
    figures = [f(usable_value(s)).alias(f"{s}_{name}") for s in SENSORS for name, f in (("sum", F.sum), ("n", F.count))]
    return telemetry.groupBy("pump_id", F.to_date("timestamp").alias("day")).agg(*figures)


def pump_daily_metrics(telemetry: DataFrame, incidents: DataFrame, faults: DataFrame, assets: DataFrame) -> DataFrame:
    """Sensor, incident and fault metrics for each pump and day found in any of the three tables.

    Rows of pumps that are not registered share one group per day with a null pump_id. Every
    stored row counts. NaN readings make averages NaN and are the largest of values.
    """
    means = {"avg_vibration": "vibration", "avg_flow_rate": "flow", "avg_pressure": "pressure", "avg_chlorine": "chlorine"}
    extremes = {"max_vibration": (F.max, "vibration"), "min_flow_rate": (F.min, "flow")}
    of_readings = [f(SENSORS[s]).alias(f"{m}_{part}") for m, s in means.items() for part, f in (("sum", F.sum), ("n", F.count))]
    of_readings += [f(SENSORS[s]).alias(m) for m, (f, s) in extremes.items()]
    parts = [
        telemetry.groupBy("pump_id", F.to_date("timestamp").alias("day")).agg(*of_readings),
        incidents.groupBy("pump_id", F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("total_incidents")),
        faults.groupBy("pump_id", F.col("fault_date").alias("day")).agg(F.count(F.lit(1)).alias("total_faults")),
    ]
    found = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    registered = assets.select("pump_id", F.lit(True).alias("registered")).distinct()
    found = found.join(registered, "pump_id", "left").withColumn("pump_id", F.when(F.col("registered"), F.col("pump_id")))
    merged = found.groupBy("pump_id", "day").agg(
        *((F.sum(f"{m}_sum") / F.nullif(F.sum(f"{m}_n"), F.lit(0))).alias(m) for m in means),
        *(f(m).alias(m) for m, (f, _) in extremes.items()),
        *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("total_incidents", "total_faults")),
    )
    return merged.select(
        "pump_id", "day", "avg_vibration", "max_vibration", "avg_flow_rate", "min_flow_rate", "avg_pressure", "avg_chlorine", "total_incidents", "total_faults"
    )


def sensor_shift_before_incidents(incidents: DataFrame, telemetry: DataFrame, days: int = 7) -> DataFrame:
    """By incident type, how far sensors moved from their level before the last ``days`` days to those days.

    Running sums by pump and day give the mean over any period as a difference of two of them,
    so no incident is joined to the readings of its period. Each incident weighs the same; one
    without usable readings in either period counts as an incident but not in the mean.
    """
    logged = incidents.where("pump_id is not null and date is not null").select("incident_id", "pump_id", "date", "incident_type").distinct()
    figures = [f"{s}_{part}" for s in SENSORS for part in ("sum", "n")]
    bounds = logged.select("pump_id", F.explode(F.array("date", F.date_sub("date", days))).alias("day")).distinct()
    timeline = daily_sensor_sums(telemetry).unionByName(bounds, allowMissingColumns=True).groupBy("pump_id", "day").agg(*(F.sum(c).alias(c) for c in figures))
    earlier = Window.partitionBy("pump_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    until = timeline.select("pump_id", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in figures)).join(bounds, ["pump_id", "day"], "left_semi")
    at_start = until.select("pump_id", F.date_add("day", days).alias("date"), *(F.col(c).alias(f"before_{c}") for c in figures))
    placed = logged.join(until.withColumnRenamed("day", "date"), ["pump_id", "date"]).join(at_start, ["pump_id", "date"])

    def shift(sensor: str) -> Column:
        total, n, before, before_n = (F.col(c) for c in (f"{sensor}_sum", f"{sensor}_n", f"before_{sensor}_sum", f"before_{sensor}_n"))
        return F.when((n > before_n) & (before_n > 0), (total - before) / F.nullif(n - before_n, F.lit(0)) - before / F.nullif(before_n, F.lit(0)))

    return placed.groupBy("incident_type").agg(F.count(F.lit(1)).alias("incidents"), *(F.avg(shift(s)).alias(f"{s}_shift") for s in SENSORS))


#: Days in which a daily value loses half its weight, from quick to slow.
HALF_LIVES = (7, 21, 90, 100_000)
#: Earlier periods on which each series' half-life is chosen.
TRIALS = 6


def daily_sensor_values(telemetry: DataFrame) -> DataFrame:
    """Mean of a pump's usable readings of a sensor on a day: pump_id, sensor, day, value."""
    values = F.array(*(F.struct(F.lit(s).alias("sensor"), (F.col(f"{s}_sum") / F.nullif(f"{s}_n", F.lit(0))).alias("value")) for s in SENSORS))
    return daily_sensor_sums(telemetry).select("pump_id", "day", F.explode(values).alias("v")).select("pump_id", "v.sensor", "day", "v.value").where("value is not null")


def sensor_forecast(telemetry: DataFrame, origin: str, horizon: int = 14) -> DataFrame:
    """Expected daily value of each pump's sensors for the ``horizon`` days after ``origin``.

    A forecast is the mean of the past daily values, newer ones weighing more. How fast weights
    fall is fitted to each series: the half-life that would have forecast its last ``TRIALS``
    periods of ``horizon`` days best. ``actual`` is the day's value, null if there is none;
    readings after ``origin`` serve nothing else.
    """
    start = F.lit(str(origin)).cast("date")
    series = ["pump_id", "sensor"]
    daily = materialize(daily_sensor_values(telemetry.where(F.to_date("timestamp") <= F.date_add(start, horizon))))
    past = daily.where(F.col("day") <= start)

    # Trial t stands t horizons before the origin and knows the days up to then.
    age = F.datediff(start, "day") - F.col("trial") * horizon
    seen = past.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(TRIALS)))).withColumn("age", age).where("age >= 0")
    weight = lambda days: F.greatest(F.pow(F.lit(2.0), -F.col("age") / days), F.lit(1e-300))
    levels = F.array(*(F.sum(weight(h) * F.col("value")) / F.sum(weight(h)) for h in HALF_LIVES))
    levels = materialize(seen.groupBy(*series, "trial").agg(levels.alias("levels")))

    tried = past.withColumn("trial", F.floor(F.datediff(start, "day") / horizon) + 1).join(levels, [*series, "trial"])
    missed = F.array(*(F.struct(F.avg(F.abs(F.col("value") - F.col("levels")[i])).alias("error"), F.lit(i).alias("i")) for i in range(len(HALF_LIVES))))
    best = tried.groupBy(*series).agg(F.array_min(missed)["i"].alias("best"))
    fitted = levels.where("trial = 0").join(best, series, "left").select(*series, F.col("levels")[F.coalesce("best", F.lit(1))].alias("forecast"))
    ahead = fitted.withColumn("day", F.explode(F.sequence(F.date_add(start, 1), F.date_add(start, horizon))))
    actual = daily.where(F.col("day") > start).withColumnRenamed("value", "actual")
    return ahead.join(actual, [*series, "day"], "left").select(*series, "day", "forecast", "actual")

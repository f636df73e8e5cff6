"""Event analyses: incidents against faults and readings on the same pump.

Each per-pump window here runs over rows already reduced to one per pump and day (or
per pump, code and day), so its size is bounded by the calendar rather than by how many
rows a busy pump produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def incident_days(incidents: DataFrame) -> DataFrame:
    """Distinct (incident_id, pump_id, date) with a pump and a date."""
    return (
        incidents.where(F.col("pump_id").isNotNull() & F.col("date").isNotNull())
        .select("incident_id", "pump_id", "date")
        .dropDuplicates()
    )


def incident_fault_precursors(incidents: DataFrame, faults: DataFrame, days: int = 14) -> DataFrame:
    """Faults on the same pump from ``days`` before each incident's date through that date.

    Precursors are computed once per distinct (pump, incident date): each such pair is
    expanded to the ``days + 1`` calendar days of its look-back and equi-joined to the
    faults on (pump, day), so a fault row is replicated at most ``days + 1`` times.
    """
    keyed = incident_days(incidents)
    windows = keyed.select("pump_id", "date").dropDuplicates().select(
        "pump_id",
        "date",
        F.explode(F.sequence(F.date_sub("date", days), F.col("date"))).alias("fault_date"),
    )
    logged = (
        faults.where(F.col("pump_id").isNotNull() & F.col("fault_date").isNotNull())
        .select("pump_id", "fault_date", "fault_history_id", "fault_code")
        .dropDuplicates()
    )
    per_day = (
        windows.join(logged, ["pump_id", "fault_date"], "inner")
        .groupBy("pump_id", "date")
        .agg(
            F.count_distinct("fault_history_id").alias("precursor_faults"),
            F.array_sort(F.collect_set("fault_code")).alias("fault_codes"),
        )
    )
    return keyed.join(per_day, ["pump_id", "date"], "left").select(
        "incident_id",
        "pump_id",
        "date",
        F.coalesce("precursor_faults", F.lit(0)).cast("bigint").alias("precursor_faults"),
        F.coalesce("fault_codes", F.array().cast("array<string>")).alias("fault_codes"),
    )


READING = "struct<timestamp:timestamp_ntz,received_at:timestamp_ntz,vibration:double,flow_rate:double,pressure:double,chlorine:double>"


def reading_before_incident(incidents: DataFrame, telemetry: DataFrame) -> DataFrame:
    """The pump's last reading at or before the day of each incident (an as-of join).

    Readings are reduced to the latest one per pump and day (a partial aggregate), then a
    running maximum over each pump's days carries it forward to the incident days.
    Struct ordering picks the greatest timestamp, then received_at, then the sensor values
    with nulls first.
    """
    latest = F.struct(
        F.col("timestamp"),
        F.col("received_at"),
        F.col("pump_vibration_rms").alias("vibration"),
        F.col("flow_rate_lps").alias("flow_rate"),
        F.col("pipe_pressure_psi").alias("pressure"),
        F.col("chlorine_level_ppm").alias("chlorine"),
    )
    daily = telemetry.groupBy("pump_id", F.to_date("timestamp").alias("day")).agg(F.max(latest).alias("reading"))
    keyed = incident_days(incidents)
    asked = keyed.select("pump_id", F.col("date").alias("day")).dropDuplicates()
    timeline = daily.select("pump_id", "day", "reading", F.lit(0).alias("is_incident")).unionByName(
        asked.select("pump_id", "day", F.lit(None).cast(READING).alias("reading"), F.lit(1).alias("is_incident"))
    )
    upto = Window.partitionBy("pump_id").orderBy("day", "is_incident").rowsBetween(Window.unboundedPreceding, 0)
    carried = timeline.select("pump_id", "day", "is_incident", F.max("reading").over(upto).alias("reading")).where(
        F.col("is_incident") == 1
    )
    return keyed.join(
        carried.select("pump_id", F.col("day").alias("date"), "reading"), ["pump_id", "date"], "left"
    ).select(
        "incident_id",
        "pump_id",
        "date",
        F.col("reading.timestamp").alias("reading_time"),
        F.col("reading.vibration").alias("vibration"),
        F.col("reading.flow_rate").alias("flow_rate"),
        F.col("reading.pressure").alias("pressure"),
        F.col("reading.chlorine").alias("chlorine"),
    )


def recurring_faults(faults: DataFrame, days: int = 30) -> DataFrame:
    """Share of faults per reset method that recur on the same pump and code within ``days``.

    A fault recurs when the next later day with the same pump and code is at most ``days``
    after it. The window runs over distinct (pump, code, day) rows only.
    """
    rows = faults.where(
        F.col("pump_id").isNotNull()
        & F.col("fault_code").isNotNull()
        & F.col("fault_date").isNotNull()
        & F.col("fault_history_id").isNotNull()
    ).dropDuplicates()
    dates = rows.select("pump_id", "fault_code", "fault_date").dropDuplicates()
    nxt = F.lead("fault_date").over(Window.partitionBy("pump_id", "fault_code").orderBy("fault_date"))
    flagged = dates.select(
        "pump_id",
        "fault_code",
        "fault_date",
        F.coalesce(F.datediff(nxt, F.col("fault_date")) <= days, F.lit(False)).alias("recurs"),
    )
    return (
        rows.join(flagged, ["pump_id", "fault_code", "fault_date"], "inner")
        .groupBy("reset_method")
        .agg(F.count(F.lit(1)).alias("faults"), F.sum(F.col("recurs").cast("bigint")).alias("recurred"))
        .select("reset_method", "faults", "recurred", (F.col("recurred") / F.col("faults")).alias("recurrence_rate"))
    )


def incident_sequence(incidents: DataFrame) -> DataFrame:
    """Each pump's distinct incident rows numbered in date order, with days since the previous.

    Rows are counted per (pump, date) and offsets come from a window over each pump's
    distinct dates; the order inside one date comes from a window over that single day.
    Neither window grows with the number of rows of a busy pump beyond one day.
    """
    rows = incidents.where(F.col("pump_id").isNotNull()).dropDuplicates()
    per_date = rows.groupBy("pump_id", "date").agg(F.count(F.lit(1)).alias("n"))
    by_date = Window.partitionBy("pump_id").orderBy(F.asc_nulls_last("date"))
    offsets = per_date.select(
        "pump_id",
        "date",
        F.coalesce(F.sum("n").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("date").over(by_date).alias("previous_date"),
    )
    within = Window.partitionBy("pump_id", "date").orderBy(
        *[F.asc_nulls_last(c) for c in ("incident_id", "incident_type", "patient_impact")]
    )
    numbered = rows.withColumn("rn", F.row_number().over(within))
    o = offsets.select(
        F.col("pump_id").alias("o_pump"), F.col("date").alias("o_date"), "offset", "previous_date"
    )
    # A null date is a group of its own, so it must match null to null.
    same = (F.col("pump_id") == F.col("o_pump")) & F.col("date").eqNullSafe(F.col("o_date"))
    return numbered.join(o, same, "inner").select(
        "pump_id",
        (F.col("offset") + F.col("rn")).cast("int").alias("seq"),
        "incident_id",
        "date",
        "incident_type",
        "patient_impact",
        F.when(F.col("rn") == 1, F.datediff("date", "previous_date"))
        .otherwise(F.when(F.col("date").isNotNull(), F.lit(0)))
        .cast("int")
        .alias("days_since_previous"),
    )


#: Patient impacts from the least to the worst.
IMPACTS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def failure_episodes(incidents: DataFrame, faults: DataFrame, max_gap: int = 14) -> DataFrame:
    """A pump's faults and incidents in episodes that more than ``max_gap`` quiet days separate.

    The window that finds the quiet spells sees one row for each pump and day with events.
    """
    keep = "pump_id is not null and day is not null"
    rank = F.array_position(F.array(*map(F.lit, IMPACTS)), F.col("patient_impact"))
    logged = incidents.select("pump_id", F.col("date").alias("day"), "incident_id", F.nullif(rank, F.lit(0)).alias("impact"))
    logged = logged.unionByName(faults.select("pump_id", F.col("fault_date").alias("day"), "fault_history_id"), allowMissingColumns=True).where(keep)
    in_order = Window.partitionBy("pump_id").orderBy("day")
    quiet = F.datediff("day", F.lag("day").over(in_order))
    starts = logged.select("pump_id", "day").distinct().withColumn("starts", F.when(quiet.isNull() | (quiet > max_gap), F.col("day")))
    placed = starts.select("pump_id", "day", F.max("starts").over(in_order).alias("episode_start"))
    return (
        logged.join(placed, ["pump_id", "day"])
        .groupBy("pump_id", "episode_start")
        .agg(
            F.max("day").alias("episode_end"),
            F.count_distinct("fault_history_id").alias("faults"),
            F.count_distinct("incident_id").alias("incidents"),
            F.min(F.when(F.col("incident_id").isNotNull(), F.col("day"))).alias("first_incident_date"),
            F.when(F.max("impact").isNotNull(), F.element_at(F.array(*map(F.lit, IMPACTS)), F.max("impact").cast("int"))).alias("worst_impact"),
        )
    )

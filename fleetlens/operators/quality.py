"""Data-quality audits: declared keys, declared relationships and the sensor feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import micros_between
from fleetlens.operators import semantic as sm
from fleetlens.tables import FleetTables

EPOCH = "1970-01-01 00:00:00"


def _key_part(c: str) -> Column:
    if c == "timestamp":
        # Formatting functions would move zone-less times that a time zone skips.
        text = F.col(c).cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    return F.col(c).cast("string")


def _key_string(key: tuple[str, ...]) -> Column:
    """The key as stored; composite keys joined by a vertical bar (null if any part is null)."""
    parts = [_key_part(key[0])]
    for c in key[1:]:
        parts += [F.lit("|"), _key_part(c)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def key_violations(t: FleetTables) -> DataFrame:
    """Every null key and every key value held by more than one row, per table.

    Rows are counted on the raw key columns; only violating keys are formatted.
    """
    parts = []
    for table in sm.TABLES:
        df = getattr(t, table.source)
        counted = df.groupBy(*table.key).agg(F.count(F.lit(1)).alias("row_count"))
        any_null = F.lit(False)
        for c in table.key:
            any_null = any_null | F.col(c).isNull()
        parts.append(
            counted.where(any_null | (F.col("row_count") > 1)).select(
                F.lit(table.stored).alias("table_name"), _key_string(table.key).alias("key"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(t: FleetTables) -> DataFrame:
    """Non-null child key values of each relationship with no parent row, with their row counts."""
    parts = []
    for rel in sm.RELATIONSHIPS:
        child = getattr(t, sm.table(rel.child).source)
        parent = getattr(t, sm.table(rel.parent).source)
        counted = (
            child.where(F.col(rel.child_column).isNotNull())
            .groupBy(F.col(rel.child_column).alias("key"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parent_keys = parent.select(F.col(rel.parent_column).alias("key")).where(F.col("key").isNotNull())
        parts.append(
            counted.join(parent_keys, "key", "left_anti").select(F.lit(rel.name).alias("relationship"), "key", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def telemetry_quality_profile(telemetry: DataFrame) -> DataFrame:
    """Per pump and reading day: rows, all-null readings, NaN vibration, glitches, late and repeated rows.

    Rows are first grouped on all seven columns (which also counts exact repeats), then
    per pump and day; both steps are partial-aggregated before their shuffles.
    """
    cols = telemetry.columns
    per_value = telemetry.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    all_null = F.col("pump_vibration_rms").isNull() & F.col("flow_rate_lps").isNull()
    all_null = all_null & F.col("pipe_pressure_psi").isNull() & F.col("chlorine_level_ppm").isNull()
    glitch = F.coalesce(F.col("flow_rate_lps") < 0, F.lit(False)) | F.coalesce(F.col("pipe_pressure_psi") >= 1000, F.lit(False))
    late = F.coalesce(F.col("received_at") > F.col("timestamp") + F.expr("INTERVAL 1 HOUR"), F.lit(False))

    def copies_where(flag: Column) -> Column:
        return F.sum(F.when(flag, F.col("copies")).otherwise(0)).cast("bigint")

    return per_value.groupBy("pump_id", F.to_date("timestamp").alias("reading_date")).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        copies_where(all_null).alias("null_readings"),
        copies_where(F.coalesce(F.isnan("pump_vibration_rms"), F.lit(False))).alias("nan_vibration"),
        copies_where(glitch).alias("glitches"),
        copies_where(late).alias("late_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def sensor_gap_detection(telemetry: DataFrame, max_gap: str = "7 days") -> DataFrame:
    """Silences longer than ``max_gap`` between consecutive distinct readings of a pump.

    Readings are bucketed into windows of width ``max_gap``: a longer silence can only run
    from the last reading of one non-empty bucket to the first of the next. Only the
    per-bucket minimum and maximum reach the per-pump window, so its size is bounded by
    the time span, not by how many readings a busy pump sends.
    """
    width = F.expr(f"INTERVAL {max_gap}")
    width_micros = micros_between(F.lit(EPOCH).cast("timestamp_ntz"), F.lit(EPOCH).cast("timestamp_ntz") + width)
    since_epoch = micros_between(F.lit(EPOCH).cast("timestamp_ntz"), F.col("timestamp"))
    buckets = (
        telemetry.where(F.col("pump_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("pump_id", F.floor(since_epoch / width_micros).alias("bucket"))
        .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    )
    previous = F.lag("last_ts").over(Window.partitionBy("pump_id").orderBy("bucket"))
    gaps = buckets.select("pump_id", previous.alias("gap_start"), F.col("first_ts").alias("gap_end"))
    return gaps.where(F.col("gap_start").isNotNull() & (F.col("gap_end") > F.col("gap_start") + width)).select(
        "pump_id",
        "gap_start",
        "gap_end",
        (micros_between(F.col("gap_start"), F.col("gap_end")) / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table, 0 for an empty one."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Alert on pump-hours whose average vibration exceeds the immediate-inspection limit.

Each micro-batch appends per (pump, hour) vibration sums and counts, sorted by day, as
its own ``batch_id`` partition. State is read per day: only the days the batch touched,
each as its latest compacted base plus the later contributions. Files are sorted by day,
so the day filter skips other row groups through Parquet statistics, and a batch's work
follows the days it touches rather than all history. The batch then appends alerts for touched
pump-hours now above the limit that have none yet. Every few batches the touched days
get a new base version (partition ``upto``); versions depend only on contributions, so
a replayed batch rewrites its own partitions identically. An alert, once raised, stays;
its reported average is the final one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.columns import hour_start
from fleetlens.session import spread
from fleetlens.streaming.batches import COMPACT_EVERY, file_stream, read_batches, read_or_empty, run_batches, write_batch

IMMEDIATE_INSPECTION = 5.5

HOURLY = T.StructType(
    [
        T.StructField("pump_id", T.StringType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("vib_sum", T.DoubleType()),
        T.StructField("vib_n", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
ALERT = T.StructType([T.StructField("pump_id", T.StringType()), T.StructField("hour", T.TimestampNTZType())])
BASE = T.StructType(list(HOURLY.fields) + [T.StructField("upto", T.LongType())])
LOG = T.StructType(list(HOURLY.fields) + [T.StructField("batch_id", T.LongType())])


def fold_hourly(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("pump_id", "hour", "day").agg(F.sum("vib_sum").alias("vib_sum"), F.sum("vib_n").alias("vib_n"))


def hourly_totals(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("pump_id", "hour").agg(
        F.when(F.sum("vib_n") > 0, F.sum("vib_sum") / F.sum("vib_n")).alias("avg_vibration"), F.max("current").alias("current")
    )


def state_of_days(spark: SparkSession, store: str, batch_id: int, days: list | None) -> DataFrame:
    """Hourly sums and counts up to ``batch_id`` for the given days (all days when None), not yet folded.

    ``current`` marks those that the batch itself added.
    """
    base = read_or_empty(spark, f"{store}/hourly_base", BASE).where(F.col("upto") < batch_id)
    log = read_or_empty(spark, f"{store}/hourly", LOG).where(F.col("batch_id") <= batch_id)
    if days is not None:
        base = base.where(F.col("day").isin(days))
        log = log.where(F.col("day").isin(days))
    last = base.groupBy("day").agg(F.max("upto").alias("last"))
    latest = base.join(last, "day").where(F.col("upto") == F.col("last")).select(*HOURLY.fieldNames(), F.lit(False).alias("current"))
    recent = (
        log.join(last, "day", "left")
        .where(F.col("batch_id") > F.coalesce(F.col("last"), F.lit(-1)))
        .select(*HOURLY.fieldNames(), (F.col("batch_id") == batch_id).alias("current"))
    )
    return spread(latest.unionByName(recent), "pump_id", "hour")


def stream_vibration_alerts(
    spark: SparkSession,
    source: str,
    store: str,
    limit: float = IMMEDIATE_INSPECTION,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> None:
    hourly_path, base_path, alerts_path = f"{store}/hourly", f"{store}/hourly_base", f"{store}/alerts"

    def update(batch: DataFrame, batch_id: int) -> None:
        # The batch's hourly sums feed the log, the touched keys and the touched days.
        part = (
            spread(batch.select("pump_id", hour_start("timestamp").alias("hour"), "pump_vibration_rms"), "pump_id", "hour")
            .groupBy("pump_id", "hour")
            .agg(F.sum("pump_vibration_rms").alias("vib_sum"), F.count("pump_vibration_rms").alias("vib_n"))
            .withColumn("day", F.to_date("hour"))
            .persist()
        )
        write_batch(part.sortWithinPartitions("day"), hourly_path, batch_id)
        # The days this batch touched: a handful, bounded by how late readings arrive.
        days = [r.day for r in part.select("day").distinct().collect()]
        state = state_of_days(spark, store, batch_id, days)
        if batch_id > 0 and batch_id % compact_every == 0 and days:
            (
                fold_hourly(state).withColumn("upto", F.lit(batch_id).cast("bigint"))
                .sortWithinPartitions("day")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("upto")
                .parquet(base_path)
            )
        current = hourly_totals(state.where("pump_id is not null and hour is not null")).where("current")
        earlier = read_batches(spark, alerts_path, ALERT, before=batch_id).select("pump_id", "hour")
        new = current.where(F.col("avg_vibration") > limit).select("pump_id", "hour").join(
            earlier, ["pump_id", "hour"], "left_anti"
        )
        write_batch(new, alerts_path, batch_id)
        part.unpersist()

    run_batches(file_stream(spark, source, schemas.PUMP_TELEMETRY, max_files_per_trigger, pattern), update, f"{store}/checkpoint")


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Alerted pump-hours with their final average vibration."""
    alerts = read_batches(spark, f"{store}/alerts", ALERT).select("pump_id", "hour").distinct()
    totals = hourly_totals(state_of_days(spark, store, 1 << 62, None))
    return alerts.join(totals, ["pump_id", "hour"], "inner").select("pump_id", "hour", "avg_vibration")

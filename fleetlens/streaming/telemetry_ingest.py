"""Ingest sensor readings from a stream into a date-partitioned table without repeats.

A reading is identified by pump, timestamp and its four values (null equals null, NaN
equals NaN); of several copies the one received first is kept, whatever the lateness.
The table is append-only. Each micro-batch keeps the first copy of each identity in the
batch, reads back only the identity columns of stored rows in the dates and time ranges
it touches (literal filters, so Parquet skips other partitions and row groups), drops
identities already stored with the same or an earlier arrival, and appends the rest. A copy
that arrived earlier but came in a later batch is appended too, and reading the table keeps
the earliest, so the result does not depend on how the stream is cut. An append commits as a whole,
and a replayed batch finds its own earlier rows in the duplicate check, so stops and
restarts neither lose nor repeat readings; existing data is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.session import materialize
from fleetlens.streaming.batches import file_stream, read_if_exists, run_batches

IDENTITY = ("pump_id", "timestamp", "pump_vibration_rms", "flow_rate_lps", "pipe_pressure_psi", "chlorine_level_ppm")
INGESTED = T.StructType(list(schemas.PUMP_TELEMETRY.fields) + [T.StructField("reading_date", T.DateType())])


def first_copies(readings: DataFrame) -> DataFrame:
    """One row per reading identity with its earliest received_at and its reading date."""
    return readings.groupBy(*IDENTITY).agg(F.min("received_at").alias("received_at")).withColumn(
        "reading_date", F.to_date("timestamp")
    )


def _stored_near(spark: SparkSession, target: str, fresh: DataFrame) -> DataFrame | None:
    """Identity columns of stored rows in the batch's dates and time ranges (None if none stored)."""
    stored = read_if_exists(spark, target, INGESTED)
    if stored is None:
        return None
    # One (date, first, last) row per date the batch touches: a handful of rows.
    ranges = fresh.groupBy("reading_date").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).collect()
    if not ranges:
        return None
    near = F.col("reading_date").isin([r.reading_date for r in ranges])
    near = near & F.col("timestamp").between(F.lit(min(r.lo for r in ranges)), F.lit(max(r.hi for r in ranges)))
    return stored.where(near).select(*IDENTITY, "received_at")


def ingest_telemetry_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> None:
    """Consume the readings under ``source`` into ``target`` (partitioned by reading_date)."""

    def append_new(batch: DataFrame, batch_id: int) -> None:
        # The batch's first copies feed both the range lookup and the write.
        fresh = first_copies(batch).persist()
        stored = _stored_near(spark, target, fresh)
        new = fresh
        if stored is not None:
            same = [fresh[c].eqNullSafe(stored[c]) for c in IDENTITY]
            new = fresh.join(stored, [*same, stored["received_at"] <= fresh["received_at"]], "left_anti")
        new = new.select(*INGESTED.fieldNames())
        new.hint("rebalance", "reading_date").write.mode("append").partitionBy("reading_date").parquet(target)
        fresh.unpersist()

    stream = file_stream(spark, source, schemas.PUMP_TELEMETRY, max_files_per_trigger, pattern)
    run_batches(stream, append_new, f"{checkpoint}/stream")


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return first_copies(spark.read.schema(INGESTED).parquet(target)).select(*INGESTED.fieldNames())


def compact_ingested(spark: SparkSession, target: str, dates: list) -> None:
    """Rewrite the given reading-date partitions of ``target`` as few files each.

    Frequent micro-batches leave several small files per date; this folds them into files of
    the advisory partition size, so that a large date is still written by several tasks. The rows are staged under the shared checkpoint folder first, so the
    partitions are never read while they are being replaced. Run it on dates that no
    longer receive late readings.
    """
    if not dates:
        return
    rows = read_ingested(spark, target).where(F.col("reading_date").isin(list(dates)))
    staged = materialize(rows)
    (
        staged.hint("rebalance", "reading_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("reading_date")
        .parquet(target)
    )

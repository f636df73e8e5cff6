"""Load landed fault-export files exactly once, and merge them into the fault history.

The ingest consumes export lines as a stream and appends the lines that are not stored yet,
going by file name and line number. So a line is loaded once, whether its file arrives in
several batches, a batch is replayed after a failure or a rerun starts from a fresh checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.sources.fault_exports import parse_export_lines
from fleetlens.streaming.batches import file_stream, read_or_empty, run_batches

TYPED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("fault_history_id", T.StringType()),
        T.StructField("pump_id", T.StringType()),
        T.StructField("fault_code", T.StringType()),
        T.StructField("fault_date", T.DateType()),
        T.StructField("reset_method", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
    ]
)
QUARANTINE = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.IntegerType()), T.StructField("line", T.StringType())]
)


def ingest_fault_exports(
    spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None, pattern: str | None = None
) -> None:
    """Consume export lines under ``source`` into ``<store>/rows`` and ``<store>/quarantine``."""
    rows_path, quarantine_path = f"{store}/rows", f"{store}/quarantine"
    line = ["file_name", "line_number"]

    def load(batch: DataFrame, batch_id: int) -> None:
        stored = [read_typed_exports(spark, store).select(line), read_quarantine(spark, store).select(line)]
        new_lines = batch.dropDuplicates(line).join(stored[0].unionByName(stored[1]), line, "left_anti")
        typed, quarantined = parse_export_lines(new_lines)
        typed.select(*TYPED.fieldNames()).write.mode("append").parquet(rows_path)
        quarantined.select(*QUARANTINE.fieldNames()).write.mode("append").parquet(quarantine_path)

    stream = file_stream(spark, source, schemas.FAULT_EXPORT_LINES, max_files_per_trigger, pattern)
    run_batches(stream, load, f"{store}/checkpoint")


def read_typed_exports(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/rows", TYPED)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/quarantine", QUARANTINE)


FAULT_COLUMNS = ("fault_history_id", "pump_id", "fault_code", "fault_date", "reset_method")
MERGED = T.StructType(
    list(schemas.FAULT_HISTORY.fields)
    + [
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
    ]
)


def merge_fault_history(history: DataFrame, typed_exports: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Newest version of every fault id: the export row of the latest file wins, else history.

    Versions are ordered by (source rank, file_modified, file_name, line_number), so the
    winner is one ``max`` per id, which is associative: merging files one at a time or all
    at once, or merging the same files again, gives the same table. ``stored`` is the result
    of an earlier merge, with its provenance columns.
    """
    versions = history.select(
        *FAULT_COLUMNS,
        F.lit(0).alias("source_rank"),
        F.lit(None).cast("timestamp_ntz").alias("file_modified"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_number"),
    )
    exports = typed_exports.select(
        *FAULT_COLUMNS, F.lit(1).alias("source_rank"), "file_modified", "file_name", "line_number"
    )
    versions = versions.unionByName(exports)
    if stored is not None:
        versions = versions.unionByName(stored.select(*MERGED.fieldNames()))
    versions = versions.where(F.col("fault_history_id").isNotNull())
    order = ("source_rank", "file_modified", "file_name", "line_number", *FAULT_COLUMNS[1:])
    winner = versions.groupBy("fault_history_id").agg(F.max(F.struct(*order)).alias("w"))
    return winner.select("fault_history_id", *[F.col(f"w.{c}").alias(c) for c in (*FAULT_COLUMNS[1:], *order[:4])]).select(
        *MERGED.fieldNames()
    )


VERSIONED = T.StructType([*MERGED.fields, T.StructField("version", T.IntegerType())])


def _latest(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The newest version of the stored history and its number (0 if there is none)."""
    stored = read_or_empty(spark, table, VERSIONED)
    version = stored.agg(F.max("version")).scalar()
    number = spark.range(1).select(F.coalesce(version, F.lit(0))).first()[0]
    return stored.where(F.col("version") == number), number


def update_fault_history_table(spark: SparkSession, table: str, history: DataFrame, typed_exports: DataFrame) -> None:
    """Merge the history and new export rows into the stored table at ``table``.

    The result is written as a new version beside the one it was made from, so readers always
    find a whole table and a failed run loses nothing. Earlier versions are left in place.
    """
    stored, number = _latest(spark, table)
    merged = merge_fault_history(history, typed_exports, stored)
    merged.withColumn("version", F.lit(number + 1)).write.mode("append").partitionBy("version").parquet(table)


def read_fault_history(spark: SparkSession, table: str) -> DataFrame:
    return _latest(spark, table)[0].select(*FAULT_COLUMNS)

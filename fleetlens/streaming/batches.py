"""Building blocks for incremental jobs driven by Structured Streaming.

Jobs read their sources as file streams and do their work in ``foreachBatch``. Tables a
batch writes are partitioned by ``batch_id`` and written with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output instead of adding
to it; the streaming checkpoint records which source files each batch consumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """A Parquet file stream over the folder ``path``; files are taken oldest first.

    ``pattern`` keeps only file names matching a glob, e.g. one table among several.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Where the files of a stored table lie, as a folder and a file-name glob for ``file_stream``.

    ``<folder>/<table>.parquet`` may be one file or, as Spark writes tables, a folder of part files.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jvm_path)
    return (path, None) if stored.isDirectory() else (folder, f"{table}.parquet")


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``process`` on each micro-batch; returns the query, to watch or stop it.

    Without ``processing_time`` the query consumes what is available and stops
    (``availableNow``); schedule it as often as the freshness target needs. With it the
    query keeps running and triggers at that interval.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_batch(df: DataFrame, target: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``target``, replacing that partition only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(target)
    )


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` if nothing was written yet."""
    stored = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned table, optionally only of batches before ``before``."""
    df = read_or_empty(spark, path, T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    return df if before is None else df.where(F.col("batch_id") < before)


COMPACT_EVERY = 16


def folded_state(
    spark: SparkSession,
    log_path: str,
    base_path: str,
    schema: T.StructType,
    batch_id: int,
    fold: Callable[[DataFrame], DataFrame],
    every: int = COMPACT_EVERY,
) -> DataFrame:
    """All contributions up to ``batch_id``, folded, reading a bounded amount of state.

    State is the latest folded base written before this batch (partition ``upto``) plus
    the contribution partitions after it. Every ``every`` batches the result is written as
    a new base, so a batch never re-reads more than ``every`` contribution partitions. A
    base depends only on contributions, so a replayed batch rewrites it identically.
    """
    with_upto = T.StructType(list(schema.fields) + [T.StructField("upto", T.LongType())])
    bases = read_or_empty(spark, base_path, with_upto).where(F.col("upto") < batch_id)
    last = bases.agg(F.max("upto")).scalar()
    base = bases.where(F.col("upto") == last).select(*schema.fieldNames())
    since = F.coalesce(last, F.lit(-1))
    recent = read_batches(spark, log_path, schema).where(
        (F.col("batch_id") > since) & (F.col("batch_id") <= batch_id)
    ).select(*schema.fieldNames())
    current = fold(base.unionByName(recent))
    if batch_id > 0 and batch_id % every == 0:
        (
            current.withColumn("upto", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("upto")
            .parquet(base_path)
        )
        current = read_or_empty(spark, base_path, with_upto).where(F.col("upto") == batch_id).select(*schema.fieldNames())
    return current

"""Load each newly landed file of a folder exactly once into a Parquet table.

A file stream reads new files with a fixed schema; the Parquet sink records committed
batches in its own log, and the checkpoint records consumed files, so a rerun or a
restart loads no file twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ingest_new_files(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    file_format: str = "csv",
    options: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Append the rows of files that landed under ``source`` since the last run to ``target``.

    ``file_format`` is any file source (``csv``, ``json``, ``parquet``, ``text``); CSV
    files are read with one header line. Returns the target table.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format == "csv":
        reader = reader.option("header", "true").option("quote", '"').option("escape", '"')
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    writer = reader.load(source).writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(schema).parquet(target)

"""Readers and writers for the files of a landing area and for typed fleet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKENS = ("NULL", "null", "", "N/A", "n/a")


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV with one header line and optional ``"`` quoting; fields bind by position.

    Malformed rows fail the read (``FAILFAST``); the failure surfaces when the rows are
    written or read in full.
    """
    return spark.read.csv(path, schema=schema, header=True, quote='"', escape='"', mode="FAILFAST", enforceSchema=True)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: path, whole content and modification time.

    Spark's file sources skip zero-length files, so those are found from the file
    system's metadata listing and added with empty content.
    """
    texts = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    )
    empty = spark.createDataFrame(empty_files(spark, path), "path string, modified_at timestamp_ntz").select(
        "path", F.lit("").alias("content"), "modified_at"
    )
    return texts.unionByName(empty)


def empty_files(spark: SparkSession, path: str) -> list[tuple]:
    """(path, modification time) of the zero-length files under ``path``, from metadata only."""
    import datetime as dt

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    entries = fs.listFiles(root, True)
    while entries.hasNext():
        status = entries.next()
        if status.getLen() == 0 and not status.getPath().getName().startswith(("_", ".")):
            stamp = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
            found.append((status.getPath().toString(), stamp))
    return found


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` (recursively) with size in bytes and modification time.

    Only file metadata is read: the binary content column is pruned from the scan.
    Zero-length files, which the file source skips, come from the metadata listing.
    """
    empty = spark.createDataFrame(empty_files(spark, path), "path string, modification_time timestamp_ntz").select(
        "path", F.lit(0).cast("bigint").alias("length"), "modification_time"
    )
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            F.col("path"),
            F.col("length").cast("bigint").alias("length"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        )
        .unionByName(empty)
    )


def landing_listing(report_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """The landing area as a listing, computed from the tables that stand in for its files.

    A report file's bytes are its UTF-8 content; an export file's bytes are its lines in
    order, each followed by a newline. Lengths are summed without assembling any file.
    """
    reports = report_files.groupBy("path").agg(
        F.max(F.octet_length("content")).cast("bigint").alias("length"),
        F.max("modified_at").alias("modification_time"),
    )
    exports = (
        export_lines.dropDuplicates(["file_name", "line_number"])
        .groupBy(F.col("file_name").alias("path"))
        .agg(
            F.sum(F.octet_length("line") + 1).cast("bigint").alias("length"),
            F.max("file_modified").alias("modification_time"),
        )
    )
    return reports.unionByName(exports)


def write_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or replace a Parquet table at ``target`` and return it as stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)

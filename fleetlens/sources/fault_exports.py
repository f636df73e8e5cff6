"""Lenient parsing of fault-export CSV lines into typed fault rows plus a quarantine.

Exports arrive as raw lines ``(file_name, line_number, line, file_modified)``. Parsing is
one projection per line: a regex walks the comma-separated fields, honouring double
quotes (a doubled quote is one quote) and backslash-escaped commas in unquoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.columns import let
from fleetlens.sources.files import NULL_TOKENS

# One field of a line that has a comma put in front: a quoted field (with optional
# surrounding spaces) or a run of other characters, where a backslash may escape a comma.
# Possessive repeats keep the matching of long fields from recursing.
FIELD_PATTERN = r',( *"[^"]*+(?:""[^"]*+)*+" *|[^,\\]*+(?:\\,?[^,\\]*+)*+)'


def _clean(raw: Column) -> Column:
    trimmed = F.trim(raw)
    quoted = F.startswith(trimmed, F.lit('"')) & F.endswith(trimmed, F.lit('"')) & (F.length(trimmed) >= 2)
    unquoted = F.regexp_replace(F.substring(trimmed, 2, F.length(trimmed) - 2), '""', '"')
    unescaped = F.regexp_replace(trimmed, r"\\,", ",")
    value = F.trim(F.when(quoted, unquoted).otherwise(unescaped))
    return F.when(~value.isin(*NULL_TOKENS), value)


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed fault rows and quarantined lines of the given export lines.

    Header lines (line 1) and empty lines are skipped. A line whose non-null fault_date is
    not a real ``yyyy-MM-dd`` date is quarantined instead of typed.
    """
    good, quarantine = parse_csv_lines(lines, schemas.FAULT_HISTORY, keep=("file_modified",))
    return good.withColumn("line_number", F.col("line_number").cast("int")), quarantine


def parse_csv_lines(
    lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Lenient typed parse of raw CSV lines into any schema, fields bound by position.

    The same field rules as the exports apply; dates must be ``yyyy-MM-dd`` and
    timestamps ``yyyy-MM-dd HH:mm:ss``. A line with a non-null field that cannot be typed
    is quarantined. Returns (typed rows with file_name, line_number and the ``keep``
    columns, quarantine).
    """
    body = lines.select(
        "file_name", "line_number", "line", *keep, F.regexp_replace("line", "\r$", "").alias("text")
    ).where((F.col("line_number") > 1) & (F.col("text") != ""))
    fields = let(
        F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD_PATTERN), 1),
        lambda raw: F.transform(F.slice(raw, 1, len(schema.fields)), _clean),
    )
    raw = body.select(
        "file_name",
        "line_number",
        "line",
        *keep,
        *[F.try_element_at(fields, F.lit(i + 1)).alias(f"__raw{i}") for i in range(len(schema.fields))],
    )
    typed_cols, failures = [], F.lit(False)
    for i, field in enumerate(schema.fields):
        text = F.col(f"__raw{i}")
        if isinstance(field.dataType, T.DateType):
            value = F.when(F.regexp_like(text, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")), F.try_to_date(text, "yyyy-MM-dd"))
        elif isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
            value = F.when(F.regexp_like(text, F.lit(pattern)), text.try_cast(field.dataType))
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
        typed_cols.append(value.alias(field.name))
        failures = failures | (text.isNotNull() & value.isNull())
    parsed = raw.select("file_name", "line_number", "line", *keep, *typed_cols, failures.alias("__bad"))
    good = parsed.where(~F.col("__bad")).select("file_name", "line_number", *schema.fieldNames(), *keep)
    quarantine = parsed.where(F.col("__bad")).select("file_name", "line_number", "line")
    return good, quarantine


def load_csv_lenient(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read CSV files under ``path`` leniently into ``schema``; returns (rows, quarantine)."""
    good, quarantine = parse_csv_lines(read_export_files(spark, path), schema)
    return good.select(*schema.fieldNames()), quarantine


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of CSV files under ``path`` as (file_name, line_number, line, file_modified)."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
    )
    # A final newline ends the last line rather than starting an empty one.
    split = let(
        F.split("value", "\n"),
        lambda parts: F.when(F.endswith(F.col("value"), F.lit("\n")), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts),
    )
    lines = files.select("file_name", "file_modified", F.posexplode(split).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_number"), "line", "file_modified")

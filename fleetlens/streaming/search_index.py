"""Keep a stored report search index current as report files land.

Report files are consumed as a stream in modification order. A batch indexes only paths
that earlier batches have not indexed, and writes their postings and document entries as
its own ``batch_id`` partition. Postings of a report depend on that report alone, so the
stored index equals a full rebuild however the files are split into runs. Run it on a
schedule (or with ``processing_time``) shorter than the seven-day freshness target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.operators.reports import maintenance_reports
from fleetlens.operators.search import SearchIndex, build_search_index
from fleetlens.streaming.batches import file_stream, read_batches, run_batches, write_batch

POSTINGS = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("file_name", T.StringType()), T.StructField("tf", T.LongType())]
)
DOCUMENTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("pump_id", T.StringType()),
        T.StructField("incident_id", T.StringType()),
    ]
)


def refresh_report_search_index(
    spark: SparkSession,
    source: str,
    store: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    pattern: str | None = None,
) -> None:
    postings_path, documents_path = f"{store}/postings", f"{store}/documents"

    def index(batch: DataFrame, batch_id: int) -> None:
        indexed = read_batches(spark, documents_path, DOCUMENTS, before=batch_id).select("file_name")
        new = maintenance_reports(batch).join(indexed, "file_name", "left_anti")
        built = build_search_index(new)
        write_batch(built.postings, postings_path, batch_id)
        write_batch(built.documents, documents_path, batch_id)

    stream = file_stream(spark, source, schemas.REPORT_FILES, max_files_per_trigger, pattern)
    run_batches(stream, index, f"{store}/checkpoint", processing_time)


def read_index(spark: SparkSession, store: str) -> SearchIndex:
    return SearchIndex(
        read_batches(spark, f"{store}/postings", POSTINGS).select(*POSTINGS.fieldNames()),
        read_batches(spark, f"{store}/documents", DOCUMENTS).select(*DOCUMENTS.fieldNames()),
    )

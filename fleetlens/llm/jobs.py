"""Apply the operators to the tables of a corpus folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.encoding import tokenizer_file
from fleetlens.llm.exact_dedup import exact_duplicates
from fleetlens.llm.mixing import mixing_plan
from fleetlens.llm.near_duplicates import near_duplicate_groups
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import score_documents
from fleetlens.llm.repeated_spans import remove_repeated_spans, span_digests
from fleetlens.llm.simhash import simhash_groups
from fleetlens.llm.token_counts import named_token_counts, token_stream_blocks
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.warc import read_captures, read_index, write_archives, write_index
from fleetlens.session import materialize, new_run_folder

#: The id of <|endoftext|>, which no text is encoded to; streams without an index need such a separator.
END_OF_TEXT = 50256


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text apart from white space, and which one stays."""
    return exact_duplicates(read_corpus(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes at weights 5, 2 and 1."""
    plan = mixing_plan(read_corpus(spark, folder).select("doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, counted by the end ids in token streams without an index."""
    blocks = materialize(token_stream_blocks(read_corpus(spark, folder), tokenizer_file(), end_id=END_OF_TEXT))
    return named_token_counts(blocks, end_id=END_OF_TEXT)


def stored_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies in them."""
    path = new_run_folder(spark, "token-files")
    write_token_files(read_corpus(spark, folder), path, tokenizer_file(), end_id=2)
    return read_token_files(spark, path)


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings seen earlier in the corpus."""
    return span_digests(remove_repeated_spans(read_corpus(spark, folder)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones."""
    return score_documents(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return near_duplicate_groups(read_corpus(spark, folder))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash_groups(read_corpus(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, folder), tokenizer_file(), end_id=0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives, index them and list the captures from the index."""
    path = new_run_folder(spark, "archives")
    write_archives(read_corpus(spark, folder, "pages"), f"{path}/warc")
    write_index(read_captures(spark, f"{path}/warc"), f"{path}/index")
    captures = read_index(spark, f"{path}/index")
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "file", "offset", "length")

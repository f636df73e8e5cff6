"""Turn a corpus folder into packed training sequences, in five stages.

Each stage reads the documents that its predecessor kept and writes its own result, so a lost
executor or a stopped run never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.encoding import tokenizer_file
from fleetlens.llm.exact_dedup import distinct_documents
from fleetlens.llm.jobs import read_corpus
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_duplicates import without_near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import accepted_documents
from fleetlens.session import new_run_folder


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return accepted_documents(docs, read_corpus(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ at most in white space."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its shingles."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; returns the packed pieces."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = new_run_folder(spark, f"pipeline/{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Exact deduplication of texts that differ at most in ASCII white space."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import fingerprint_exchange as fx
from fleetlens.session import broadcast_if_small, materialize

#: Slots of the duplicate bitmaps (2 MB); about ten slots for each repeated text keep
#: chance suspects rare. More repeated texts only mean more texts to compare.
SLOT_BITS = 24


def without_spaces(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def repeated_texts(texts: DataFrame, slot_bits: int = SLOT_BITS):
    """Broadcast marks of the fingerprints (column ``fingerprint``) that occur more than once."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (b.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for b in batches)
        return fx.send_blocks(((v, None) for v in values), slot_bits)

    blocks = texts.select("fingerprint").mapInArrow(send, fx.BLOCK_SCHEMA)
    return fx.exchange(blocks, fx.count_levels((2,)), slot_bits)


def repeat_test(documents: DataFrame, slot_bits: int) -> Callable[[Column], Column]:
    """A test of texts without white space: false only where no other document has the same one."""
    marks = repeated_texts(documents.select(F.xxhash64(without_spaces(F.col("text"))).alias("fingerprint")), slot_bits)

    @F.pandas_udf("boolean")
    def may_repeat(fingerprint: pd.Series) -> pd.Series:
        return pd.Series(marks.value.of(fingerprint.to_numpy(np.int64).view(np.uint64)) > 0)

    return lambda bare: may_repeat(F.xxhash64(bare))


def exact_duplicates(documents: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Tasks exchange Golomb-coded fingerprints and learn by bitmap which texts may be repeated;
    only those are shuffled and compared byte by byte. Of equal texts the one with the most
    characters stays, then the one with the smallest ``doc_id``.

    Returns one row per input row: doc_id, keep_id (doc_id of the row that stays), group_size,
    kept, text_sha256 (of the text without white space). A null text counts as empty. Rows that
    repeat a doc_id are rows of their own, of which one stays; a null doc_id comes last.
    """
    return _duplicates(documents, repeat_test(documents, slot_bits))


def _duplicates(documents: DataFrame, may_repeat: Callable[[Column], Column]) -> DataFrame:
    bare = without_spaces(F.col("text"))
    rows = documents.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), bare.alias("bare"))
    rows = rows.withColumn("suspect", may_repeat(F.col("bare"))).withColumn("text_sha256", F.sha2("bare", 256))
    alone = rows.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    suspects = rows.where("suspect")
    best = F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id")))
    groups = (
        suspects.groupBy("text_sha256", "bare")
        .agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
        .select("text_sha256", "group_size", F.col("best.id").alias("keep_id"))
    )
    twin = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy(F.desc("n_chars")))
    members = suspects.select("doc_id", "n_chars", "text_sha256").withColumn("twin", twin)
    grouped = members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("twin") == 1)).alias("kept"), "text_sha256"
    )
    return alone.unionByName(grouped)


def distinct_documents(documents: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """The documents without those that repeat another's text, with all their columns.

    Rows without doc_id stay. Of rows equal in doc_id and, apart from white space, in text, any
    one stays. Texts that surely occur once stay where they are; only the others are joined
    with the copies to drop.
    """
    may_repeat = repeat_test(documents, slot_bits)
    found = _duplicates(documents, may_repeat).where("doc_id is not null and not kept")
    dropped = materialize(found.select("doc_id", "text_sha256", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("twin")).distinct())
    bare = without_spaces(F.col("text"))
    marked = documents.withColumn("__suspect", may_repeat(bare))
    alone = marked.where(~F.col("__suspect")).drop("__suspect")
    suspects = marked.where("__suspect").drop("__suspect").withColumn("__text_key", F.sha2(bare, 256))
    same = lambda other: (suspects["doc_id"] == other["doc_id"]) & (suspects["__text_key"] == other["text_sha256"])
    every, others, twins = (broadcast_if_small(d) for d in (dropped, dropped.where("not twin"), dropped.where("twin")))
    single = suspects.join(every, same(every), "left_anti")
    repeated = suspects.join(twins, same(twins), "left_semi").join(others, same(others), "left_anti")
    kept = single.unionByName(repeated.dropDuplicates(["doc_id", "__text_key"]))
    return alone.unionByName(kept.drop("__text_key"))

"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are dealt to shards so that any two within the radius meet in one. Each shard
becomes a BK-tree: a child hangs on its parent by the number of bits in which they differ, so a
search at distance ``d`` from a node need only follow the edges from ``d - radius`` to
``d + radius``. A tree is searched in the task that holds its shard; no fingerprint passes
through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_digest

from fleetlens.llm.components import connected_components
from fleetlens.session import materialize

SHINGLE_WORDS = 3
SEED = 42
#: Most bits in which linked fingerprints differ.
RADIUS = 3
#: Fingerprints a shard holds on average; one of over eight times as many is dealt anew.
TREE_SIZE = 1024
#: Shingles whose bits are counted at a time.
_SLICE = 1 << 16
#: Comparisons made at a time in a search.
_FRONTIER = 1 << 22
#: Rows without doc_id stand behind all others.
_LAST_ID = np.iinfo(np.int64).max


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed number.

    A bit is set if it is set in over half the hashes of the text's shingles, repeats included.
    Words stand between ASCII white space, with A-Z in lower case. Fewer than ``words`` words
    are one shingle; without words the fingerprint is zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    shingles = zip(*(found[k:] for k in range(words))) if len(found) > words else [found]
    hashes = np.frombuffer(b"".join([xxh64_digest(b" ".join(s), SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(hashes[i : i + _SLICE], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), _SLICE))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


@F.arrow_udf(LongType())
def text_fingerprint(text: pa.Array) -> pa.Array:
    return pa.array([simhash(t or b"") for t in text.cast(pa.large_binary()).to_pylist()], pa.int64())


def finer_masks(mask: int, order: list[int], radius: int, bits: int = 64) -> list[int]:
    """Masks that fix more bits than ``mask``; fingerprints within the radius that agree on it agree on one of them.

    The free bits are dealt to one part more than bits may differ, so at least one part is
    equal. Of each part, at most the first ``bits`` bits in ``order`` are fixed.
    """
    free = [k for k in order if not mask >> k & 1]
    return [mask | sum(1 << k for k in free[part :: radius + 1][:bits]) for part in range(min(radius + 1, len(free)))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def deal_shards(prints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Shards (mask, value) of distinct fingerprints (print); any two within the radius share a shard.

    The first masks fix as many bits as the number of fingerprints calls for, those that split
    them most evenly first. Crowded shards are dealt anew by more bits. That ends, as few
    fingerprints can differ in the bits left.
    """
    n = prints.count()
    shards = prints.select(F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("value"), "print")
    if n <= 8 * tree_size:
        return shards
    shares = prints.agg(*(F.avg(F.getbit("print", F.lit(k))) for k in range(64))).first()
    order = sorted(range(64), key=lambda k: abs(shares[k] - 0.5))
    settled, masks, bits = [], [0], math.ceil(math.log2(n / tree_size))
    while True:
        finer = {m: finer_masks(m, order, radius, bits) for m in masks}
        by_mask = F.create_map(*(F.lit(x) for m, some in finer.items() for x in (_signed(m), [_signed(s) for s in some])))
        shards = shards.select(F.explode(by_mask[F.col("mask")]).alias("mask"), "print")
        shards = materialize(shards.select("mask", F.col("mask").bitwiseAND(F.col("print")).alias("value"), "print"))
        crowded = materialize(shards.groupBy("mask", "value").count().where(F.col("count") > 8 * tree_size).drop("count"))
        if crowded.isEmpty():
            settled.append(shards)
            break
        settled.append(shards.join(crowded, ["mask", "value"], "left_anti"))
        shards = shards.join(crowded, ["mask", "value"], "left_semi")
        masks, bits = sorted({m for some in finer.values() for m in some}), 64
    together = settled[0]
    for more in settled[1:]:
        together = together.unionByName(more)
    return together


class BKForest:
    """One BK-tree for each run of equal ``shards``, over distinct fingerprints within a run."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        n = len(prints)
        self.prints = prints
        self.root = np.zeros(n, np.int64)
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        group, waiting = shards, np.arange(n)
        while len(waiting):
            first = np.append(True, group[1:] != group[:-1])
            head = waiting[np.maximum.accumulate(np.where(first, np.arange(len(waiting)), 0))]
            if len(waiting) == n:
                self.root = head
            waiting, head = waiting[~first], head[~first]
            distance = np.bitwise_count(prints[waiting] ^ prints[head]).astype(np.int64)
            parent[waiting], edge[waiting] = head, distance
            group = head * 65 + distance
            order = np.argsort(group, kind="stable")
            group, waiting = group[order], waiting[order]
        place = np.where(parent < 0, 65 * n, parent * 65 + edge)
        self._children = np.argsort(place, kind="stable")
        self._starts = np.append(0, np.cumsum(np.bincount(place, minlength=65 * n + 1)))

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) within the radius, for queries given by their place in the forest."""
        found, at = [], self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.prints[queries] ^ self.prints[at]).astype(np.int64)
            near = (distance <= radius) & (queries != at)
            found.append((queries[near], at[near]))
            begin = self._starts[at * 65 + np.maximum(distance - radius, 0)]
            count = self._starts[at * 65 + np.minimum(distance + radius, 64) + 1] - begin
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            queries, at = np.repeat(queries, count), self._children[np.repeat(begin, count) + step]
        return tuple(np.concatenate(x) for x in zip(*found))


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of ``a`` and ``b`` pairwise; ``group`` has the smallest member for each member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group = group[group]


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (print) that differ in at most ``radius`` bits.

    Each shard yields at most one link for each member, to the smallest one it is connected
    with there, so dense groups are never written out in pairs.
    """

    def links(shards: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        forest, group = BKForest(shards, prints.view(np.uint64)), np.arange(len(prints))
        step = max(1, _FRONTIER // int(np.bincount(forest.root).max()))
        for i in range(0, len(prints), step):
            group = merge_groups(group, *forest.search(np.arange(i, min(i + step, len(prints))), radius))
        linked = np.flatnonzero(group != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[group[linked]])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            starts = np.flatnonzero(np.append(True, (np.diff(held[:2]) != 0).any(axis=0)))
            if starts[-1] >= 8 * tree_size:  # the last shard may go on in the next batch
                yield links(np.searchsorted(starts, np.arange(starts[-1]), "right"), held[2, : starts[-1]])
                held = held[:, starts[-1] :]
        if held.shape[1]:
            starts = np.flatnonzero(np.append(True, (np.diff(held[:2]) != 0).any(axis=0)))
            yield links(np.searchsorted(starts, np.arange(held.shape[1]), "right"), held[2])

    shards = deal_shards(prints, radius, tree_size).repartition("mask", "value").sortWithinPartitions("mask", "value")
    return shards.mapInArrow(search, "a long, b long")


def simhash_groups(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Connect documents whose fingerprints differ in at most ``radius`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable
    by links, for each row. Null texts are empty; texts without words have fingerprint zero and
    are linked like any other. A null doc_id counts as the largest one. Rows that repeat a
    doc_id are documents of their own.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    rows = materialize(documents.select(key.alias("id"), text_fingerprint("text").alias("print")))
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("id")))
    groups = connected_components(materialize(near_fingerprints(prints, radius)))
    grouped = prints.join(groups, F.col("print") == F.col("node"), "left").select("print", "id", F.coalesce("component", "print").alias("component"))
    first = grouped.groupBy("component").agg(F.min("id").alias("first"))
    classes = grouped.join(first, "component").select("print", "first")
    back = lambda c: F.when(F.col(c) != _LAST_ID, F.col(c))
    return rows.join(classes, "print").select(
        back("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), back("first").alias("component_id")
    )

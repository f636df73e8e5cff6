"""Score the quality of texts with boosted trees over statistics of each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from fleetlens.llm.textbytes import IS_SPACE, RangeHasher, slices, text_buffer
from fleetlens.llm.workers import bound_batches
from fleetlens.session import materialize

#: Documents scoring below this are rejected.
ACCEPTED_FROM = 0.3
TREES, DEPTH, BINS = 24, 4, 64

_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "#$%&*@^~_=+<>{}[]\\/")
_KIND_OF = np.full(256, len(_KINDS), np.uint8)  # other marks
for _k, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes.encode())] = _k
_KIND_OF[128:] = len(_KINDS) + 1
STATISTICS = (*(f"share_{k}" for k in range(len(_KINDS) + 2)), "log_bytes", "word_bytes", "line_words", "distinct_words", "distinct_lines", "alike_neighbours")


def _distinct(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of parts between breaks in each text, how many differ, and how many start like the one before."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = np.flatnonzero(~breaks & (edge[:-1] | np.append(True, breaks[:-1])))
    ends = np.flatnonzero(~breaks & (edge[1:] | np.append(breaks[1:], True))) + 1
    text = np.searchsorted(offsets, begins, "right") - 1
    keys = RangeHasher(data).ranges(begins, ends)
    n = len(offsets) - 1
    order = np.lexsort((keys, text))
    new = np.append(True, (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1]))[: len(keys)]
    same_end = np.append(False, (data[ends[1:] - 1] == data[ends[:-1] - 1]) & (text[1:] == text[:-1]))[: len(keys)]
    return np.bincount(text, minlength=n), np.bincount(text[order][new], minlength=n), np.bincount(text[same_end], minlength=n)


def document_statistics(column: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; an empty or null text has zeros."""
    data, offsets = text_buffer(column)
    size = np.diff(offsets)
    kinds = _KIND_OF[data]
    columns = []
    for kind in range(len(_KINDS) + 2):
        upto = np.append(0, np.cumsum(kinds == kind))
        columns.append((upto[offsets[1:]] - upto[offsets[:-1]]) / np.maximum(size, 1))
    words, distinct_words, alike = _distinct(data, offsets, IS_SPACE[data])
    lines, distinct_lines, _ = _distinct(data, offsets, data == 10)
    columns += [np.log1p(size), size / np.maximum(words, 1), words / np.maximum(lines, 1)]
    columns += [distinct_words / np.maximum(words, 1), distinct_lines / np.maximum(lines, 1), alike / np.maximum(words, 1)]
    return np.stack(columns, 1).astype(np.float32)


@F.arrow_udf(ArrayType(FloatType()))
def text_statistics(text: pa.Array) -> pa.Array:
    parts = slices(pa.RecordBatch.from_arrays([text], ["text"]), "text")
    rows = np.concatenate([np.zeros((0, len(STATISTICS)), np.float32), *(document_statistics(part.column("text")) for part in parts)])
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


@dataclass(frozen=True)
class FlatTrees:
    """Boosted trees as arrays: the children of node ``n`` are ``2n + 1`` and ``2n + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row; all rows go down a tree together, level by level."""
        total = np.zeros(len(statistics))
        rows = np.arange(len(statistics))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(statistics), np.int64)
            n_inner = len(feature)
            for _ in range(n_inner.bit_length()):
                node = 2 * node + 1 + (statistics[rows, feature[node]] > threshold[node])
            total += leaf[node - n_inner]
        return 1 / (1 + np.exp(-2 * total))


def _flatten(model, depth: int) -> FlatTrees:
    inner = 2**depth - 1
    n = len(model.trees)
    feature, threshold, leaf = np.zeros((n, inner), np.int64), np.full((n, inner), np.inf), np.zeros((n, inner + 1))

    def fill(k: int, node, at: int, weight: float) -> None:
        if at >= inner:
            leaf[k, at - inner] = weight * node.prediction()
        elif node.subtreeDepth() == 0:  # a leaf above the last level stands for all below it
            fill(k, node, 2 * at + 1, weight)
            fill(k, node, 2 * at + 2, weight)
        else:
            feature[k, at], threshold[k, at] = node.split().featureIndex(), node.split().threshold()
            fill(k, node.leftChild(), 2 * at + 1, weight)
            fill(k, node.rightChild(), 2 * at + 2, weight)

    for k, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        fill(k, tree._call_java("rootNode"), 0, weight)
    return FlatTrees(feature, threshold, leaf)


def fit_quality(labelled: DataFrame, depth: int = DEPTH) -> FlatTrees:
    """Fit trees to all rows of ``labelled`` (statistics, label 0 or 1), distributed by Spark.

    Without rows every score is 0.5; with one label only, nearly that label.
    """
    counts = {row.label: row["count"] for row in labelled.where("label is not null").groupBy("label").count().collect()}
    if len(counts) < 2:
        margin = 0.0 if not counts else 3.0 if 1 in counts else -3.0
        return FlatTrees(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.full((1, 2), margin))
    rows = labelled.where("label is not null").select(array_to_vector(F.col("statistics").cast("array<double>")).alias("features"), F.col("label").cast("double").alias("label"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=depth, maxBins=BINS, stepSize=0.3, seed=5)
    return _flatten(trees.fit(rows), depth)


def quality_score(statistics: Column, trees: FlatTrees) -> Column:
    @F.arrow_udf(DoubleType())
    def score(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(STATISTICS))
        return pa.array(trees.scores(values))

    return score(statistics)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, FlatTrees]:
    """Statistics of all documents (doc_id, statistics), and trees fitted to those with a label and not held out."""
    bound_batches(documents.sparkSession)
    statistics = materialize(documents.select("doc_id", text_statistics("text").alias("statistics")))
    marked = labels.select("doc_id", F.col("quality").alias("label")).where(~is_held_out(F.col("doc_id")))
    return statistics, fit_quality(statistics.join(marked, "doc_id"))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1), predicted (1: accepted).

    Learns from ``labels`` (doc_id, quality) only where the id is not held out. Nothing but the
    text enters a score. Null texts are empty and get a score as well.
    """
    statistics, trees = learn_quality(documents, labels)
    scored = statistics.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("statistics"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_FROM).cast("int"))


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns; no text is shuffled."""
    _, trees = learn_quality(documents, labels)
    return documents.where(quality_score(text_statistics("text"), trees) >= ACCEPTED_FROM)

"""Search reports by likeness of meaning over the whole vocabulary.

A text's vector has two parts of fixed weight. One holds its words, weighted by rarity. The
other is their sum in a space of few dimensions, in which words lie close that occur in the same
reports: each report gets a random direction, a word the sum of the directions of its reports,
and a text the sum of its words. That is one step of a randomised factorisation of the table of
reports and words. Reports and requests get their vectors by the same steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import tokens
from fleetlens.session import materialize

#: Words are hashed to so many places, which bounds what the tasks hold of the vocabulary.
PLACES = 1 << 18
#: Dimensions of the shared space: one for each bit of a report's hash.
DIMENSIONS = 64
#: Share of the shared space in a likeness; the rest goes by the words themselves.
SHARED_WEIGHT = 0.2
#: Requests compared with all reports at a time.
REQUEST_BLOCK = 1024

FOUND = "query_id string, file_name string, pump_id string, incident_id string, score double"


def word_places(words: Column) -> Column:
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(PLACES)).cast("int"))


@dataclass(frozen=True)
class WordSpace:
    """Rarity of the word at each place, and its direction in the shared space."""

    rarity: np.ndarray
    directions: np.ndarray

    def vector(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A text's distinct places, their weights, and its direction; both parts of unit length."""
        place, count = np.unique(places, return_counts=True)
        weight = count * self.rarity[place]
        direction = weight @ self.directions[place]
        return place, weight / np.linalg.norm(weight), direction / max(np.linalg.norm(direction), np.finfo(float).tiny)


def fit_word_space(reports: DataFrame) -> WordSpace:
    """Learn the space from reports given by the ``places`` of their words.

    The driver gets one row for each place at most, whatever the number of reports.
    """
    signs = F.xxhash64("places")
    words = reports.select(signs.alias("signs"), (1 / F.size("places")).alias("share"), F.explode("places").alias("place"))
    sums = F.array(*(F.sum(F.when(F.getbit("signs", F.lit(k)) == 1, F.col("share")).otherwise(-F.col("share"))) for k in range(DIMENSIONS)))
    directions = words.groupBy("place").agg(sums.cast("array<float>").alias("direction")).toArrow()
    reached = reports.select(F.explode(F.array_distinct("places")).alias("place")).groupBy("place").count().toArrow()
    rarity, table = np.zeros(PLACES), np.zeros((PLACES, DIMENSIONS), np.float32)
    rarity[reached["place"].to_numpy()] = np.log((1 + reports.count()) / reached["count"].to_numpy()) + 0.1
    place = directions["place"].to_numpy()
    table[place] = directions["direction"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    return WordSpace(rarity, table)


def search_by_meaning(reports: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` reports for each request by cosine, among those of its pump and incident where set.

    Scores are rounded to six places and ties go by file_name. Words that no report has are
    left out of a request; texts without any other word take no part. Requests are compared
    with all reports in blocks, and each task passes on at most ``k`` reports for each request
    and batch.
    """
    found = tokens("content")
    texts = reports.select("file_name", "pump_id", "incident_id", found.alias("words")).where(F.size("words") > 0)
    texts = materialize(texts.select("file_name", "pump_id", "incident_id", "words", word_places(F.col("words")).alias("places")))
    wanted = queries.select("query_id", "pump_id", "incident_id", F.posexplode(tokens("query_text")).alias("nth", "word"))
    known = texts.select(F.explode("words").alias("word")).join(wanted.select("word").distinct(), "word", "left_semi").distinct()
    asked = wanted.join(known, "word").groupBy("query_id", "pump_id", "incident_id").agg(F.collect_list("word").alias("words"))
    requests = materialize(asked.select("query_id", "pump_id", "incident_id", word_places(F.col("words")).alias("places"))).toLocalIterator()
    spark = reports.sparkSession
    space = spark.sparkContext.broadcast(fit_word_space(texts))
    best = spark.createDataFrame([], FOUND)
    while block := list(islice(requests, REQUEST_BLOCK)):
        scored = texts.select("file_name", "pump_id", "incident_id", "places").mapInArrow(_scorer(space, block, k), FOUND)
        best = best.unionByName(scored)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "file_name")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    result = materialize(best.select("query_id", "rank", "file_name", "pump_id", "incident_id", "score"))
    space.destroy()
    return result


def _scorer(space, block: list, k: int):
    """Score batches of reports against a block of requests; keeps the best ``k`` of each batch."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of = np.zeros(PLACES, np.int64)  # row 0 of the weights is for words that no request has
        vectors = [space.value.vector(np.array(q.places)) for q in block]
        asked = np.unique(np.concatenate([place for place, _, _ in vectors]))
        row_of[asked] = np.arange(1, len(asked) + 1)
        weights, directions = np.zeros((len(asked) + 1, len(block))), np.array([d for _, _, d in vectors])
        for i, (place, weight, _) in enumerate(vectors):
            weights[row_of[place], i] = weight
        for batch in batches:
            names, pumps, incidents = (np.array(batch.column(c).to_pylist(), object) for c in ("file_name", "pump_id", "incident_id"))
            scores = np.empty((batch.num_rows, len(block)))
            for i, places in enumerate(batch.column("places")):
                place, weight, direction = space.value.vector(places.values.to_numpy())
                scores[i] = (1 - SHARED_WEIGHT) * (weight @ weights[row_of[place]]) + SHARED_WEIGHT * (directions @ direction)
            scores = scores.round(6)
            for i, q in enumerate(block):
                passes = np.full(len(names), True)
                for value, column in ((q.pump_id, pumps), (q.incident_id, incidents)):
                    if value is not None:
                        passes &= column == value
                at = np.flatnonzero(passes)
                at = at[np.lexsort((names[at].astype(str), -scores[at, i]))[:k]]
                columns = [np.full(len(at), q.query_id, object), names[at], pumps[at], incidents[at]]
                arrays = [*(pa.array(c.tolist(), pa.string()) for c in columns), pa.array(scores[at, i])]
                yield pa.RecordBatch.from_arrays(arrays, ["query_id", "file_name", "pump_id", "incident_id", "score"])

    return score

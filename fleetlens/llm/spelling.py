"""Group the words of a corpus by spelling: words that one letter more, less or other tells apart.

Such words have letter counts at a squared distance of at most two. Words are put in blocks of
one length and one spread over a few groups of letters, so that near words lie in the same or in
adjacent blocks. A matrix product of two blocks' letter counts gives all distances at once; only
the few pairs at most two apart are compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize

#: Latin letters, as code points below 256.
RUN = re.compile(rb"[A-Za-z\xC0-\xFF]+")
#: Columns of the letter counts. Accented letters share them with plain ones, which can only add pairs to compare.
COLUMNS = 32
#: Groups of letters that the blocks keep apart.
LETTER_GROUPS = 5
#: Words and letters in a block at most; larger ones are cut.
BLOCK_WORDS, BLOCK_LETTERS = 2048, 1 << 16
#: Distinct words a task counts before it passes them on.
COUNTED_WORDS = 300_000


def latin_bytes(text: str | None) -> bytes:
    """The text with one byte for each character and A-Z in lower case; characters beyond U+00FF become ``?``."""
    return (text or "").encode("latin-1", "replace").lower()


def word_counts(documents: DataFrame) -> DataFrame:
    """Words (word, n): maximal runs of letters up to U+00FF in the texts, with only A-Z in lower case."""

    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words]), pa.array(list(words.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(RUN.findall(latin_bytes(text.as_py())))
                if len(words) >= COUNTED_WORDS:
                    yield counted(words)
                    words.clear()
        yield counted(words)

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: bytes, length: int) -> np.ndarray:
    """Words of one length, written one after another, as a row of letters each."""
    return np.frombuffer(words, np.uint8).reshape(-1, length)


def letter_counts(words: np.ndarray, columns: int = COLUMNS) -> np.ndarray:
    """How often each word has the letters of each column: those with one remainder of their code."""
    n = len(words)
    cells = np.arange(n)[:, None] * columns + words % COLUMNS % columns
    return np.bincount(cells.ravel(), minlength=n * columns).reshape(n, columns)


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether one letter tells the words apart, row by row; ``right`` has as many letters or one more."""
    n = left.shape[1]
    same = left == right[:, :n]
    if right.shape[1] == n:
        return same.sum(axis=1) == n - 1
    # Up to the first difference letters agree in place, from there on with the next one.
    before = np.logical_and.accumulate(same, axis=1)
    return (before | (left == right[:, 1:])).all(axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of two blocks that one letter tells apart."""
    exact = np.float32 if right.shape[1] < 2048 else np.float64  # squares of counts must be exact
    x, y = letter_counts(left).astype(exact), letter_counts(right).astype(exact)
    distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance <= 2)
    near = np.zeros(len(i), bool)
    step = max(1, (1 << 24) // right.shape[1])
    for k in range(0, len(i), step):
        near[k : k + step] = one_edit_apart(left[i[k : k + step]], right[j[k : k + step]])
    return i[near], j[near]


def _blocks(words: DataFrame) -> DataFrame:
    """Words in blocks: key, first (the block's first word), length, words, counts, adjacent (keys of blocks to compare with).

    Of two blocks that may hold near words, one has the other among its ``adjacent``; every
    block has itself there.
    """
    steps = np.eye(LETTER_GROUPS, dtype=np.int32)
    replaced = [steps[i] - steps[j] for i in range(LETTER_GROUPS) for j in range(i)]
    offsets = np.array([0 * steps[0], *steps, *replaced], np.int32)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [latin_bytes(w) for w in batch.column("word").to_pylist()]
            spread = np.zeros((len(found), LETTER_GROUPS), np.int32)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            for length in np.unique(sizes).tolist():
                of_length = np.flatnonzero(sizes == length)
                spread[of_length] = letter_counts(letters(b"".join(found[i] for i in of_length), length), LETTER_GROUPS)
            key = pa.array([s.tobytes() for s in spread], pa.binary())
            yield pa.RecordBatch.from_arrays([key, pa.array(found, pa.binary()), batch.column("n")], ["key", "word", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, word, n = batch.column("key").to_pylist(), batch.column("word").to_pylist(), batch.column("n").to_numpy()
            start, rows = 0, []
            for i in range(1, len(key) + 1):
                most = min(BLOCK_WORDS, max(1, BLOCK_LETTERS // len(word[start])))
                if i == len(key) or key[i] != key[start] or i - start >= most:
                    adjacent = [(np.frombuffer(key[start], np.int32) + o).tobytes() for o in offsets]
                    rows.append((key[start], word[start], len(word[start]), b"".join(word[start:i]), n[start:i].tobytes(), adjacent))
                    start = i
            types = [pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["key", "first", "length", "words", "counts", "adjacent"])

    # Ranges of key and word spread a crowded key over several tasks.
    placed = words.mapInArrow(keys, "key binary, word binary, n long").repartitionByRange("key", "word").sortWithinPartitions("key", "word")
    return placed.mapInArrow(cut, "key binary, first binary, length int, words binary, counts binary, adjacent array<binary>")


def _best(place: np.ndarray, partner: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each place: the number of its partners, and the most frequent one (the first of equals)."""
    order = np.lexsort((partner, -n[partner], place))
    place, partner = place[order], partner[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    return place[first], np.diff(first, append=len(place)), partner[first]


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct words (word, n) that has near ones: n_near, and the most frequent one as form, with its form_n."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda c: batch.column(c)[row].as_py()
                # A block has one letter more than the one that names it as adjacent, or as many.
                left, right = letters(value("words"), value("length")), letters(value("other_words"), value("other_length"))
                n, other_n = np.frombuffer(value("counts"), np.int64), np.frombuffer(value("other_counts"), np.int64)
                i, j = near_pairs(left, right)
                sides = [(i, j, left, right, other_n)]
                if value("key") != value("other_key") or value("first") != value("other_first"):
                    sides.append((j, i, right, left, n))
                for place, partner, own, other, counts in sides:
                    if len(place):
                        place, n_near, best = _best(place, partner, counts)
                        columns = [_strings(own[place]), pa.array(n_near, pa.int64()), pa.array(counts[best]), _strings(other[best])]
                        yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form_n", "form"])

    blocks = materialize(_blocks(words))
    others = blocks.select(*(F.col(c).alias(f"other_{c}") for c in ("key", "first", "length", "words", "counts")))
    pairs = blocks.withColumn("adjacent", F.explode("adjacent")).join(others, F.col("adjacent") == F.col("other_key"))
    pairs = pairs.where((F.col("key") != F.col("other_key")) | (F.col("first") <= F.col("other_first"))).drop("adjacent")
    found = pairs.mapInArrow(compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("fewer"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.fewer")).alias("form_n"), F.col("best.form").alias("form"))


def _strings(words: np.ndarray) -> pa.Array:
    text, length = words.tobytes().decode("latin-1"), words.shape[1]
    return pa.array([text[i : i + length] for i in range(0, len(text), length)])


def spelling_variants(documents: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Point each word of the texts to the more frequent word it is probably a misspelling of.

    Words are runs of letters up to U+00FF with at least ``min_letters`` letters, found at least
    ``min_count`` times. Two are near if one inserted, deleted or replaced letter tells them
    apart. Returns word, form (the near word found most often, the first in code-point order of
    equals, if it is found at least ``ratio`` times as often; else null), root (the end of the
    chain of forms; the word itself without a form), n, n_near and form_n. Null and empty texts
    have no words, and a table without words gives no rows. Repeated rows count each time.
    """
    words = materialize(word_counts(documents).where((F.col("n") >= min_count) & (F.length("word") >= min_letters)))
    near = words.join(near_words(words), "word", "left")
    named = F.col("form_n") >= ratio * F.col("n")
    near = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(named, F.col(c)).alias(c) for c in ("form", "form_n"))))
    # Counts grow by the ratio at each step of a chain, which bounds its length; each join doubles the part followed.
    most = words.agg(F.max("n")).first()[0] or 1
    longest = math.ceil(math.log(most, ratio)) + 1
    ends = near.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        ends = materialize(ends)
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return near.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Group documents that share most of their word shingles.

Any two sets with a Jaccard likeness of at least ``t`` share one of their first
``n - ceil(t * n) + 1`` elements under every global order of the elements. Candidates must do so
under several orders at once before their whole sets are compared. All orders put rare shingles
first, so passages that many documents share hardly ever make candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import fingerprint_exchange as fx
from fleetlens.llm.components import connected_components
from fleetlens.llm.textbytes import IS_SPACE, RangeHasher, mix, slices, text_buffer
from fleetlens.llm.workers import bound_batches, releasing
from fleetlens.session import broadcast_if_small, materialize

SHINGLE_WORDS = 5
#: Smallest likeness of a link, in hundredths.
LIKENESS = 80
#: Global orders under which candidates must share an early shingle.
ORDERS = 3
#: Further orders used only to find a likely leader for each text.
LEADER_ORDERS = 6
#: Numbers of documents at which a shingle moves to the next class of the orders.
FREQUENCIES = (2, 8, 32, 128, 512, 2048, 8192)
#: Slots for the frequency classes, for small and for large corpora (three bits each, 24 to 96 MB in all).
SLOT_BITS = (26, 28)
#: 64-bit words of the sketch that rules out pairs before their whole sets are sent.
SKETCH_WORDS = 8
#: Early shingles that a task hands back to Spark at a time.
EARLY_ROWS = 1 << 16
_LAST_ID = np.iinfo(np.int64).max
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending within a text, and where each text starts.

    Words stand between ASCII white space, with A-Z in lower case. A text with fewer than
    ``words`` words has them all as its one shingle; a text without words has none.
    """
    data, offsets = text_buffer(column)
    data = _LOWER[data]
    space = IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = np.flatnonzero(~space & (edge[:-1] | np.append(True, space[:-1])))
    ends = np.flatnonzero(~space & (edge[1:] | np.append(space[1:], True))) + 1
    hashes = RangeHasher(data).ranges(begins, ends)
    text = np.searchsorted(offsets, begins, "right") - 1
    per_text = np.bincount(text, minlength=len(column))
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    n = max(0, len(begins) - words + 1)
    sums = np.zeros(n, np.uint64)
    for k in range(words):
        sums += mix(hashes[k : k + n] ^ factors[k])
    whole = text[:n] == text[len(text) - n :]
    found, owner = [mix(sums[whole])], [text[:n][whole]]
    first = np.append(0, np.cumsum(per_text)[:-1])
    for size in range(1, words):
        short = np.flatnonzero(per_text == size)
        sums = np.full(len(short), size, np.uint64)
        for k in range(size):
            sums += mix(hashes[first[short] + k] ^ factors[k])
        found.append(mix(sums))
        owner.append(short)
    shingles, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    distinct = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
    return shingles[distinct], np.append(0, np.cumsum(np.bincount(owner[distinct], minlength=len(column))))


def _early(n: np.ndarray | int) -> np.ndarray | int:
    """How many first elements two sets as alike as a link share at least one of."""
    return n - -(-LIKENESS * n // 100) + 1


def _rank(shingles: np.ndarray, order: int) -> np.ndarray:
    return mix(shingles ^ mix(np.array([order + 1], np.uint64)))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each slot holds an odd number of the shingles, as bits of 64-bit words.

    The sketches of two sets differ in at most as many bits as the sets do in shingles.
    """
    slots = (shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=64 * SKETCH_WORDS) & 1 > 0).view(np.int64)


def shingle_table(documents: DataFrame, slot_bits: int) -> tuple[DataFrame, fx.Broadcast]:
    """The set size of every document (id, n, own, signature), with the set and its sketch where a link is possible.

    ``own`` counts the shingles that no other document has. With too many, none can reach the likeness of a
    link; ``shingles`` and ``sketch`` are then null.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in slices(batch, "text"))
        return fx.send_blocks(((shingle_sets(part.column("text"))[0], None) for part in parts), slot_bits)

    marks = fx.exchange(documents.select("text").mapInArrow(releasing(send), fx.BLOCK_SCHEMA), fx.count_levels(FREQUENCIES), slot_bits, 3)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, starts = shingle_sets(part.column("text"))
                n = np.diff(starts)
                shared = np.append(0, np.cumsum(marks.value.of(shingles) > 0))
                shared = shared[starts[1:]] - shared[starts[:-1]]
                sums = np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
                signature = mix(sums[starts[1:]] - sums[starts[:-1]] + n.astype(np.uint64))
                possible = (100 * shared >= LIKENESS * n) & (n > 0)
                content = [shingles[a:b].tobytes() if keep else None for a, b, keep in zip(starts[:-1], starts[1:], possible)]
                sketches = [parity_sketch(shingles[a:b]) if keep else None for a, b, keep in zip(starts[:-1], starts[1:], possible)]
                columns = [part.column("id"), pa.array(n, pa.int64()), pa.array(n - shared, pa.int64()), pa.array(signature.view(np.int64))]
                columns += [pa.array(content, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "own", "signature", "shingles", "sketch"])

    return materialize(documents.mapInArrow(releasing(sets), "id long, n long, own long, signature long, shingles binary, sketch array<long>")), marks


def _can_link(n: str, own: str, other_n: str, other_own: str) -> Column:
    """Whether two sets may be alike enough, going by their sizes and the shingles only they have."""
    most_common = F.least(F.col(n) - F.col(own), F.col(other_n) - F.col(other_own))
    return 100 * most_common >= LIKENESS * (F.col(n) + F.col(other_n) - most_common)


def _sketches_near(x: str, y: str, n: Column) -> Column:
    """Whether two sketches differ in no more bits than linked sets of ``n`` shingles in all may in shingles."""
    differ = sum(F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(SKETCH_WORDS))
    return (100 + LIKENESS) * differ <= (100 - LIKENESS) * n


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike enough for a link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                links.append(100 * common >= LIKENESS * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("n").alias(f"{end}_n"), F.col("sketch").alias(f"{end}_sketch")), end)
    # Written first: few pairs are left, and then only their sets move.
    pairs = broadcast_if_small(materialize(pairs.where(_sketches_near("a_sketch", "b_sketch", F.col("a_n") + F.col("b_n"))).select("a", "b")))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")).join(pairs, "a")
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")).join(pairs, "b")
    return left.join(right, ["a", "b"]).select("a", "b", "left", "right").mapInArrow(releasing(compare), "a long, b long")


def _early_shingles(sets: DataFrame, marks: fx.Broadcast) -> DataFrame:
    """The first shingles of each set under each order: id, n, own, order, shingle, rest, leads.

    Shingles of one document only count as early but are left out, as nobody shares them.
    ``rest`` is the number of shingles from this one on.
    ``leads`` marks the first one; orders from ``ORDERS`` on have no other.
    """

    def joined(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["id", "n", "own", "order", "shingle", "rest", "leads"])

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        held = 0
        for batch in batches:
            for row_id, n, own, content in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "own")), batch.column("shingles")):
                shingles = np.frombuffer(content.as_buffer(), np.uint64)
                frequency = marks.value.of(shingles)
                for order in range(LEADER_ORDERS):
                    rank = np.lexsort((_rank(shingles, order), frequency))[: _early(n)]
                    shared = np.flatnonzero(frequency[rank] > 0)
                    rank, rest = rank[shared], n - shared
                    if order >= ORDERS:
                        rank, rest = rank[:1], rest[:1]
                    k = len(rank)
                    parts.append([np.full(k, row_id), np.full(k, n), np.full(k, own), np.full(k, order, np.int32), shingles[rank].view(np.int64), rest, np.arange(k) == 0])
                    held += k
                if held >= EARLY_ROWS:
                    yield joined(parts)
                    parts, held = [], 0
        if parts:
            yield joined(parts)

    return sets.mapInArrow(releasing(early), "id long, n long, own long, order int, shingle long, rest long, leads boolean")


def _grouped(early: DataFrame, groups: DataFrame) -> DataFrame:
    """Early shingles with the group (component) of their text."""
    placed = early.join(groups, F.col("id") == F.col("node"), "left")
    return placed.select("id", "n", "own", "order", "shingle", "rest", F.coalesce("component", "id").alias("component"))


def _between_groups(early: DataFrame, groups: DataFrame) -> DataFrame:
    """Early shingles that texts of several groups have, under any orders.

    Groups only ever merge, so no other shingle can connect any later on.
    """
    placed = _grouped(early.where(F.col("order") < ORDERS), groups)
    several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    return placed.join(several, "shingle").drop("component")


def _open_places(early: DataFrame, groups: DataFrame) -> DataFrame:
    """Early shingles that texts of several groups share.

    ``main`` is the group with most texts at a shingle, ``leader`` the text of it with fewest own shingles.
    """
    placed = _grouped(early, groups)
    sizes = placed.groupBy("order", "shingle", "component").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("own", "id", "n")).alias("leader"))
    main = sizes.groupBy("order", "shingle").agg(F.max(F.struct("size", "component", "leader")).alias("main"), F.count(F.lit(1)).alias("n_groups"))
    main = main.where("n_groups > 1").select("order", "shingle", F.col("main.component").alias("main"), F.col("main.leader").alias("leader"))
    return placed.join(main, ["order", "shingle"])


def near_duplicate_groups(documents: DataFrame, slot_bits: int | None = None) -> DataFrame:
    """Connect documents whose sets of five-word shingles have a Jaccard likeness of 0.8 or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for
    each row. Documents without words link with nothing. Null texts have no words; a null
    doc_id counts as the largest one. Rows that repeat a doc_id share its component.

    Texts with equal sets are compared once, for all of them. Each text is first compared with
    a few likely leaders, then with the closest leader of another group, which settles large
    groups of near copies by a number of comparisons in proportion to their size. Only texts not
    yet connected are then paired through shared early shingles, so no link between groups is missed and no group is paired out in full.
    """
    bound_batches(documents.sparkSession)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    rows = documents.select(key.alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    table, marks = shingle_table(rows, slot_bits or fx.slot_bits_for(rows, *SLOT_BITS))
    possible = table.where("shingles is not null")
    classes = materialize(possible.groupBy("signature", "n").agg(F.min("id").alias("first")))
    sets = possible.join(classes, ["signature", "n"]).where("id = first").dropDuplicates(["signature", "n"]).select("id", "n", "own", "shingles", "sketch")
    sets = materialize(sets)
    early = materialize(_early_shingles(sets, marks))
    marks.destroy()

    # Copies of one text differ by shingles of their own; the one with fewest is closest to all.
    first = early.where("leads")
    leaders = first.groupBy("order", "shingle").agg(F.min(F.struct("own", "id", "n")).alias("leader"))
    tries = first.join(leaders, ["order", "shingle"]).where((F.col("id") != F.col("leader.id")) & _can_link("n", "own", "leader.n", "leader.own"))
    tries = tries.select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b")).distinct()
    links = materialize(_linked(tries, sets))
    groups = connected_components(links)
    early = materialize(_between_groups(early, groups))

    # Texts still apart from the main group of a shingle each try the leader they share most with.
    apart = _open_places(early, groups).where((F.col("component") != F.col("main")) & _can_link("n", "own", "leader.n", "leader.own"))
    shared = apart.groupBy("id", F.col("leader.id").alias("leader")).agg(F.count(F.lit(1)).alias("size"))
    closest = shared.groupBy("id").agg(F.max(F.struct("size", "leader")).alias("closest"))
    tries = closest.select(F.greatest("id", "closest.leader").alias("a"), F.least("id", "closest.leader").alias("b")).distinct()
    links = materialize(links.unionByName(_linked(tries, sets)))
    groups = connected_components(links)

    # Where one group has most of a shingle's texts, only the others look for partners. The first
    # shingle that linked texts share leaves enough of both for the likeness of a link.
    open_places = materialize(_open_places(early, groups).drop("leader").join(sets.select("id", "sketch"), "id"))
    renamed = {"id": "x", "n": "x_n", "own": "x_own", "rest": "x_rest", "component": "x_component", "sketch": "x_sketch"}
    others = open_places.where("component != main").select("order", "shingle", *(F.col(c).alias(x) for c, x in renamed.items()))
    once = (F.col("component") == F.col("main")) | (F.col("id") < F.col("x"))
    enough = (100 + LIKENESS) * F.least("rest", "x_rest") >= LIKENESS * (F.col("n") + F.col("x_n"))
    alike = _can_link("n", "own", "x_n", "x_own") & enough & _sketches_near("sketch", "x_sketch", F.col("n") + F.col("x_n"))
    met = others.join(open_places, ["order", "shingle"]).where((F.col("component") != F.col("x_component")) & once & alike)
    met = met.select(F.greatest("id", "x").alias("a"), F.least("id", "x").alias("b"), "order")
    candidates = met.groupBy("a", "b").agg(F.count_distinct("order").alias("orders")).where(F.col("orders") == ORDERS).select("a", "b")
    groups = connected_components(links.unionByName(_linked(candidates, sets)))

    of_class = classes.join(groups, F.col("first") == F.col("node"), "left").select("signature", "n", F.coalesce("component", "first").alias("component"))
    found = table.select("id", "n", "signature").join(of_class, ["signature", "n"], "left")
    back = lambda c: F.when(F.col(c) != _LAST_ID, F.col(c))
    return found.withColumn("component", F.coalesce("component", "id")).select(
        back("id").alias("doc_id"), F.col("n").alias("n_shingles"), back("component").alias("component_id")
    )


def without_near_duplicates(documents: DataFrame, slot_bits: int | None = None) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Rows without doc_id stay; rows that repeat a doc_id count as one document.
    """
    groups = near_duplicate_groups(documents, slot_bits)
    dropped = materialize(groups.where("doc_id != component_id").select("doc_id").distinct())
    return documents.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*documents.columns)

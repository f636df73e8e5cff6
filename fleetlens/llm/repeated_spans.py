"""Remove every byte that belongs to a long string seen earlier in the corpus.

The positions of equal strings are found as in a suffix array built bucket by bucket, but
without sorting every suffix of the corpus. Each string of ``match`` bytes is filed under one
anchor, the substring of ``ANCHOR`` bytes with the smallest hash inside it. Equal strings have
equal anchors, so an anchor that occurs once settles all strings around it. Tasks learn by the
fingerprint exchange which anchors repeat; only those are shuffled, as one key for the whole
stretch around an anchor where all its occurrences agree, or else one for each string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import fingerprint_exchange as fx
from fleetlens.llm.textbytes import RangeHasher, slices, text_buffer
from fleetlens.session import materialize

MATCH_BYTES = 100
ANCHOR_BYTES = 50
#: Slots of the bitmaps of repeated anchors, for small and for large corpora (two bits each, 64 to 128 MB in all).
SLOT_BITS = (28, 29)
#: Rows without doc_id stand behind all others.
_LAST_ID = np.iinfo(np.int64).max


def anchor_runs(data: np.ndarray, offsets: np.ndarray, match: int, width: int):
    """Runs of neighbouring strings of ``match`` bytes with the same anchor.

    Returns the hasher of ``data``, and for each run its text, its first and last start and the
    hash of its anchor. Strings do not cross texts.
    """
    hasher = RangeHasher(data)
    n = len(data) - match + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return hasher, none, none, none, none.view(np.uint64)
    keys = hasher.windows(width)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    smallest = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    span, step = match - width + 1, 1
    while 2 * step <= span:
        smallest = np.minimum(smallest[:-step], smallest[step:])
        step *= 2
    anchors = (np.minimum(smallest[:n], smallest[span - step : span - step + n]) & low).astype(np.int64)
    starts = np.unique(np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets[:-1][offsets[:-1] < n]]))
    text = np.searchsorted(offsets, starts, "right") - 1
    lasts = np.minimum(np.append(starts[1:], n), offsets[text + 1] - match + 1) - 1
    inside = starts <= lasts
    starts, lasts, text = starts[inside], lasts[inside], text[inside]
    return hasher, text, starts, lasts, keys[anchors[starts]]


def _seen_before(key: np.ndarray, ids: np.ndarray, digest: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows have an earlier place among them with the same key."""
    order = np.lexsort((start, digest, ids, key))
    head = np.append(True, key[order][1:] != key[order][:-1])
    first = order[np.maximum.accumulate(np.where(head, np.arange(len(key)), 0))]
    later = np.empty(len(key), bool)
    later[order] = (ids[order] != ids[first]) | (digest[order] != digest[first]) | (start[order] != start[first])
    return later


def _settle(key: np.ndarray, ids: np.ndarray, digest: np.ndarray, start: np.ndarray, length: np.ndarray, content: pa.Array) -> Iterator[pa.RecordBatch]:
    """Rows of ``_PLACES`` for the first place of each key here; later ones are known to be repeated and merged."""
    names = ["key", "id", "digest", "start", "length", "content", "settled"]
    later = _seen_before(key, ids, digest, start)
    # Rows stay in the order of the text: neighbours differ little and compress well.
    columns = [key.view(np.int64), ids, digest, start.astype(np.int32), length.astype(np.int32), content, later]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names).filter(pa.array(~later))
    ids, digest, start, length = (c[later] for c in (ids, digest, start, length))
    if not len(ids):
        return
    order = np.lexsort((start, digest, ids))
    ids, digest, start, length = ids[order], digest[order], start[order].astype(np.int64), length[order]
    text = np.cumsum(np.append(False, (ids[1:] != ids[:-1]) | (digest[1:] != digest[:-1])))
    shift = text * (int((start + length).max()) + 1)
    reach = np.maximum.accumulate(start + length + shift)
    head = np.flatnonzero(np.append(True, (start + shift)[1:] > reach[:-1]))
    merged = reach[np.append(head[1:], len(ids)) - 1] - shift[head] - start[head]
    spread = (ids[head] * 31 + start[head]).astype(np.int64)
    columns = [spread, ids[head], digest[head], start[head].astype(np.int32), merged.astype(np.int32), pa.nulls(len(head), pa.binary()), np.ones(len(head), bool)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


_PLACES = "key long, id long, digest int, start int, length int, content binary, settled boolean"


def _mark_repeated(places: DataFrame) -> DataFrame:
    """Tell for each place whether its key occurs at an earlier one."""
    # A task sends a key once, so the rows of a key number no more than the batches of the corpus.
    place = F.struct("id", "digest", "start")
    first = F.min(place).over(Window.partitionBy("settled", "key"))
    return places.withColumn("first", first).withColumn("repeated", F.col("settled") | (place > F.col("first"))).drop("first")


def repeated_places(documents: DataFrame, match: int, width: int, slot_bits: int) -> DataFrame:
    """Places (id, digest, start, length) of text that occurs earlier; together they cover all of it.

    First, whole stretches around repeated anchors are compared. Only the first of equal
    stretches can hold strings that are repeated singly, and only if the surroundings of its
    anchor differ. Those stretches carry their bytes along. A second exchange tells which of
    their strings may be repeated, and only these are compared one by one.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs():
            for batch in batches:
                for part in slices(batch, "text"):
                    hasher, _, starts, lasts, anchors = anchor_runs(*text_buffer(part.column("text")), match, width)
                    yield anchors, hasher.ranges(starts, lasts + match).astype(np.uint32)

        return fx.send_blocks(runs(), slot_bits)

    marks = fx.exchange(documents.select("text").mapInArrow(send, fx.BLOCK_SCHEMA), fx.tag_levels, slot_bits, 2)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in slices(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                hasher, text, starts, lasts, anchors = anchor_runs(data, offsets, match, width)
                mark = marks.value.of(anchors)
                text, starts, ends, mark = (x[mark > 0] for x in (text, starts, lasts + match, mark))
                ids, digests = part.column("id").to_numpy()[text], part.column("digest").to_numpy()[text]
                content = pa.array([data[a:b].tobytes() if differs else None for a, b, differs in zip(starts, ends, mark > 1)], pa.binary())
                parts.append((hasher.ranges(starts, ends), ids, digests, starts - offsets[text], ends - starts, content))
            yield from settle(parts)

    def settle(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        if sum(len(p[0]) for p in parts):
            *places, content = zip(*parts)
            yield from _settle(*map(np.concatenate, places), pa.concat_arrays(content))

    def strings(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, stretch and start of each string that lies within one stretch."""
        data, offsets = text_buffer(part.column("content"))
        keys = RangeHasher(data).windows(match)
        at = np.arange(len(keys))
        stretch = np.searchsorted(offsets, at, "right") - 1
        inside = at + match <= offsets[stretch + 1]
        return keys[inside], stretch[inside], (at - offsets[stretch])[inside]

    def send_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in slices(batch, "content"))
        return fx.send_blocks(((strings(part)[0], None) for part in parts), slot_bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in slices(batch, "content"):
                keys, stretch, at = strings(part)
                repeats = string_marks.value.of(keys) > 0
                keys, stretch, at = keys[repeats], stretch[repeats], at[repeats]
                ids, digests, starts = (part.column(c).to_numpy()[stretch] for c in ("id", "digest", "start"))
                parts.append((keys, ids, digests, starts + at, np.full(len(at), match), pa.nulls(len(at), pa.binary())))
            yield from settle(parts)

    names = ["id", "digest", "start", "length"]
    placed = _mark_repeated(documents.mapInArrow(stretches, _PLACES))
    content = F.when(~F.col("repeated"), F.col("content")).alias("content")
    found = materialize(placed.where("repeated or content is not null").select(*names, "repeated", content))
    mixed = found.where("not repeated").select("id", "digest", "start", "content")
    string_marks = fx.exchange(mixed.select("content").mapInArrow(send_strings, fx.BLOCK_SCHEMA), fx.count_levels((2,)), slot_bits)
    single = mixed.mapInArrow(suspects, _PLACES)
    return found.where("repeated").select(*names).unionByName(_mark_repeated(single).where("repeated").select(*names))


def cut_repeats(text: bytes, places: list[tuple[int, int]]) -> tuple[list[bytes], int]:
    """What is left of a text without its places (start, length), and the number of runs removed."""
    kept, at, runs = [], 0, 0
    reach = -1
    for start, length in sorted(places):
        if start > reach:
            runs += 1
        if start > at:
            kept.append(text[at:start])
        at = reach = max(at, start + length)
    kept.append(text[at:])
    return kept, runs


def remove_repeated_spans(documents: DataFrame, match: int = MATCH_BYTES, width: int = ANCHOR_BYTES, slot_bits: int | None = None) -> DataFrame:
    """Remove each byte covered by a string of ``match`` bytes that also starts earlier.

    Earlier means in a document of smaller doc_id, or before in the same one. Strings are judged
    on the input, may overlap and never cross documents. Returns doc_id, kept (the bytes left),
    n_bytes, n_removed and n_spans (maximal removed runs) for each row. Null texts are empty.
    A null doc_id comes last. Rows with equal doc_id and text count as one document and get the
    same result; other rows of one doc_id are ordered by a hash of their text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"), F.hash(text).alias("digest"), text.alias("text"))
    places = repeated_places(rows, match, width, slot_bits or fx.slot_bits_for(rows, *SLOT_BITS))
    places = places.groupBy("id", "digest").agg(F.collect_list(F.struct("start", "length")).alias("places"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            texts = [text.as_buffer() for text in batch.column("text").cast(pa.large_binary())]
            columns = [batch.column("id"), batch.column("digest"), pa.array([t.size for t in texts], pa.int64())]
            columns.append(pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "size", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            kept, removed, runs, sizes = [], [], [], []
            for text, size, row in zip(batch.column("packed"), batch.column("size").to_pylist(), batch.column("places")):
                text = codec.decompress(text.as_buffer(), size, asbytes=True)
                spans = row.values if row.is_valid else None
                pairs = list(zip(spans.field("start").to_pylist(), spans.field("length").to_pylist())) if spans is not None else []
                parts, n = cut_repeats(text, pairs)
                kept.append(b"".join(parts))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                runs.append(n)
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    # All texts are shuffled to meet their places; compressed one by one they take about half the room.
    texts = rows.mapInArrow(packed, "id long, digest int, size long, packed binary")
    joined = texts.join(places, ["id", "digest"], "left").select(F.when(F.col("id") != _LAST_ID, F.col("id")).alias("doc_id"), "size", "packed", "places")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def span_digests(cleaned: DataFrame) -> DataFrame:
    """The cleaned documents with a SHA-256 in place of the bytes left."""
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Find fingerprints that occur more than once without moving what they stand for.

Every task sorts the 64-bit fingerprints of its rows and sends each owner of a value range a
Golomb-coded block of the values in that range. An owner merges its blocks and answers with a
bitmap of its range in which values seen more than once are marked. The joined bitmaps have
``2 ** slot_bits`` slots, so they can be sent to every task, which then knows which of its rows
may have a partner elsewhere. Values that share a slot can only add suspects, never hide one;
callers settle suspects exactly. A larger corpus gets more slots, or chance suspects would
outgrow it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots an owner answers for, as a power of two (16 KB per bitmap).
OWNER_SLOT_BITS = 17
#: Bits sent beyond the slot number, which tell apart values that share a slot.
EXTRA_BITS = 10
#: Fingerprints a task gathers before it sends a block.
BLOCK_FINGERPRINTS = 2 << 20

BLOCK_SCHEMA = "owner int, block binary"


def slot_bits_for(texts: DataFrame, least: int, most: int) -> int:
    """Slots for the ``text`` column, as a power of two: ``2 ** least`` up to a GB, then in proportion to its bytes."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return min(most, least + max(0, (size - 1) >> 30).bit_length())


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending integers by their gaps: unary quotients, then fixed-width remainders."""
    gaps = np.diff(values, prepend=np.zeros(1, values.dtype))
    mean = max(1.0, float(values[-1]) / len(values)) if len(values) else 1.0
    width = max(0, int(np.log2(mean * 0.69)) if mean * 0.69 >= 1 else 0)
    stops = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, np.uint8)
    unary[stops] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    head = np.array([len(values), len(unary), width], "<u4").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(block: bytes) -> tuple[np.ndarray, int]:
    """The values of ``golomb_encode`` and the number of bytes they took."""
    count, n_unary, width = (int(x) for x in np.frombuffer(block, "<u4", 3))
    cut = 12 + (n_unary + 7) // 8
    end = cut + (count * width + 7) // 8
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(block, np.uint8, cut - 12, 12), count=n_unary))
    quotients = np.diff(stops, prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(block, np.uint8, end - cut, cut), count=count * width).reshape(count, width)
    gaps = quotients.astype(np.uint64) << np.uint64(width)
    for bit in range(width):
        gaps |= rest[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64), end


def send_blocks(parts: Iterator[tuple[np.ndarray, np.ndarray | None]], slot_bits: int) -> Iterator[pa.RecordBatch]:
    """Turn a task's fingerprints into one coded block for each owner.

    ``parts`` yields fingerprints with a tag each, or with None. Without tags each distinct
    value is sent with its count; with tags each distinct pair is sent, twice if it repeats.
    """
    fingerprints: list[np.ndarray] = []
    tags: list[np.ndarray] = []
    held = 0
    for values, tag in parts:
        fingerprints.append(values >> np.uint64(64 - slot_bits - EXTRA_BITS))
        if tag is not None:
            tags.append(tag)
        held += len(values)
        if held >= BLOCK_FINGERPRINTS:
            yield _blocks(fingerprints, tags, slot_bits)
            fingerprints, tags, held = [], [], 0
    if held:
        yield _blocks(fingerprints, tags, slot_bits)


def _blocks(fingerprints: list[np.ndarray], tags: list[np.ndarray], slot_bits: int) -> pa.RecordBatch:
    values = np.concatenate(fingerprints)
    if tags:
        tail = np.concatenate(tags)
        order = np.lexsort((tail, values))
        values, tail = values[order], tail[order]
        first = np.ones(len(values) + 1, bool)
        first[1:-1] = (values[1:] != values[:-1]) | (tail[1:] != tail[:-1])
        twice = first[:-1] | np.append(False, first[:-2])
        values, tail = values[twice], tail[twice]
    else:
        values, tail = np.unique(values, return_counts=True)
    tail = tail.astype("<u4")
    range_bits = np.uint64(OWNER_SLOT_BITS + EXTRA_BITS)
    owners = (values >> range_bits).astype(np.int64)
    values = values & np.uint64((1 << int(range_bits)) - 1)
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    ends = np.append(starts[1:], len(owners))
    blocks = [golomb_encode(values[a:b]) + zlib.compress(tail[a:b].tobytes(), 1) for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_arrays([pa.array(owners[starts], pa.int32()), pa.array(blocks, pa.binary())], ["owner", "block"])


def count_levels(limits: tuple[int, ...]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Mark each value with how many of ``limits`` its total count reaches."""

    def levels(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(limits, np.add.reduceat(counts.astype(np.int64), starts), "right")

    return levels


def tag_levels(starts: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Mark values that repeat with 1, and those that repeat with different tags with 2."""
    repeats = np.diff(starts, append=len(tags)) > 1
    return repeats.astype(np.uint8) + (np.minimum.reduceat(tags, starts) != np.maximum.reduceat(tags, starts))


class SlotMarks:
    """The owners' joined bitmaps: one small number for each slot of the fingerprint range."""

    def __init__(self, planes: np.ndarray, slot_bits: int):
        self.planes = planes
        self.slot_bits = slot_bits

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        slots = fingerprints >> np.uint64(64 - self.slot_bits)
        byte, bit = (slots >> np.uint64(3)).astype(np.int64), (7 - (slots & np.uint64(7))).astype(np.uint8)
        marks = np.zeros(len(slots), np.uint8)
        for k, plane in enumerate(self.planes):
            marks |= ((plane[byte] >> bit) & 1) << k
        return marks


def exchange(
    blocks: DataFrame,
    levels: Callable[[np.ndarray, np.ndarray], np.ndarray],
    slot_bits: int,
    n_planes: int = 1,
) -> Broadcast:
    """Merge the blocks at their owners and give every task the joined ``SlotMarks``.

    ``levels`` gets the tails (counts or tags) of the merged values and where each distinct
    value starts, and returns its mark, below ``2 ** n_planes``. The driver joins
    ``n_planes * 2 ** slot_bits`` bits, which arrive compressed.
    """
    owner_bytes = (1 << OWNER_SLOT_BITS) // 8

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, tails = [], []
        for batch in batches:
            for block in batch.column("block").to_pylist():
                got, end = golomb_decode(block)
                values.append(got)
                tails.append(np.frombuffer(zlib.decompress(block[end:]), "<u4"))
        merged, tail = np.concatenate(values), np.concatenate(tails)
        order = np.argsort(merged, kind="stable")
        merged, tail = merged[order], tail[order]
        starts = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        marks = levels(starts, tail).astype(np.uint8)
        slots = (merged[starts] >> np.uint64(EXTRA_BITS)).astype(np.int64)[marks > 0]
        best = np.zeros(1 << OWNER_SLOT_BITS, np.uint8)
        np.maximum.at(best, slots, marks[marks > 0])
        if best.any():
            bits = b"".join(np.packbits((best >> k) & 1).tobytes() for k in range(n_planes))
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([zlib.compress(bits, 1)], pa.binary())], ["owner", "bits"])

    answers = blocks.groupBy("owner").applyInArrow(merge, "owner int, bits binary")
    planes = np.zeros((n_planes, (1 << slot_bits) // 8), np.uint8)
    # One job for all owners; the answers together are no larger than the bitmaps.
    for row in answers.collect():
        at = row.owner * owner_bytes
        planes[:, at : at + owner_bytes] = np.frombuffer(zlib.decompress(row.bits), np.uint8).reshape(n_planes, owner_bytes)
    return blocks.sparkSession.sparkContext.broadcast(SlotMarks(planes, slot_bits))

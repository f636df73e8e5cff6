"""Pack tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.encoding import word_encoder
from fleetlens.session import materialize

SEQUENCE_TOKENS = 2048
#: How many tasks' leftovers meet in one task of the next round.
MERGED_TASKS = 16

_PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long"
_PACKED = f"{_PIECE}, sequence_id long, offset int, released boolean, task int"


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    The largest bound over two families of dual-feasible functions. One counts lengths above
    ``capacity - e`` as whole sequences and leaves out those below ``e``; the other rounds
    lengths down to multiples of ``capacity / (k + 1)`` and scales them up to ``1 / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    number, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * sizes))
    e = np.arange(capacity // 2 + 1)
    over = number[-1] - number[capacity - e + 1]
    between = total[capacity - e + 1] - total[e]
    best = int(np.max(over - (-between // capacity)))
    for k in range(1, 33):
        steps, exact = np.divmod((k + 1) * sizes, capacity)
        scaled = np.where(exact == 0, k * sizes, steps * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -int(-(counts * scaled).sum() // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each length, longest first, where it leaves the least room: sequence, offset, and room left by sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms: some sequence has room for exactly r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        sequence[item], offset[item] = chosen, capacity - room
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    left = np.zeros(n, np.int64)
    for room, sequences in enumerate(with_room):
        left[sequences] = room
    return sequence, offset, left


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts, each with ``end_id`` behind it, and cut those longer than a sequence.

    Only the first piece of a document can be shorter than a sequence. Null texts are empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text"))):
                ids = memoryview(text + end)
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    stop = start + ((n - start - 1) % capacity + 1)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, piece = stop, piece + 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECE)


def _pack_task(number: int, last: bool, capacity: int):
    """Pack the pieces of a task; unless it is the last round, release what other tasks may use better."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        lengths = table.column("length").to_numpy()
        sequence, offset, left = best_fit_decreasing(lengths, capacity)
        gap = len(left) - lower_bound(lengths, capacity)
        released = np.zeros(len(left), bool)
        if not last:
            # A gap to the bound frees the emptiest sequences. So does chance: tasks' shares of
            # each length differ by about the square root of their pieces.
            emptiest = np.argsort(-left, kind="stable")[: 1 + 4 * gap + 2 * math.isqrt(len(lengths))]
            released[emptiest[left[emptiest] > 0]] = True
        task = TaskContext.get().partitionId()
        table = table.append_column("sequence_id", pa.array(sequence + (task << 32) + (number << 56)))
        table = table.append_column("offset", pa.array(offset, pa.int32())).append_column("released", pa.array(released[sequence]))
        yield from table.append_column("task", pa.array(np.full(len(sequence), task, np.int32))).to_batches(max_chunksize=100_000)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a sequence_id and an offset, gapless from 0.

    Pieces are dealt out by hash, so that every task sees the corpus's mix of lengths. It packs
    its own pieces best-fit decreasing and compares the number of sequences with a lower bound.
    Sequences beyond a certified packing, and some of each task's emptiest ones, go on to a
    round with fewer tasks, where pieces of several tasks meet, until one task packs the small
    rest. Repeated rows are packed as often as they occur.
    """
    names = [c.split()[0] for c in _PIECE.split(", ")]
    waiting, number, packed = pieces.select(*names).repartition("doc_id", "piece", "ids_crc32"), 0, None
    n_tasks = None
    while True:
        done = materialize(waiting.mapInArrow(_pack_task(number, n_tasks == 1, capacity), _PACKED))
        kept = done.where("not released").select(*names, "sequence_id", "offset")
        packed = kept if packed is None else packed.unionByName(kept)
        if n_tasks == 1:
            return packed
        n_tasks = -(-max(1, done.select("task").distinct().count()) // MERGED_TASKS)
        waiting, number = done.where("released").select(*names).repartition(n_tasks), number + 1


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack_pieces(materialize(token_pieces(documents, tokenizer_path, end_id, capacity)), capacity)

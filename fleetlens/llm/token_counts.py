"""Count the tokens of documents in flat token files that have no index of their documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.encoding import narrow_ids, word_encoder

#: Ids in a block; a task holds one block at a time.
BLOCK_IDS = 1 << 20


def flat_file_blocks(spark: SparkSession, path: str, id_bytes: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Blocks (stream, block, ids) of files that hold nothing but little-endian ids; a file is a stream."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    size = id_bytes * block_ids
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size).cast("int")))
    return files.select("path", "content", block.alias("block")).select(
        F.col("path").alias("stream"), "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("ids")
    )


def token_stream_blocks(documents: DataFrame, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode documents into flat blocks of 16-bit ids, each document followed by ``end_id``.

    Every task writes a stream of its own and cuts it into blocks wherever they are full.
    Returns stream, block, ids and the doc_ids, in order, of the documents that end in or
    before the block and were not named by an earlier one. Null texts are empty.
    """
    end = int(end_id).to_bytes(2, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream, block = word_encoder(tokenizer_path, plain_specials=True), TaskContext.get().partitionId(), 0
        held, names = bytearray(), []

        def cut(size: int) -> pa.RecordBatch:
            nonlocal block, names
            row = pa.RecordBatch.from_pylist([{"stream": str(stream), "block": block, "ids": bytes(held[:size]), "doc_ids": names}], schema)
            del held[:size]
            block, names = block + 1, []
            return row

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text"))):
                held += narrow_ids(text, 2).tobytes() + end
                names.append(doc_id)
                while len(held) >= 2 * block_ids:
                    yield cut(2 * block_ids)
        if held:
            yield cut(len(held))

    schema = pa.schema([("stream", pa.string()), ("block", pa.int32()), ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "stream string, block int, ids binary, doc_ids array<long>")


def separator_scan(blocks: DataFrame, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Documents of flat token streams: stream, nth (from 0), start, n_tokens (without the end id).

    Each block is searched for ``end_id`` at once; only the places found leave the task. A
    running sum over a stream's blocks places them in the stream, and the last end before a
    block tells where the document begins that the block finishes. Ids after the last end
    form a document without end, with ``finished`` false. An empty stream has no documents.
    """
    kind = np.dtype(f"<u{id_bytes}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), kind) for x in batch.column("ids")]
            ends = pa.array([np.flatnonzero(x == end_id) for x in ids], pa.list_(pa.int64()))
            lengths = pa.array([len(x) for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("stream"), batch.column("block"), lengths, ends], ["stream", "block", "length", "ends"])

    found = blocks.select("stream", "block", "ids").mapInArrow(search, "stream string, block int, length long, ends array<long>")
    earlier = Window.partitionBy("stream").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = Window.partitionBy("stream").orderBy(F.desc("block"))
    placed = found.select(
        "stream",
        "length",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("base"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        (F.row_number().over(last) == 1).alias("is_last"),
        "ends",
        "block",
    ).withColumn("ends", F.transform("ends", lambda e: e + F.col("base")))
    final = F.col("base") + F.col("length")
    previous = F.last(F.try_element_at("ends", F.lit(-1)), ignorenulls=True).over(earlier)
    carried = placed.withColumn("previous", F.coalesce(previous, F.lit(-1)))
    # The open end counts only where ids follow the last end of the whole stream.
    open_end = F.when(F.col("is_last") & (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("previous")) + 1 < final), F.array(final))
    carried = carried.withColumn("n_ends", F.size("ends")).withColumn("ends", F.concat("ends", F.coalesce(open_end, F.array().cast("array<bigint>"))))
    starts = F.transform(F.concat(F.array("previous"), F.col("ends")), lambda e: e + 1)
    each = carried.select("stream", "before", "n_ends", F.posexplode(F.arrays_zip(F.col("ends").alias("end"), F.slice(starts, 1, F.size("ends")).alias("start"))))
    return each.select(
        "stream", (F.col("before") + F.col("pos")).alias("nth"), F.col("col.start").alias("start"),
        (F.col("col.end") - F.col("col.start")).alias("n_tokens"), (F.col("pos") < F.col("n_ends")).alias("finished"),
    )


def named_token_counts(blocks: DataFrame, end_id: int) -> DataFrame:
    """Scan stored blocks of ``token_stream_blocks`` and name the documents: doc_id, stream, start, n_tokens."""
    earlier = Window.partitionBy("stream").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    named = blocks.select("stream", "doc_ids", F.coalesce(F.sum(F.size("doc_ids")).over(earlier), F.lit(0)).alias("before"))
    names = named.select("stream", "before", F.posexplode("doc_ids").alias("pos", "doc_id")).select("stream", (F.col("before") + F.col("pos")).alias("nth"), "doc_id")
    return names.join(separator_scan(blocks, end_id), ["stream", "nth"]).select("doc_id", "stream", "start", "n_tokens")

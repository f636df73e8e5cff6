"""Token files: one array of ids for many documents, with compressed document boundaries.

A file holds, in this order: ``TOKS``, the size of an id in bytes and the number of documents
without id (three 32-bit numbers in all), the number of ids (64 bits), the Elias-Fano coded
document ends, the Elias-Fano coded doc_ids, and the ids. A line feed closes the file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.elias_fano import EliasFano
from fleetlens.llm.encoding import narrow_ids, word_encoder
from fleetlens.session import materialize

_MAGIC = int.from_bytes(b"TOKS", "little")
#: Ids in a file, unless one document alone has more.
FILE_IDS = 8 << 20


def pack(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray, id_bytes: int) -> bytes:
    """The content of a file; documents without id stand at the end."""
    named = [i for i in doc_ids if i is not None]
    head = np.array([_MAGIC, id_bytes, len(doc_ids) - len(named)], "<u4").tobytes() + np.array([len(ids)], "<u8").tobytes()
    return head + EliasFano.encode(np.cumsum(lengths)) + EliasFano.encode(np.array(named, np.int64)) + ids.astype(f"<u{id_bytes}").tobytes()


class TokenFile:
    """Documents of one token file: ``ends`` and ``doc_ids`` answer by position."""

    def __init__(self, content: bytes | memoryview):
        magic, id_bytes, self.n_unnamed = (int(x) for x in np.frombuffer(content, "<u4", 3))
        if magic != _MAGIC:
            raise ValueError("not a token file")
        view = memoryview(content)
        n_ids = int(np.frombuffer(content, "<u8", 1, 12)[0])
        self.ends = EliasFano(view[20:])
        at = 20 + self.ends.n_bytes
        self.doc_ids = EliasFano(view[at:])
        self.ids = np.frombuffer(content, f"<u{id_bytes}", n_ids, at + self.doc_ids.n_bytes)

    def document(self, n: int) -> np.ndarray:
        """The ids of the n-th document."""
        return self.ids[self.ends[n - 1] if n else 0 : self.ends[n]]


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, id_bytes: int = 2) -> None:
    """Encode whole texts, in ascending doc_id order, into new token files under ``path``.

    Each document ends with ``end_id``; an id that ``id_bytes`` cannot hold is an error. Null texts are empty; rows without doc_id come last.
    Spark's own writer stores the files, so any file system works and lost tasks are redone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), int(end_id).to_bytes(4, "little")
        names: list[int | None] = []
        texts: list[np.ndarray] = []
        held = 0

        def file() -> pa.RecordBatch:
            content = pack(names, [len(t) for t in texts], np.concatenate(texts), id_bytes)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text"))):
                ids = narrow_ids(text + end, id_bytes)
                if held and held + len(ids) > FILE_IDS:
                    yield file()
                    names, texts, held = [], [], 0
                names.append(doc_id)
                texts.append(ids)
                held += len(ids)
        if names:
            yield file()

    by_id = F.asc_nulls_last("doc_id")
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(by_id).sortWithinPartitions(by_id)
    files = ordered.mapInArrow(encode, "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, read back from its file.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as
    little-endian 32-bit integers), file and nth (its position there).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                file = TokenFile(content.as_buffer())
                ends = file.ends.all()
                starts = np.append(0, ends[:-1])
                names = pa.array([*file.doc_ids.all().tolist(), *[None] * file.n_unnamed], pa.int64())
                crcs = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                columns = [pa.array([path.as_py()] * len(ends)), pa.array(np.arange(len(ends))), names, pa.array(starts), pa.array(ends - starts), pa.array(crcs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["file", "nth", "doc_id", "local", "n_tokens", "ids_crc32"])

    contents = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    found = materialize(contents.mapInArrow(documents, "file string, nth long, doc_id long, local long, n_tokens long, ids_crc32 long"))
    files = found.groupBy(F.col("file").alias("of")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("doc_id").alias("named"), F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("ids"))
    order = Window.orderBy(F.asc_nulls_last("first"), F.col("named") < F.col("n"), "last", "of").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("of", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("base"))
    return found.join(bases, F.col("file") == F.col("of")).select(
        "doc_id", (F.col("base") + F.col("local")).alias("start"), "n_tokens", "ids_crc32", "file", "nth"
    )

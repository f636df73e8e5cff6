"""Write pages to WARC archives without repeating payloads, and find them again by a two-level index.

Spark's text writer stores the archives: a row is a bundle of records, and the blank lines that
end a record are the line separator. So archives reach any file system Spark writes to, and a lost
task leaves no half archive. The index sorts all captures by reversed host, keeps them in
compressed blocks and has a directory with the first key of each block.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import broadcast_if_small, materialize

#: Payloads of fewer bytes are stored again rather than referred to.
SMALLEST_SHARED = 100
#: Bytes at which an archive is full; a longer record has one of its own.
ARCHIVE_BYTES = 8 << 20
#: Captures in an index block.
BLOCK_CAPTURES = 3000
_END = "\r\n\r\n"
_CAPTURE = "url_key string, page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, file string, offset long, length long"


def url_key(url: Column) -> Column:
    """The URL with its host names from right to left: ``com,example)/path``; a null URL is empty."""
    url = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    rest = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?[^/?#]*(.*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", F.lit("/")).otherwise(rest))


def archive_records(pages: DataFrame) -> DataFrame:
    """Decide for each page (page_id, url, html) whether its payload is stored or refers to an earlier one.

    Of equal payloads of at least ``SMALLEST_SHARED`` bytes, the one with the smallest page_id
    is stored as a response, and the others become revisits of it. Null html is empty; rows
    without page_id are never referred to. Returns page_id, url, payload, payload_bytes,
    payload_digest, record_type and refers_to.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.sha2("payload", 256))
    shared = rows.where(F.col("payload_bytes") >= SMALLEST_SHARED).groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    # Written first: few payloads repeat, and Spark then knows the size of what it joins.
    shared = materialize(shared.where("n > 1 and first_id is not null").select("payload_digest", "first_id"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return rows.join(broadcast_if_small(shared), "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest",
        F.when(refers.isNull(), F.lit("response")).otherwise(F.lit("revisit")).alias("record_type"), refers.alias("refers_to"),
    )


def _uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, written_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each page into new archives under ``path``."""
    records = archive_records(pages)
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    # Line breaks in a URL would end its header line.
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), "record_type", F.lit("\r\nWARC-Record-ID: "), _uri(F.col("page_id")), F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "payload_digest", F.lit("\r\nX-Payload-Length: "), F.col("payload_bytes").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), _uri(F.col("refers_to")))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit(_END), body,
    )

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for record in batch.column("record").cast(pa.large_binary()):
                held.append(record.as_buffer())
                size += held[-1].size
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([_END.encode().join(held)], pa.binary()).cast(pa.string())], ["records"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([_END.encode().join(held)], pa.binary()).cast(pa.string())], ["records"])

    # One bundle for each archive: an archive is read back as a whole, so its size must not follow the input's.
    archives = records.select(head.alias("record")).mapInArrow(bundles, "records string")
    archives.write.option("lineSep", _END).option("maxRecordsPerFile", 1).text(path)


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    payload: bytes
    offset: int
    length: int


def _page(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def read_record(data: bytes | memoryview, offset: int = 0) -> Record:
    """The record that starts at ``offset``."""
    view = memoryview(data)
    size = 1024
    while (end := (head := bytes(view[offset : offset + size])).find(b"\r\n\r\n")) < 0:
        if offset + size >= len(view):
            raise ValueError("a record without end of headers")
        size *= 2
    version, *lines = head[:end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no record at {offset}")
    headers = dict(line.split(": ", 1) for line in lines)
    start = offset + end + 4
    stop = start + int(headers["Content-Length"])
    return Record(headers, bytes(view[start:stop]), offset, stop + 4 - offset)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives and describe each record: what the index holds about it.

    Stored payloads are hashed and measured anew; a mismatch with the record's headers raises.
    """

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data, offset, rows = memoryview(content.as_buffer()), 0, []
                while offset < len(data):
                    record = read_record(data, offset)
                    h = record.headers
                    digest, size = h["WARC-Payload-Digest"].removeprefix("sha256:"), int(h["X-Payload-Length"])
                    if h["WARC-Type"] == "response" and (hashlib.sha256(record.payload).hexdigest(), len(record.payload)) != (digest, size):
                        raise ValueError(f"damaged record at {offset} in {file}")
                    rows.append((_page(h["WARC-Record-ID"]), h["WARC-Target-URI"], h["WARC-Type"], digest, size, _page(h.get("WARC-Refers-To")), file, offset, record.length))
                    offset += record.length
                kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "file", "offset", "length"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("path", "content")
    found = files.mapInArrow(captures, _CAPTURE.split(", ", 1)[1])
    return found.select(url_key(F.col("url")).alias("url_key"), "*")


def write_index(captures: DataFrame, path: str, block_captures: int = BLOCK_CAPTURES) -> None:
    """Sort captures by key into compressed blocks (first_key, last_key, n, block) under ``path``."""
    schema = None

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def cut(table: pa.Table) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table)
            keys = table.column("url_key")
            return pa.RecordBatch.from_pylist([{"first_key": keys[0].as_py(), "last_key": keys[-1].as_py(), "n": len(table), "block": zlib.compress(sink.getvalue())}])

        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            while len(table) >= block_captures:
                yield cut(table.slice(0, block_captures))
                table = table.slice(block_captures)
            held = table.to_batches()
        if held and sum(b.num_rows for b in held):
            yield cut(pa.Table.from_batches(held))

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(blocks, "first_key string, last_key string, n long, block binary").write.parquet(path)


def _open_block(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(zlib.decompress(block)).read_all()


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index, in the columns of ``read_captures``."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                yield from _open_block(block.as_py()).to_batches()

    return spark.read.parquet(path).select("block").mapInArrow(captures, _CAPTURE)


class CaptureIndex:
    """Look up single URLs: the directory is searched in memory, then one block and one range are read."""

    def __init__(self, spark: SparkSession, path: str, every: int = 1):
        self._spark, self._path = spark, path
        # One short row for each ``BLOCK_CAPTURES`` captures.
        rows = spark.read.parquet(path).select("first_key", "last_key").orderBy("first_key", "last_key").collect()
        self._first, self._last = [r.first_key for r in rows], [r.last_key for r in rows]

    def captures(self, key: str) -> list[dict]:
        """All captures of a key as made by ``url_key``."""
        end = bisect.bisect_right(self._first, key)
        start = bisect.bisect_left(self._last, key)
        if start >= end:
            return []
        blocks = self._spark.read.parquet(self._path).where(F.col("first_key").isin(self._first[start:end]) & (F.col("last_key") >= key)).select("block")
        return [row for block in blocks.collect() for row in self._within(_open_block(block.block), key)]

    @staticmethod
    def _within(table: pa.Table, key: str) -> Iterable[dict]:
        keys = table.column("url_key").to_pylist()
        return table.slice(bisect.bisect_left(keys, key), bisect.bisect_right(keys, key) - bisect.bisect_left(keys, key)).to_pylist()

    def read(self, capture: dict) -> Record:
        """Read one record from its archive, and no other part of the file."""
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = path.getFileSystem(self._spark._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture["offset"])
            return read_record(bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"])))
        finally:
            stream.close()

"""Python workers take texts by their bytes and keep no memory between tasks that they do not use."""

import re
from pathlib import Path

import pyarrow as pa
from fleetlens.llm import near_duplicates, workers
from pyspark.sql import functions as F

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def _own_mb():
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_free_memory_goes_back_after_a_step():
    kept = []

    def step(batches):
        blocks = []
        for batch in batches:
            for _ in range(2000):
                blocks.append(b"x" * 100_000)
            kept.append(b"y" * 100_000)  # lies above the others, so that these are not given back by themselves
            yield batch

    before = _own_mb()
    assert len(list(workers.releasing(step)(iter([pa.record_batch([[1]], ["a"])])))) == 1
    assert _own_mb() - before < 50


def test_near_duplicates_take_long_texts_in_small_batches(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(near_duplicates, "releasing", lambda step: steps.append(step.__name__) or step)
    texts = spark.range(0, 600, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.col("id").cast("string"), F.lit(" pump ")), 5000).alias("text"))
    before = spark.conf.get(LIMIT, None)
    spark.conf.unset(LIMIT)
    try:
        near_duplicates.near_duplicate_groups(texts.limit(5))
        sizes = texts.mapInArrow(lambda batches: (pa.record_batch([[b.nbytes]], ["size"]) for b in batches), "size long")
        largest = sizes.agg(F.max("size")).first()[0]
        spark.conf.set(LIMIT, 1 << 20)
        workers.bound_batches(spark)
        assert spark.conf.get(LIMIT) == str(1 << 20)  # a limit of the session's own stays
    finally:
        spark.conf.unset(LIMIT) if before is None else spark.conf.set(LIMIT, before)
    assert largest < 1.1 * workers.BATCH_BYTES
    assert {"send", "sets", "early", "compare"} == set(steps)

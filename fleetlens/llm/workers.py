"""Keep the memory of Python workers small, which share an executor with Spark's own joins and sorts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = 8 << 20

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def bound_batches(spark: SparkSession) -> None:
    """Have Spark cut the rows for Python functions by their bytes, unless the session sets a limit itself.

    By default a batch has 10,000 rows, however long their texts are, and an executor holds several
    copies of it for each core. The limit stays set, as results are computed after an operator returns.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, BATCH_BYTES)


def release_memory() -> None:
    """Give memory that was freed, but is kept for later use, back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it, and only glibc needs it
    if trim:
        trim(0)


def releasing(step: Step) -> Step:
    """``step`` for ``mapInArrow``, after which the worker keeps no memory that it does not use.

    Workers outlive their tasks. What they keep is missing to the joins that follow in the same executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run

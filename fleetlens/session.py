"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder named by ``spark.checkpoint.dir``. On a local master
with no such setting a fresh temporary folder is used, because there the only executor
shares the driver's disk; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only on a local master."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="fleetlens-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
    )


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/fleetlens/{job_name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where one expensive intermediate feeds several branches of a plan, so it is not
    recomputed per branch; it also cuts the lineage, so a lost executor does not replay it.
    Parquet keeps the copy columnar and compressed, and the plan runs once.
    """
    spark = df.sparkSession
    folder = f"{new_run_folder(spark, 'intermediate')}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)


#: Rows of a few short columns that one task may group or sort (a few 100 MB).
TASK_ROWS = 1_000_000


def spread(df: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """Shuffle rows by ``keys`` into as many tasks as it takes for each to hold about ``TASK_ROWS``.

    For steps that need much more memory than the shuffled bytes suggest, by which Spark merges
    small partitions. ``times`` is the number of rows that a later step makes of each.
    """
    return df.repartition(1 + df.count() * times // TASK_ROWS, *keys)


#: Rows of a few short columns that may be sent to every task (some 100 MB at most).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Have a stored table of short columns sent to every task in a join, if it has at most ``rows`` rows.

    Larger tables are left to Spark, which shuffles both sides.
    """
    return F.broadcast(stored) if stored.count() <= rows else stored

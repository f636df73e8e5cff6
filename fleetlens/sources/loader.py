"""Load the fleet sources into typed tables, as the setup job does, and verify the counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.columns import path_incident_id, path_pump_id
from fleetlens.operators import semantic as sm
from fleetlens.operators.reports import maintenance_reports
from fleetlens.tables import FleetTables

# Stored names of the loaded tables and the source each is loaded from.
LOADED_TABLES = (
    ("PUMP_TELEMETRY", "pump_telemetry"),
    ("ASSET_MASTER", "asset_master"),
    ("INCIDENT_LOG", "incident_log"),
    ("FAULT_CODES", "fault_codes"),
    ("FAULT_HISTORY", "fault_history"),
    ("MAINTENANCE_REPORTS", "report_files"),
)


def load_fleet_tables(spark: SparkSession, sources: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the six typed tables under ``target`` (replacing them) and report their row counts.

    ``sources`` maps source names (``pump_telemetry`` ... ``report_files``) to DataFrames.
    Rows are loaded as they are: no trimming, deduplication or repair. After the load the
    count of each written table is checked against its source.
    """
    counts = []
    for name, source in LOADED_TABLES:
        df = sources[source]
        if source == "report_files":
            df = df.select(
                F.col("path").alias("file_name"),
                "content",
                path_pump_id("path").alias("pump_id"),
                path_incident_id("path").alias("incident_id"),
            )
        else:
            df = df.select(*schemas.BY_NAME[source].fieldNames())
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
        expected, loaded = sources[source].count(), written.count()
        if expected != loaded:
            raise RuntimeError(f"{name}: loaded {loaded} rows, source has {expected}")
    return reduce(DataFrame.unionByName, counts)


def load_maintenance_reports(report_files: DataFrame, target: str) -> DataFrame:
    """Write the reports table (one row per distinct path) and return it as stored."""
    maintenance_reports(report_files).write.mode("overwrite").parquet(target)
    return report_files.sparkSession.read.schema(schemas.MAINTENANCE_REPORTS).parquet(target)


def constrained_rows(t: FleetTables, table: sm.ModelTable) -> DataFrame:
    """The stored rows of a table with their ``outcome``: loaded, no_parent or repeated_key.

    A row with a reference that its parent table lacks is rejected first. Of the others that
    share a key, one is loaded: always the same for the same rows. Null references are allowed;
    a row without a whole key counts among those of repeated keys.
    """
    rows = getattr(t, table.source)
    columns, orphan = rows.columns, F.lit(False)
    for rel in (r for r in sm.RELATIONSHIPS if r.child == table.name):
        found = f"__{rel.name}"
        parents = getattr(t, sm.table(rel.parent).source).select(F.col(rel.parent_column).alias(rel.child_column)).distinct()
        rows = rows.join(parents.withColumn(found, F.lit(True)), rel.child_column, "left")
        orphan = orphan | (F.col(rel.child_column).isNotNull() & F.col(found).isNull())
    whole_key = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in table.key))
    same_key = Window.partitionBy("__orphan", *table.key).orderBy(F.xxhash64(*columns), *columns)
    rows = rows.withColumn("__orphan", orphan).withColumn("__nth", F.row_number().over(same_key))
    outcome = F.when(F.col("__orphan"), "no_parent").when((F.col("__nth") > 1) | ~whole_key, "repeated_key").otherwise("loaded")
    return rows.select(*columns, outcome.alias("outcome"))


def load_constrained_tables(t: FleetTables, target: str) -> DataFrame:
    """Write the five structured tables so that their declared keys and relationships hold.

    Each table goes to ``<target>/<table>`` in one folder for each outcome, with its rows
    unchanged: ``outcome=loaded`` is the table, the others hold the rejected rows. A target
    that holds tables already is refused. Returns how many rows had each outcome.
    """
    counts = []
    for table in sm.TABLES:
        rows = constrained_rows(t, table)
        rows.write.partitionBy("outcome").parquet(f"{target}/{table.stored}")
        written = rows.sparkSession.read.schema(rows.schema).parquet(f"{target}/{table.stored}")
        figures = [F.count_if(F.col("outcome") == o).alias(o) for o in ("loaded", "no_parent", "repeated_key")]
        counts.append(written.agg(*figures).select(F.lit(table.stored).alias("table_name"), "loaded", "no_parent", "repeated_key"))
    return reduce(DataFrame.unionByName, counts)


def read_constrained_tables(spark: SparkSession, target: str) -> FleetTables:
    """The loaded rows of ``load_constrained_tables``."""
    loaded = {}
    for table in sm.TABLES:
        schema = schemas.BY_NAME[table.stored]
        rows = spark.read.schema(f"{schema.toDDL()}, outcome string").parquet(f"{target}/{table.stored}")
        loaded[table.source] = rows.where("outcome = 'loaded'").drop("outcome")
    return FleetTables(**loaded)

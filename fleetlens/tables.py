"""Read the fleet tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FleetTables:
    """The structured fleet tables; each is an unevaluated DataFrame."""

    telemetry: DataFrame
    assets: DataFrame
    incidents: DataFrame
    fault_codes: DataFrame
    faults: DataFrame


def read_fleet_tables(spark: SparkSession, root: str) -> FleetTables:
    return FleetTables(
        telemetry=read_table(spark, root, "pump_telemetry"),
        assets=read_table(spark, root, "asset_master"),
        incidents=read_table(spark, root, "incident_log"),
        fault_codes=read_table(spark, root, "fault_codes"),
        faults=read_table(spark, root, "fault_history"),
    )

"""Keep the pump health summary current while readings, incidents and faults stream in.

Each micro-batch appends its per-pump contributions (sensor sums and counts, distinct
incident and fault ids with their latest dates) as its own ``batch_id`` partition of a
state table, folds them onto the latest compacted base, and rewrites the stored health
table from the folded state and the static asset table. Contributions are algebraic, so the result does not depend on batch
boundaries or arrival order, late rows count fully, and a replayed batch only rewrites
its own partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.operators.health import assemble_health
from fleetlens.streaming.batches import COMPACT_EVERY, file_stream, folded_state, run_batches, write_batch

SENSORS = (
    ("vibration", "pump_vibration_rms"),
    ("flow_rate", "flow_rate_lps"),
    ("pressure", "pipe_pressure_psi"),
    ("chlorine", "chlorine_level_ppm"),
)

EVENT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("pump_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name, _ in SENSORS]
)

CONTRIBUTION = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("pump_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
    + [f for name, _ in SENSORS for f in (T.StructField(f"{name}_sum", T.DoubleType()), T.StructField(f"{name}_n", T.LongType()))]
)


def _events(
    spark: SparkSession, telemetry: str, incidents: str, faults: str, patterns: dict[str, str], max_files: int | None
) -> DataFrame:
    none = F.lit(None)
    readings = file_stream(spark, telemetry, schemas.PUMP_TELEMETRY, max_files, patterns.get("telemetry")).select(
        F.lit("t").alias("kind"),
        "pump_id",
        none.cast("string").alias("event_id"),
        none.cast("date").alias("event_date"),
        *[F.col(c).alias(name) for name, c in SENSORS],
    )
    logged = file_stream(spark, incidents, schemas.INCIDENT_LOG, max_files, patterns.get("incidents")).select(
        F.lit("i").alias("kind"),
        "pump_id",
        F.col("incident_id").alias("event_id"),
        F.col("date").alias("event_date"),
        *[none.cast("double").alias(name) for name, _ in SENSORS],
    )
    faulted = file_stream(spark, faults, schemas.FAULT_HISTORY, max_files, patterns.get("faults")).select(
        F.lit("f").alias("kind"),
        "pump_id",
        F.col("fault_history_id").alias("event_id"),
        F.col("fault_date").alias("event_date"),
        *[none.cast("double").alias(name) for name, _ in SENSORS],
    )
    return readings.unionByName(logged).unionByName(faulted)


def contributions(events: DataFrame) -> DataFrame:
    """Per-pump sensor sums and counts, and distinct (pump, id) pairs with their latest dates."""
    sensor_aggs: list[Column] = []
    for name, _ in SENSORS:
        sensor_aggs += [F.sum(name).alias(f"{name}_sum"), F.count(name).alias(f"{name}_n")]
    readings = (
        events.where(F.col("kind") == "t")
        .groupBy("kind", "pump_id")
        .agg(*sensor_aggs)
        .select("kind", "pump_id", F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("date").alias("event_date"), *[c.name for c in CONTRIBUTION.fields[4:]])
    )
    ids = (
        events.where((F.col("kind") != "t") & F.col("pump_id").isNotNull() & F.col("event_id").isNotNull())
        .groupBy("kind", "pump_id", "event_id")
        .agg(F.max("event_date").alias("event_date"))
    )
    for f in CONTRIBUTION.fields[4:]:
        ids = ids.withColumn(f.name, F.lit(None).cast(f.dataType))
    return readings.unionByName(ids)


def fold_contributions(state: DataFrame) -> DataFrame:
    """Contributions merged per (kind, pump, id): sensor sums and counts added, latest date kept."""
    sums = [F.sum(f.name).alias(f.name) for f in CONTRIBUTION.fields[4:]]
    return state.groupBy("kind", "pump_id", "event_id").agg(F.max("event_date").alias("event_date"), *sums).select(
        *CONTRIBUTION.fieldNames()
    )


def health_from_contributions(state: DataFrame, assets: DataFrame, as_of: str | dt.date | Column | None) -> DataFrame:
    sensor = state.where(F.col("kind") == "t").groupBy("pump_id").agg(
        *[
            F.when(F.sum(f"{name}_n") > 0, F.sum(f"{name}_sum") / F.sum(f"{name}_n")).alias(alias)
            for (name, _), alias in zip(SENSORS, ("avg_vibration", "avg_flow_rate", "avg_pressure", "avg_chlorine"))
        ]
    )

    def id_figures(kind: str, count_name: str, date_name: str) -> DataFrame:
        return (
            state.where(F.col("kind") == kind)
            .groupBy("pump_id")
            .agg(F.count_distinct("event_id").alias(count_name), F.max("event_date").alias(date_name))
        )

    return assemble_health(
        assets,
        id_figures("i", "total_incidents", "last_incident_date"),
        id_figures("f", "total_faults", "last_fault_date"),
        sensor,
        as_of,
    )


def stream_pump_health(
    spark: SparkSession,
    telemetry: str,
    incidents: str,
    faults: str,
    assets: DataFrame,
    store: str,
    as_of: str | dt.date | Column | None = None,
    patterns: dict[str, str] | None = None,
    compact_every: int = COMPACT_EVERY,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume the three streams and keep ``<store>/health`` equal to the health summary.

    ``patterns`` optionally maps telemetry, incidents and faults to file-name globs, for
    sources that share a folder.
    """
    state_path, base_path, health_path = f"{store}/state", f"{store}/state_base", f"{store}/health"

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(contributions(batch), state_path, batch_id)
        state = folded_state(spark, state_path, base_path, CONTRIBUTION, batch_id, fold_contributions, compact_every)
        health_from_contributions(state, assets, as_of).write.mode("overwrite").parquet(health_path)

    run_batches(
        _events(spark, telemetry, incidents, faults, patterns or {}, max_files_per_trigger), update, f"{store}/checkpoint"
    )


def read_health(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/health")

"""Approximate statistics from mergeable sketches.

Percentiles build one KLL sketch per pump (partial-aggregated, so a busy pump costs one
sketch per task) and merge the per-pump sketches per model, so raw readings are never
joined to the asset table. Daily distinct pumps use HyperLogLog++.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.analyses import pump_models

# KLL accuracy parameter: rank error well inside 1% of the count at this size.
KLL_K = 2000


def vibration_percentiles_by_model(telemetry: DataFrame, assets: DataFrame, k: int = KLL_K) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vibration per model, exact counts."""
    valid = telemetry.where(F.col("pump_vibration_rms").isNotNull() & ~F.isnan("pump_vibration_rms"))
    per_pump = valid.groupBy("pump_id").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("pump_vibration_rms", F.lit(k)).alias("sketch")
    )
    per_model = (
        per_pump.join(pump_models(assets), "pump_id", "left")
        .groupBy("model")
        .agg(F.sum("n").cast("bigint").alias("readings"), F.kll_merge_agg_double("sketch", F.lit(k)).alias("sketch"))
    )
    return per_model.select(
        "model",
        "readings",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))],
    )


def daily_reporting_pumps(telemetry: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Approximate distinct pumps per reading day (HyperLogLog++) and the exact row count."""
    return telemetry.groupBy(F.to_date("timestamp").alias("reading_date")).agg(
        F.approx_count_distinct("pump_id", relative_sd).alias("pumps"), F.count(F.lit(1)).alias("rows")
    )

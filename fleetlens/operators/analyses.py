"""Analyses over the structured fleet tables: incidents, faults, vibration and models.

Where a result is per model, readings and incidents are first aggregated per pump and
only the per-pump rows are joined to the pump-to-model mapping, so the large tables are
never joined row by row and a busy pump costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import fractional_days, not_nan
from fleetlens.operators.health import as_of_date

IMPACTS_OF_CONCERN = ("HIGH", "CRITICAL")


def pump_models(assets: DataFrame) -> DataFrame:
    """Distinct (pump_id, model) pairs; a null model is kept as a value of its own."""
    return assets.select("pump_id", "model").dropDuplicates()


def recent_critical_incidents(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """High and critical incidents with the model and age of each matching asset row.

    Despite its historical name there is no time filter: all such incidents, newest first.
    """
    return (
        incidents.where(F.col("patient_impact").isin(*IMPACTS_OF_CONCERN))
        .join(assets.select("pump_id", "model", "service_age_days"), "pump_id", "inner")
        .select("incident_id", "pump_id", "date", "incident_type", "patient_impact", "model", "service_age_days")
        .orderBy(
            F.desc_nulls_last("date"),
            *[F.asc_nulls_last(c) for c in ("incident_id", "pump_id", "model", "service_age_days")],
        )
    )


def fault_analysis_by_component(faults: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Logged faults per affected component, largest first; unknown codes drop out."""
    per_code = faults.where(F.col("fault_code").isNotNull()).groupBy("fault_code").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_code.join(fault_codes.select("fault_code", "component_impact"), "fault_code", "inner")
        .groupBy("component_impact")
        .agg(F.sum("n").cast("bigint").alias("fault_count"))
        .orderBy(F.desc("fault_count"), F.asc_nulls_last("component_impact"))
    )


def top_vibration_pumps(telemetry: DataFrame, assets: DataFrame, k: int = 10) -> DataFrame:
    """Registered pumps with the highest mean vibration (NaN readings ignored), ranked 1..k."""
    per_pump = (
        telemetry.where(F.col("pump_vibration_rms").isNotNull() & ~F.isnan("pump_vibration_rms"))
        .groupBy("pump_id")
        .agg(F.avg("pump_vibration_rms").alias("avg_vibration"), F.max("pump_vibration_rms").alias("max_vibration"))
    )
    ages = assets.groupBy("pump_id").agg(F.max("service_age_days").alias("service_age_days"))
    top = per_pump.join(ages, "pump_id", "inner").orderBy(F.desc("avg_vibration"), F.asc("pump_id")).limit(k)
    # ``top`` holds at most k rows, so this unpartitioned window is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("avg_vibration"), F.asc("pump_id")))
    return top.select(rank.cast("int").alias("rank"), "pump_id", "avg_vibration", "max_vibration", "service_age_days")


def telemetry_trend_risk(telemetry: DataFrame, days: int = 30, min_slope: float = 0.01) -> DataFrame:
    """Least-squares slope per day of each sensor over the last ``days`` of data.

    Time is measured in fractional days from the anchor (the latest reading of the whole
    table), which keeps the regression well conditioned. ``regr_slope`` is an algebraic
    aggregate, so it is partial-aggregated before the shuffle.
    """
    anchor = telemetry.select(F.max("timestamp")).scalar()
    window = telemetry.where(F.col("timestamp") >= anchor - F.make_dt_interval(F.lit(days)))
    x = fractional_days(F.col("timestamp"), anchor)
    sensors = (
        ("vibration_slope", "pump_vibration_rms"),
        ("flow_slope", "flow_rate_lps"),
        ("pressure_slope", "pipe_pressure_psi"),
        ("chlorine_slope", "chlorine_level_ppm"),
    )
    slopes = window.groupBy("pump_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.regr_slope(not_nan(c), x).alias(name) for name, c in sensors],
    )
    return slopes.select(
        "pump_id",
        "n_readings",
        *[name for name, _ in sensors],
        F.coalesce(F.col("vibration_slope") > F.lit(min_slope), F.lit(False)).alias("rising_vibration"),
    )


def critical_out_of_warranty(
    incidents: DataFrame, assets: DataFrame, as_of: str | dt.date | Column | None = None
) -> DataFrame:
    """Pumps with a CRITICAL incident whose warranty ended before ``as_of``."""
    critical = (
        incidents.where(F.col("patient_impact") == "CRITICAL")
        .groupBy("pump_id")
        .agg(F.count_distinct("incident_id").alias("critical_incidents"), F.max("date").alias("last_critical_date"))
    )
    expired = (
        assets.where(F.col("warranty_expiry_date") < as_of_date(as_of))
        .select("pump_id", "model", "warranty_expiry_date")
        .dropDuplicates()
    )
    return expired.join(critical, "pump_id", "inner").select(
        "pump_id", "model", "warranty_expiry_date", F.col("critical_incidents").cast("bigint"), "last_critical_date"
    )


def monthly_incidents_by_model(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Incident rows per calendar month and pump model: the data behind a monthly chart."""
    per_pump_month = (
        incidents.where(F.col("date").isNotNull())
        .groupBy("pump_id", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_pump_month.join(pump_models(assets), "pump_id", "left")
        .groupBy("month", "model")
        .agg(F.sum("n").cast("bigint").alias("total_incidents"))
    )


def _sum_and_count(column: str, prefix: str) -> list[Column]:
    return [F.sum(column).alias(f"{prefix}_sum"), F.count(column).alias(f"{prefix}_n")]


def _mean_of(prefix: str) -> Column:
    return F.when(F.sum(f"{prefix}_n") > 0, F.sum(f"{prefix}_sum") / F.sum(f"{prefix}_n"))


def model_performance(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """Mean flow and vibration per model over all readings (pumps with more readings weigh more)."""
    per_pump = telemetry.groupBy("pump_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *_sum_and_count("pump_vibration_rms", "vib"),
        *_sum_and_count("flow_rate_lps", "flow"),
    )
    return (
        per_pump.join(pump_models(assets), "pump_id", "left")
        .groupBy("model")
        .agg(
            F.sum("readings").cast("bigint").alias("readings"),
            _mean_of("vib").alias("avg_vibration"),
            _mean_of("flow").alias("avg_flow_rate"),
        )
    )


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both sides are numbers; null when undefined."""
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    xs, ys = F.when(ok, x), F.when(ok, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    r = F.covar_samp(xs, ys) / (sx * sy)
    # greatest/least skip nulls, so clamp only where the correlation is defined.
    return F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def service_age_correlation(health: DataFrame) -> DataFrame:
    """Per model, correlation across pumps of service age with vibration, flow and incidents."""
    age = F.col("service_age_days").cast("double")
    return health.groupBy("model").agg(
        F.count(F.lit(1)).alias("pumps"),
        pearson(age, F.col("avg_vibration")).alias("corr_age_vibration"),
        pearson(age, F.col("avg_flow_rate")).alias("corr_age_flow"),
        pearson(age, F.col("total_incidents").cast("double")).alias("corr_age_incidents"),
    )


def mean_time_between_incidents(incidents: DataFrame) -> DataFrame:
    """Per pump: incidents (distinct ids with a date), first and last date, mean days apart."""
    first_dates = (
        incidents.where(F.col("pump_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("pump_id", "incident_id")
        .agg(F.min("date").alias("date"))
    )
    per_pump = first_dates.groupBy("pump_id").agg(
        F.count(F.lit(1)).alias("incidents"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per_pump.select(
        "pump_id",
        "incidents",
        "first_date",
        "last_date",
        F.when(
            F.col("incidents") > 1,
            F.datediff("last_date", "first_date").cast("double") / (F.col("incidents") - 1),
        ).alias("mtbi_days"),
    )



def warranty_exposure_by_model(
    incidents: DataFrame, faults: DataFrame, assets: DataFrame, as_of: str | dt.date | Column | None = None
) -> DataFrame:
    """Per model, pumps out of warranty at ``as_of`` and the incidents and faults after expiry.

    An incident or fault counts for a model when it happened after the warranty expiry of
    an asset row of that model and pump, up to ``as_of``; each id counts once per model.
    These are the repairs the operator pays for itself.
    """
    day = as_of_date(as_of)
    expired = (
        assets.where(F.col("warranty_expiry_date") < day)
        .select("pump_id", "model", "warranty_expiry_date")
        .dropDuplicates()
    )

    def after_expiry(events: DataFrame, id_col: str, date_col: str, name: str) -> DataFrame:
        rows = events.where(F.col("pump_id").isNotNull() & F.col(date_col).isNotNull()).select(
            "pump_id", id_col, date_col
        ).dropDuplicates()
        return (
            rows.join(expired, "pump_id", "inner")
            .where((F.col(date_col) > F.col("warranty_expiry_date")) & (F.col(date_col) <= day))
            .groupBy("model")
            .agg(F.count_distinct(id_col).alias(name))
        )

    pumps = expired.groupBy("model").agg(F.count_distinct("pump_id").alias("pumps_out_of_warranty"))
    inc = after_expiry(incidents, "incident_id", "date", "incidents_after_expiry").withColumnRenamed("model", "i_model")
    flt = after_expiry(faults, "fault_history_id", "fault_date", "faults_after_expiry").withColumnRenamed("model", "f_model")
    # A null model is a group of its own, so the model joins match null to null.
    return (
        pumps.join(inc, F.col("model").eqNullSafe(F.col("i_model")), "left")
        .join(flt, F.col("model").eqNullSafe(F.col("f_model")), "left")
        .select(
            "model",
            "pumps_out_of_warranty",
            F.coalesce("incidents_after_expiry", F.lit(0)).cast("bigint").alias("incidents_after_expiry"),
            F.coalesce("faults_after_expiry", F.lit(0)).cast("bigint").alias("faults_after_expiry"),
        )
    )


def fault_code_trends(faults: DataFrame, fault_codes: DataFrame) -> DataFrame:
    """Monthly fault rows per fault code with the previous calendar month's count and the change.

    The previous month is found by an equi-join on (code, month - 1), so a month without
    faults counts as 0 rather than being skipped.
    """
    monthly = (
        faults.where(F.col("fault_date").isNotNull())
        .groupBy("fault_code", F.trunc("fault_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("faults"))
    )
    previous = monthly.select(
        F.col("fault_code").alias("p_code"),
        F.add_months("month", 1).alias("p_month"),
        F.col("faults").alias("previous_month_faults"),
    )
    same = F.col("fault_code").eqNullSafe(F.col("p_code")) & (F.col("month") == F.col("p_month"))
    return (
        monthly.join(previous, same, "left")
        .join(fault_codes.select("fault_code", F.col("component_impact").alias("component")), "fault_code", "left")
        .select(
            "fault_code",
            "component",
            "month",
            F.col("faults").cast("bigint").alias("faults"),
            F.coalesce("previous_month_faults", F.lit(0)).cast("bigint").alias("previous_month_faults"),
            (F.col("faults") - F.coalesce("previous_month_faults", F.lit(0))).cast("bigint").alias("change"),
        )
    )

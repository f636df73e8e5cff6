"""Failure-risk rules applied to pump health rows.

The rules are first-match ladders over average vibration ``v``, average flow ``f``,
service age ``age`` and incident count ``n``. A comparison with null is false and NaN is
greater than every number, which is how Spark compares doubles. The score ladder is
deliberately not monotonic: the incident lines (75, 60) come after lines that give less,
so the first matching line wins, never the largest score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.health import ASSET_KEY, HEALTH_COLUMNS


@dataclass(frozen=True)
class RiskLimits:
    """Thresholds of the risk rules; the defaults are the fleet's published limits."""

    watch_vibration: float = 4.0  # high-risk filter and MEDIUM category
    critical_vibration: float = 5.0  # CRITICAL_VIBRATION, HIGH category
    severe_vibration: float = 5.5  # immediate bearing inspection, score 95
    watch_flow: float = 42.0  # high-risk filter
    low_flow: float = 40.0  # LOW_FLOW, impeller and seal inspection
    aging_age: float = 1100  # MEDIUM category
    old_age: float = 1200  # high-risk filter, score 85
    very_old_age: float = 1400  # HIGH_SERVICE_AGE, HIGH category, score 95
    repeat_incidents: int = 2  # high-risk filter, MEDIUM category, score 60
    many_incidents: int = 3  # REPEAT_FAILURES, HIGH category, score 75


DEFAULT_LIMITS = RiskLimits()



def _v() -> Column:
    return F.col("avg_vibration")


def _f() -> Column:
    return F.col("avg_flow_rate")


def _age() -> Column:
    return F.col("service_age_days")


def _n() -> Column:
    return F.col("total_incidents")


def _true(c: Column) -> Column:
    """Treat a null comparison as false."""
    return F.coalesce(c, F.lit(False))


def is_high_risk(limits: RiskLimits = DEFAULT_LIMITS) -> Column:
    return _true(
        (_v() > limits.watch_vibration)
        | (_f() < limits.watch_flow)
        | (_age() > limits.old_age)
        | (_n() >= limits.repeat_incidents)
    )


def risk_factor(limits: RiskLimits = DEFAULT_LIMITS) -> Column:
    return (
        F.when(_true(_v() > limits.critical_vibration), "CRITICAL_VIBRATION")
        .when(_true(_f() < limits.low_flow), "LOW_FLOW")
        .when(_true(_age() > limits.very_old_age), "HIGH_SERVICE_AGE")
        .when(_true(_n() >= limits.many_incidents), "REPEAT_FAILURES")
        .otherwise("ELEVATED_RISK")
    )


# Score ladder of the failure-risk rule, in match order: (vibration above, join, age above, score).
SCORE_LINES = (
    (5.5, "and", 1400, 95),
    (5.0, "and", 1200, 85),
    (4.5, "or", 1300, 70),
    (4.0, "or", 1100, 55),
    (3.5, "or", 900, 40),
)
INCIDENT_SCORE_LINES = ((3, 75), (2, 60))
BASE_SCORE = 25


def failure_risk_score_expr() -> Column:
    expr = None
    for vib, join, age, score in SCORE_LINES:
        cond = (_v() > vib) & (_age() > age) if join == "and" else (_v() > vib) | (_age() > age)
        expr = F.when(_true(cond), F.lit(score)) if expr is None else expr.when(_true(cond), F.lit(score))
    for n, score in INCIDENT_SCORE_LINES:
        expr = expr.when(_true(_n() >= n), F.lit(score))
    return expr.otherwise(F.lit(BASE_SCORE)).cast("int")


def risk_category_expr(limits: RiskLimits = DEFAULT_LIMITS) -> Column:
    high = (_v() > limits.critical_vibration) | (_age() > limits.very_old_age) | (_n() >= limits.many_incidents)
    medium = (_v() > limits.watch_vibration) | (_age() > limits.aging_age) | (_n() >= limits.repeat_incidents)
    return F.when(_true(high), "HIGH").when(_true(medium), "MEDIUM").otherwise("LOW")


# Maintenance actions, in match order.
ACTION_IMMEDIATE = "Schedule immediate bearing inspection"
ACTION_BEARING = "Plan bearing replacement within 30 days"
ACTION_OVERHAUL = "Consider unit replacement or major overhaul"
ACTION_RETIRE = "Evaluate for retirement - high failure rate"
ACTION_IMPELLER = "Inspect impeller and seals"
ACTION_MONITOR = "Continue normal monitoring"


def recommended_action_expr(limits: RiskLimits = DEFAULT_LIMITS) -> Column:
    return (
        F.when(_true(_v() > limits.severe_vibration), ACTION_IMMEDIATE)
        .when(_true(_v() > limits.critical_vibration), ACTION_BEARING)
        .when(_true(_age() > limits.very_old_age), ACTION_OVERHAUL)
        .when(_true(_n() >= limits.many_incidents), ACTION_RETIRE)
        .when(_true(_f() < limits.low_flow), ACTION_IMPELLER)
        .otherwise(ACTION_MONITOR)
    )


def high_risk_pumps(health: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Health rows past any of the four limits, with their main risk factor."""
    return health.where(is_high_risk(limits)).select(*HEALTH_COLUMNS, risk_factor(limits).alias("risk_factor"))


def high_risk_by_vibration(health: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """High-risk pumps from the highest average vibration down (NaN first, nulls last)."""
    return high_risk_pumps(health, limits).orderBy(
        F.desc_nulls_last("avg_vibration"), *[F.asc_nulls_last(c) for c in ASSET_KEY]
    )


def failure_risk_score(health: DataFrame) -> DataFrame:
    return health.select(*ASSET_KEY, "avg_vibration", "total_incidents", failure_risk_score_expr().alias("failure_risk_score"))


def risk_category(health: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    return health.select(*ASSET_KEY, "avg_vibration", "total_incidents", risk_category_expr(limits).alias("risk_category"))


def recommended_action(health: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    return health.select(
        *ASSET_KEY,
        "avg_vibration",
        "avg_flow_rate",
        "total_incidents",
        recommended_action_expr(limits).alias("recommended_action"),
    )


PREDICTION_COLUMNS = (
    "pump_id",
    "model",
    "service_age_days",
    "avg_vibration",
    "avg_flow_rate",
    "total_incidents",
    "failure_risk_score",
    "risk_category",
    "recommended_action",
)


def failure_risk_prediction(health: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Every health row with its score, category and recommended action."""
    return health.select(
        "pump_id",
        "model",
        "service_age_days",
        "avg_vibration",
        "avg_flow_rate",
        "total_incidents",
        failure_risk_score_expr().alias("failure_risk_score"),
        risk_category_expr(limits).alias("risk_category"),
        recommended_action_expr(limits).alias("recommended_action"),
    )


def ranked_failure_risk(
    health: DataFrame,
    categories: Sequence[str] | None = ("HIGH", "MEDIUM"),
    limits: RiskLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Predictions in the chosen categories (``None`` for all), highest score first."""
    predictions = failure_risk_prediction(health, limits)
    if categories is not None:
        predictions = predictions.where(F.col("risk_category").isin(list(categories)))
    return predictions.orderBy(
        F.desc("failure_risk_score"),
        F.asc_nulls_last("pump_id"),
        F.asc_nulls_last("model"),
        F.asc_nulls_last("service_age_days"),
    )


def pumps_needing_attention(health: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Old pumps, pumps with repeated incidents, or pumps whose warranty has expired."""
    needs = (_age() > limits.old_age) | (_n() >= limits.repeat_incidents) | (F.col("warranty_days_remaining") < 0)
    return health.where(_true(needs)).select(
        "pump_id", "model", "service_age_days", "warranty_days_remaining", "total_incidents"
    )

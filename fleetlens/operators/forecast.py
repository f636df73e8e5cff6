"""Failure forecasting: the chance that a pump has an incident in the coming days.

Training rows are (pump, day) pairs built from the daily telemetry rollup and the
incident log. Rolling features and labels come from range windows over each pump's days,
whose size is bounded by the calendar. A Spark ML logistic regression is fitted on the
earlier days and evaluated on the later ones (area under ROC on held-out days).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.health import telemetry_daily_rollup
from fleetlens.session import materialize

FEATURES = (
    "readings",
    "avg_vibration",
    "max_vibration",
    "avg_flow_rate",
    "avg_pressure",
    "avg_chlorine",
    "vibration_7d",
    "flow_7d",
    "incidents_30d",
    "service_age_days",
)


@dataclass(frozen=True)
class Forecast:
    predictions: DataFrame  # pump_id, day, incident_probability
    holdout_auc: float | None


def training_rows(telemetry: DataFrame, assets: DataFrame, incidents: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Per pump and day: sensor features, recent incidents, age, and the label.

    The label is 1 when the pump has an incident within ``horizon_days`` after the day. Every
    pump has a row on the last day of all tables, with or without events. On a day without
    readings a sensor keeps its last known value; it is null if there never was one.
    """
    daily = telemetry_daily_rollup(telemetry).withColumnRenamed("reading_date", "day")
    last_day = F.greatest(daily.select(F.max("day")).scalar(), incidents.select(F.max("date")).scalar())
    pumps = assets.select("pump_id").union(telemetry.select("pump_id")).union(incidents.select("pump_id")).distinct()
    per_day_incidents = (
        incidents.select("pump_id", F.col("date").alias("day"), F.lit(1).alias("incidents"))
        .union(pumps.select("pump_id", last_day, F.lit(0)))
        .where(F.col("pump_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("pump_id", "day")
        .agg(F.sum("incidents").alias("incidents"))
    )
    grid = daily.join(per_day_incidents, ["pump_id", "day"], "full")
    ages = assets.groupBy("pump_id").agg(F.max("service_age_days").alias("service_age_days"))
    grid = grid.join(ages, "pump_id", "left").withColumn("daynum", F.datediff("day", F.lit("1970-01-01").cast("date")))
    days = Window.partitionBy("pump_id").orderBy("daynum")

    def value(c):
        return F.nanvl(c, F.lit(None).cast("double"))

    def known(c):
        return F.last(value(c), ignorenulls=True).over(days.rangeBetween(Window.unboundedPreceding, 0))

    def week(c):
        return F.coalesce(F.avg(value(c)).over(days.rangeBetween(-6, 0)), known(c))

    return grid.select(
        "pump_id",
        "day",
        F.coalesce("readings", F.lit(0)).cast("double").alias("readings"),
        known("avg_vibration").alias("avg_vibration"),
        known("max_vibration").alias("max_vibration"),
        known("avg_flow_rate").alias("avg_flow_rate"),
        known("avg_pressure").alias("avg_pressure"),
        known("avg_chlorine").alias("avg_chlorine"),
        week("avg_vibration").alias("vibration_7d"),
        week("avg_flow_rate").alias("flow_7d"),
        F.coalesce(F.sum("incidents").over(days.rangeBetween(-29, 0)), F.lit(0)).cast("double").alias("incidents_30d"),
        F.coalesce("service_age_days", F.lit(0)).cast("double").alias("service_age_days"),
        F.when(F.coalesce(F.sum("incidents").over(days.rangeBetween(1, horizon_days)), F.lit(0)) > 0, 1.0)
        .otherwise(0.0)
        .alias("label"),
    )


def failure_forecast(
    telemetry: DataFrame,
    assets: DataFrame,
    incidents: DataFrame,
    horizon_days: int = 14,
    holdout_fraction: float = 0.2,
) -> Forecast:
    """Fit on the earlier days, evaluate on the later ones, score every pump on the last day of all.

    Without enough history to learn from, every pump's chance is null.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Features feed fitting, evaluation and scoring, so they are computed once.
    rows = materialize(training_rows(telemetry, assets, incidents, horizon_days))
    # The last horizon days have incomplete labels, so they are scored but not trained on.
    last_day = rows.select(F.max("day")).scalar()
    labelled = rows.where(F.col("day") <= F.date_sub(last_day, horizon_days))
    cutoff = labelled.select(F.percentile_approx(F.datediff("day", F.lit("1970-01-01").cast("date")), 1 - holdout_fraction)).scalar()
    daynum = F.datediff("day", F.lit("1970-01-01").cast("date"))
    # Labels look ahead, so training stops that many days before the first evaluated one.
    train, test = labelled.where(daynum <= cutoff - horizon_days), labelled.where(daynum > cutoff)
    # A pump without any reading counts as an average one.
    if train.isEmpty():  # too little history to learn from
        pumps = assets.select("pump_id").union(telemetry.select("pump_id")).union(incidents.select("pump_id")).distinct()
        unknown = F.lit(None).cast("double").alias("incident_probability")
        return Forecast(pumps.where("pump_id is not null").select("pump_id", last_day.alias("day"), unknown), None)
    means = train.select(*(F.avg(c).alias(c) for c in FEATURES)).first().asDict()
    means = {c: mean or 0.0 for c, mean in means.items()}
    train, test = train.fillna(means), test.fillna(means)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = None
    if not test.isEmpty():
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    scored = model.transform(rows.where(F.col("day") == last_day).fillna(means)).select(
        "pump_id", "day", vector_to_array("probability")[1].alias("incident_probability")
    )
    return Forecast(scored, auc)

"""What services achieve: missed schedules, effects on vibration, and pumps that repairs no longer help.

Services are read from the filed reports. Their dates are compared with readings and incidents by
pump and day, so a pump that sends or breaks more than others adds no more than one row a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import path_pump_id
from fleetlens.operators.daily import usable_value
from fleetlens.operators.health import as_of_date
from fleetlens.operators.reports import replacement_evidence, report_fields
from fleetlens.session import spread


def services(reports: DataFrame, until) -> DataFrame:
    """Distinct services up to a date: pump_id, service_date, service_type and next_service_date."""
    fields = report_fields(reports).withColumn("pump_id", path_pump_id("file_name"))
    known = F.col("pump_id").isNotNull() & (F.col("service_date") <= as_of_date(until))
    return fields.where(known).select("pump_id", "service_date", "service_type", "next_service_date").distinct()


def overdue_services(reports: DataFrame, incidents: DataFrame, as_of) -> DataFrame:
    """Scheduled services that were missed or done late, with the pump's incidents meanwhile.

    A service of any type replaces the schedule set before it. So a due date is overdue exactly if
    the next service comes after it, and what happened meanwhile lies between the same two services.
    """
    today = as_of_date(as_of)
    done = services(reports, as_of)
    by_pump = Window.partitionBy("pump_id").orderBy("day")
    following = done.select("pump_id", F.col("service_date").alias("day")).distinct().select(
        "pump_id", F.col("day").alias("service_date"), F.lead("day").over(by_pump).alias("done_date")
    )
    scheduled = done.select("pump_id", "service_date", F.col("next_service_date").alias("due_date")).distinct()
    scheduled = scheduled.where((F.col("due_date") > F.col("service_date")) & (F.col("due_date") < today))
    overdue = scheduled.join(following, ["pump_id", "service_date"]).where(F.col("done_date").isNull() | (F.col("done_date") > F.col("due_date")))

    logged = incidents.where(F.col("date") <= today).select("pump_id", F.col("date").alias("day"), "incident_id").distinct()
    days = following.select("pump_id", F.col("service_date").alias("day"), F.col("service_date").alias("served")).unionByName(
        logged.select("pump_id", "day").distinct(), allowMissingColumns=True
    )
    earlier = by_pump.rowsBetween(Window.unboundedPreceding, -1)
    days = days.groupBy("pump_id", "day").agg(F.max("served").alias("served")).select(
        "pump_id", "day", F.last("served", ignorenulls=True).over(earlier).alias("service_date")
    )
    meanwhile = (
        logged.join(days, ["pump_id", "day"])
        .join(overdue.select("pump_id", "service_date", "due_date"), ["pump_id", "service_date"])
        .where(F.col("day") > F.col("due_date"))
        .groupBy("pump_id", "due_date")
        .agg(F.count_distinct("incident_id").alias("incidents"))
    )
    return overdue.join(meanwhile, ["pump_id", "due_date"], "left").select(
        "pump_id", "due_date", "service_date", "done_date",
        F.datediff(F.coalesce("done_date", today), "due_date").alias("overdue_days"),
        F.coalesce("incidents", F.lit(0)).alias("incidents"),
    )


def service_outcomes(reports: DataFrame, telemetry: DataFrame, incidents: DataFrame, until, span: int = 30) -> DataFrame:
    """By service type, how vibration changed from the ``span`` days before to those after, and how often an incident followed.

    Each day around a service is looked up in one table of daily figures; the day of the service
    itself belongs to neither period. Every service weighs the same. One without readings on either
    side counts as a service, but not in the mean change.
    """
    done = services(reports, until).select("pump_id", "service_date", "service_type").distinct()
    vibration = usable_value("vibration")
    readings = spread(telemetry.select("pump_id", F.to_date("timestamp").alias("day"), vibration.alias("vibration")), "pump_id", "day")
    daily = readings.groupBy("pump_id", "day").agg(F.sum("vibration").alias("total"), F.count("vibration").alias("n"))
    failed = incidents.select("pump_id", F.col("date").alias("day"), F.lit(True).alias("failed")).distinct()
    offsets = F.explode(F.sequence(F.lit(-span), F.lit(span))).alias("offset")
    around = done.select("pump_id", "service_date").distinct().select("pump_id", "service_date", offsets).where("offset != 0")
    around = around.withColumn("day", F.date_add("service_date", F.col("offset")))
    before, after = F.col("offset") < 0, F.col("offset") > 0

    def mean(period):
        n = F.sum(F.when(period, F.col("n")))
        return F.sum(F.when(period, F.col("total"))) / F.when(n > 0, n)

    effects = around.join(daily.unionByName(failed, allowMissingColumns=True), ["pump_id", "day"]).groupBy("pump_id", "service_date").agg(
        (mean(after) - mean(before)).alias("change"), F.max(after & F.col("failed")).alias("failed")
    )
    return done.join(effects, ["pump_id", "service_date"], "left").groupBy("service_type").agg(
        F.count(F.lit(1)).alias("services"),
        F.avg("change").alias("vibration_change"),
        F.avg(F.coalesce("failed", F.lit(False)).cast("double")).alias("incident_rate"),
    )


def replacement_cases(assets: DataFrame, incidents: DataFrame, reports: DataFrame, as_of) -> DataFrame:
    """Pumps with grounds for replacement: age, incidents, repair costs and technicians' advice up to a date.

    The repair-to-replacement ratio is that of the latest report that states one. Reports of
    identical text count once.
    """
    today = as_of_date(as_of)
    failures = incidents.where(F.col("date") <= today).groupBy("pump_id").agg(F.count_distinct("incident_id").alias("incidents"))
    filed = replacement_evidence(reports).where(F.col("service_date") <= today)
    stated = F.when(F.col("ratio").isNotNull(), F.struct("service_date", "ratio"))
    evidence = filed.groupBy("pump_id").agg(
        F.max(stated)["ratio"].alias("cost_ratio"),
        F.count_distinct(F.when(F.col("retirement"), F.col("digest"))).alias("retirement_reports"),
    )
    pumps = assets.groupBy("pump_id").agg(F.max("service_age_days").alias("service_age_days"))
    found = pumps.join(failures, "pump_id", "left").join(evidence, "pump_id", "left").fillna(0, ["incidents", "retirement_reports"])
    grounds = (F.col("service_age_days") > 1400, F.col("incidents") >= 3, F.col("cost_ratio") >= 0.7, F.col("retirement_reports") >= 1)
    held = sum((F.when(g, 1).otherwise(0) for g in grounds), F.lit(0))
    return found.select("pump_id", "service_age_days", "incidents", "cost_ratio", "retirement_reports", held.alias("grounds")).where("grounds > 0")

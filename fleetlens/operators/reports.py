"""Service reports: typed fields, sections, phrase search, costs and joins to pump data.

Parsing is row-local (see :mod:`fleetlens.functions.text`): each report is read by the
task that holds it, and only the small parsed columns take part in joins. Files that were
listed twice are dropped from these, so operators take ``report_rows`` and no text is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import text
from fleetlens.functions.columns import let, path_incident_id, path_pump_id
from fleetlens.operators.events import incident_sequence
from fleetlens.operators.health import as_of_date
from fleetlens.operators.risk import failure_risk_score_expr


def report_rows(report_files: DataFrame) -> DataFrame:
    """A report for each listed file, with pump and incident ids taken from the path only."""
    return report_files.select(
        F.col("path").alias("file_name"),
        F.coalesce(F.col("content"), F.lit("")).alias("content"),
        path_pump_id("path").alias("pump_id"),
        path_incident_id("path").alias("incident_id"),
    )


def maintenance_reports(report_files: DataFrame) -> DataFrame:
    """One report per distinct path, with its whole text."""
    return report_rows(report_files.dropDuplicates(["path"]))


def report_fields(reports: DataFrame) -> DataFrame:
    """Header and trailer fields of each report as typed columns."""
    c = F.col("content")
    return reports.select(
        "file_name",
        text.labelled_value(c, "Report ID").alias("report_id"),
        text.first_date(text.labelled_value(c, "Service Date")).alias("service_date"),
        text.labelled_value(c, "Technician").alias("technician"),
        text.labelled_value(c, "Service Type").alias("service_type"),
        text.first_number(text.labelled_value(c, "Total Service Time")).alias("service_hours"),
        text.first_date(text.labelled_value(c, "Next Scheduled Maintenance")).alias("next_service_date"),
        text.first_timestamp(text.labelled_value(c, "Report Filed")).alias("filed_at"),
    ).dropDuplicates(["file_name"])


def report_sections(reports: DataFrame) -> DataFrame:
    """One row per headed section of each report: position, section name and body."""
    return (
        text.with_sections(reports.select("file_name", "content"))
        .select("file_name", F.explode("sections").alias("s"))
        .select("file_name", "s.position", "s.section", "s.body")
        .dropDuplicates(["file_name", "position"])
    )


def _matched(haystacks: Column, phrases: Sequence[str]) -> Column:
    """Phrases (as given, sorted, distinct) found in any of the normalised texts."""
    wanted = F.array(*[F.lit(p) for p in phrases])

    def found_in(texts: Column) -> Column:
        return F.filter(wanted, lambda p: F.exists(texts, lambda h: F.contains(h, text.normalised(p))))

    normalised_texts = F.transform(haystacks, text.normalised)
    return F.array_sort(F.array_distinct(let(normalised_texts, found_in)))


def reports_mentioning(reports: DataFrame, phrases: Sequence[str], section: str | None = None) -> DataFrame:
    """Reports that mention any phrase, ignoring case and line breaks; optionally in one section."""
    if section is None:
        source, haystacks = reports, F.array(F.col("content"))
    else:
        wanted = section.lower()
        source = text.with_sections(reports)
        bodies = F.filter("sections", lambda s: F.lower(s["section"]) == F.lit(wanted))
        haystacks = F.transform(bodies, lambda s: s["body"])
    return (
        source.select("file_name", "pump_id", "incident_id", _matched(haystacks, phrases).alias("matched_phrases"))
        .where(F.size("matched_phrases") > 0)
        .dropDuplicates(["file_name"])
    )


# Cost labels in report cost-benefit sections, with the output column each one fills.
COST_LABELS = (
    ("planned_cost", "Planned maintenance cost"),
    ("emergency_cost", "Estimated emergency repair cost"),
    ("cumulative_cost", "Cumulative maintenance cost"),
    ("replacement_cost", "Estimated replacement cost"),
)


def _cost(content: Column, label: str) -> Column:
    pattern = r"(?dm)^- " + label.replace(" ", r"\ ") + r": *\$([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?"
    whole = F.regexp_extract(content, pattern, 1)
    cents = F.regexp_extract(content, pattern, 2)
    amount = F.concat(F.regexp_replace(whole, ",", ""), cents)
    return F.when(whole != "", amount.try_cast("decimal(18,2)"))


def cost_benefit(reports: DataFrame) -> DataFrame:
    """Costs stated in each report, cost avoided and the repair-to-replacement ratio."""
    c = F.col("content")
    costs = reports.select("file_name", *[_cost(c, label).alias(name) for name, label in COST_LABELS])
    found = costs.where(
        F.col("planned_cost").isNotNull()
        | F.col("emergency_cost").isNotNull()
        | F.col("cumulative_cost").isNotNull()
        | F.col("replacement_cost").isNotNull()
    ).dropDuplicates(["file_name"])
    return found.select(
        "file_name",
        *[name for name, _ in COST_LABELS],
        (F.col("emergency_cost") - F.col("planned_cost")).cast("decimal(18,2)").alias("cost_avoided"),
        _repair_ratio(F.col("cumulative_cost"), F.col("replacement_cost")).alias("repair_to_replacement_ratio"),
    )


def _repair_ratio(cumulative: Column, replacement: Column) -> Column:
    return F.when(replacement != 0, cumulative.cast("double") / replacement.cast("double"))


def replacement_evidence(reports: DataFrame) -> DataFrame:
    """What each report says for or against replacing its pump, from one reading of the text.

    Columns: pump_id, service_date, ratio of repair to replacement cost, retirement (whether the
    recommendations mention it) and digest, which is equal for equal texts.
    """
    c = F.col("content")
    labels = dict(COST_LABELS)
    advice = F.filter("sections", lambda s: F.lower(s["section"]) == "recommendations")
    return text.with_sections(reports).select(
        "pump_id",
        text.first_date(text.labelled_value(c, "Service Date")).alias("service_date"),
        _repair_ratio(_cost(c, labels["cumulative_cost"]), _cost(c, labels["replacement_cost"])).alias("ratio"),
        (F.size(_matched(F.transform(advice, lambda s: s["body"]), ("retirement",))) > 0).alias("retirement"),
        F.sha2(c, 256).alias("digest"),
    )


def technician_workload(fields: DataFrame) -> DataFrame:
    """Reports filed and service hours per technician and month of service."""
    return (
        fields.where(F.col("service_date").isNotNull())
        .groupBy("technician", F.trunc("service_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reports"), F.sum("service_hours").alias("service_hours"))
    )


def _header_id(content: Column, label: str) -> Column:
    value = text.labelled_value(content, label)
    return F.when(~value.isin("N/A"), value)


def report_id_mismatches(reports: DataFrame) -> DataFrame:
    """Reports whose header pump or incident id differs from the ids in their path."""
    c = F.col("content")
    ids = reports.select(
        "file_name",
        F.col("pump_id").alias("path_pump_id"),
        _header_id(c, "Pump ID").alias("header_pump_id"),
        F.col("incident_id").alias("path_incident_id"),
        _header_id(c, "Incident ID").alias("header_incident_id"),
    )
    return ids.where(
        ~F.col("path_pump_id").eqNullSafe(F.col("header_pump_id"))
        | ~F.col("path_incident_id").eqNullSafe(F.col("header_incident_id"))
    ).dropDuplicates(["file_name"])


def incidents_without_reports(incidents: DataFrame, reports: DataFrame) -> DataFrame:
    """High and critical incidents whose id appears in no report path."""
    reported = reports.where(F.col("incident_id").isNotNull()).select("incident_id").distinct()
    return (
        incidents.where(F.col("patient_impact").isin("HIGH", "CRITICAL"))
        .select("incident_id", "pump_id", "date", "patient_impact")
        .dropDuplicates()
        .join(reported, "incident_id", "left_anti")
    )


def _names_by(reports: DataFrame, key: str) -> DataFrame:
    return (
        reports.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.array_sort(F.collect_set("file_name")).alias("report_names"))
    )


def _empty_names() -> Column:
    return F.array().cast("array<string>")


def pump_incident_history(
    incidents: DataFrame, reports: DataFrame, pump_ids: Sequence[str] | None = None
) -> DataFrame:
    """Each pump's incidents in date order with sequence, days since previous and report files."""
    if pump_ids is not None:
        incidents = incidents.where(F.col("pump_id").isin(list(pump_ids)))
    seq = incident_sequence(incidents)
    return seq.join(_names_by(reports, "incident_id"), "incident_id", "left").select(
        "pump_id",
        "seq",
        "incident_id",
        "date",
        "incident_type",
        "patient_impact",
        "days_since_previous",
        F.coalesce("report_names", _empty_names()).alias("report_names"),
    )


LATEST = 5


def pump_dossier(
    telemetry: DataFrame, assets: DataFrame, reports: DataFrame, pump_ids: Sequence[str]
) -> DataFrame:
    """One row per requested registered pump: models, telemetry summary, latest readings, reports."""
    ids = list(pump_ids)
    registered = (
        assets.where(F.col("pump_id").isin(ids))
        .groupBy("pump_id")
        .agg(F.array_sort(F.collect_set("model")).alias("models"))
    )
    readings = telemetry.where(F.col("pump_id").isin(ids))
    summary = readings.groupBy("pump_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("pump_vibration_rms").alias("avg_vibration"),
        F.max("pump_vibration_rms").alias("max_vibration"),
        F.avg("flow_rate_lps").alias("avg_flow_rate"),
    )
    # Readings equal in time and arrival are ordered by their values, so the pick is stable.
    newest = Window.partitionBy("pump_id").orderBy(
        *[F.desc(c) for c in ("timestamp", "received_at", "pump_vibration_rms", "flow_rate_lps", "pipe_pressure_psi", "chlorine_level_ppm")]
    )
    entry = F.struct(
        F.col("timestamp"),
        F.col("received_at"),
        F.col("pump_vibration_rms").alias("vibration"),
        F.col("flow_rate_lps").alias("flow_rate"),
        F.col("pipe_pressure_psi").alias("pressure"),
        F.col("chlorine_level_ppm").alias("chlorine"),
    )
    latest = (
        readings.withColumn("rn", F.row_number().over(newest))
        .where(F.col("rn") <= LATEST)
        .groupBy("pump_id")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("entries"))
        .select(
            "pump_id",
            F.transform(
                "entries",
                lambda e: F.struct(
                    e["timestamp"].alias("timestamp"),
                    e["vibration"].alias("vibration"),
                    e["flow_rate"].alias("flow_rate"),
                    e["pressure"].alias("pressure"),
                    e["chlorine"].alias("chlorine"),
                ),
            ).alias("latest_readings"),
        )
    )
    names = _names_by(reports.where(F.col("pump_id").isin(ids)), "pump_id")
    return (
        registered.join(summary, "pump_id", "left")
        .join(latest, "pump_id", "left")
        .join(names, "pump_id", "left")
        .select(
            "pump_id",
            "models",
            F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
            "avg_vibration",
            "max_vibration",
            "avg_flow_rate",
            F.coalesce(
                "latest_readings",
                F.array().cast(
                    "array<struct<timestamp:timestamp_ntz,vibration:double,flow_rate:double,pressure:double,chlorine:double>>"
                ),
            ).alias("latest_readings"),
            F.coalesce("report_names", _empty_names()).alias("report_names"),
        )
    )


def _within_days(date: Column, as_of: Column, days: int) -> Column:
    return (date > F.date_sub(as_of, days)) & (date <= as_of)


def high_vibration_with_reports(
    health: DataFrame,
    reports: DataFrame,
    phrases: Sequence[str],
    as_of: str | dt.date | Column | None = None,
    days: int = 180,
) -> DataFrame:
    """Pumps averaging above 4.0 mm/s with a report mentioning the phrases in the recent days."""
    day = as_of_date(as_of)
    pumps = health.where(F.col("avg_vibration") > 4.0).select("pump_id", "avg_vibration").dropDuplicates()
    dated = text.first_date(text.labelled_value(F.col("content"), "Service Date")).alias("service_date")
    recent = reports.where(F.col("pump_id").isNotNull()).select("pump_id", "file_name", "content", dated).where(_within_days(F.col("service_date"), day, days))
    found = recent.select("pump_id", "file_name", "service_date", _matched(F.array("content"), phrases).alias("matched_phrases"))
    found = found.where(F.size("matched_phrases") > 0).dropDuplicates(["file_name"])
    return pumps.join(found, "pump_id", "inner").select(
        "pump_id", "avg_vibration", "file_name", "service_date", "matched_phrases"
    )


def maintenance_priorities(
    health: DataFrame,
    reports: DataFrame,
    as_of: str | dt.date | Column | None = None,
    k: int = 10,
) -> DataFrame:
    """Pumps ranked by failure-risk score, then by the next service date of their latest report."""
    day = as_of_date(as_of)
    scores = health.groupBy("pump_id").agg(F.max(failure_risk_score_expr()).alias("failure_risk_score"))
    recommendations = F.filter("sections", lambda s: s["section"] == F.lit("RECOMMENDATIONS"))
    parsed = text.with_sections(reports.where(F.col("pump_id").isNotNull())).select(
        "pump_id",
        "file_name",
        text.first_date(text.labelled_value(F.col("content"), "Service Date")).alias("service_date"),
        text.first_date(text.labelled_value(F.col("content"), "Next Scheduled Maintenance")).alias("next_service_date"),
        F.try_element_at(recommendations, F.lit(1))["body"].alias("recommendations"),
    )
    latest = (
        parsed.where(F.col("service_date") <= day)
        .groupBy("pump_id")
        .agg(F.max(F.struct("service_date", "file_name", "next_service_date", "recommendations")).alias("r"))
    )
    ranked = (
        scores.join(latest, "pump_id", "left")
        .select(
            "pump_id",
            "failure_risk_score",
            F.col("r.file_name").alias("latest_report"),
            F.col("r.next_service_date").alias("next_service_date"),
            F.col("r.recommendations").alias("recommendations"),
        )
        .orderBy(F.desc("failure_risk_score"), F.asc_nulls_last("next_service_date"), F.asc("pump_id"))
        .limit(k)
    )
    # At most k rows remain, so the unpartitioned ranking window is bounded.
    order = Window.orderBy(F.desc("failure_risk_score"), F.asc_nulls_last("next_service_date"), F.asc("pump_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "pump_id",
        "failure_risk_score",
        "latest_report",
        "next_service_date",
        "recommendations",
    )

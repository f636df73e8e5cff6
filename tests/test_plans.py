"""Physical plans: no cartesian products, no nested-loop joins, no Python UDFs on default paths."""

import contextlib
import io

import pytest

from fleetlens.plans import jobs

BATCH_JOBS = [
    "fleet_risk_ranking", "pump_health_summary", "high_risk_by_vibration", "recent_telemetry", "vibration_trends",
    "fault_analysis_by_component", "top_vibration_pumps", "telemetry_trend_risk", "monthly_incidents_by_model",
    "model_performance", "service_age_correlation", "telemetry_metrics", "cross_table_metrics", "fact_rows",
    "key_violations", "orphan_rows", "telemetry_quality_profile", "sensor_gap_detection", "incident_fault_precursors",
    "reading_before_incident", "recurring_faults", "report_sections", "reports_mentioning", "cost_benefit",
    "pump_incident_history", "pump_dossier", "maintenance_priorities", "search_reports", "search_reports_filtered",
    "semantic_search", "report_near_duplicates", "vibration_percentiles_by_model", "daily_reporting_pumps",
    "list_landing_files", "warranty_exposure_by_model", "fault_code_trends",
    "pump_daily_metrics", "sensor_shift_before_incidents", "failure_episodes", "failure_risk_backtest", "sensor_forecast",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_pairwise_join_or_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_health_joins_only_aggregated_children(spark, data_root):
    plan = _plan(jobs.pump_health_summary(spark, f"{data_root}/sf0.001"))
    # Each child table is read once and aggregated by pump before any join.
    for table in ("pump_telemetry", "incident_log", "fault_history"):
        assert plan.count(f"{table}.parquet") == 1
    assert plan.count("partial_avg(pump_vibration_rms") == 1


@pytest.mark.parametrize(
    "name",
    ["report_fields", "reports_mentioning", "cost_benefit", "technician_workload", "report_id_mismatches", "high_vibration_with_reports", "search_reports"],
)
def test_report_texts_are_not_shuffled(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "Exchange hashpartitioning(path" not in plan and plan.count("first(content") == 0

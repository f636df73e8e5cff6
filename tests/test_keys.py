"""Each keyed result holds one row per key on tables with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import jobs

ASSET_KEY = ["pump_id", "model", "service_age_days", "warranty_expiry_date"]
KEYS = {
    "pump_health_summary": ASSET_KEY,
    "high_risk_pumps": ASSET_KEY,
    "failure_risk_score": ASSET_KEY,
    "risk_category": ASSET_KEY,
    "recommended_action": ASSET_KEY,
    "critical_out_of_warranty": ["pump_id", "model", "warranty_expiry_date"],
    "vibration_trends": ["pump_id", "hour"],
    "fault_analysis_by_component": ["component_impact"],
    "top_vibration_pumps": ["rank"],
    "pump_incident_history": ["pump_id", "seq"],
    "telemetry_trend_risk": ["pump_id"],
    "monthly_incidents_by_model": ["month", "model"],
    "model_performance": ["model"],
    "service_age_correlation": ["model"],
    "telemetry_metrics": ["model", "month"],
    "incident_metrics": ["incident_type", "patient_impact"],
    "fault_metrics": ["component", "model"],
    "asset_metrics": ["model"],
    "cross_table_metrics": ["model"],
    "key_violations": ["table_name", "key"],
    "orphan_rows": ["relationship", "key"],
    "list_landing_files": ["path"],
    "telemetry_quality_profile": ["pump_id", "reading_date"],
    "sensor_gap_detection": ["pump_id", "gap_start"],
    "incident_fault_precursors": ["incident_id", "pump_id", "date"],
    "reading_before_incident": ["incident_id", "pump_id", "date"],
    "mean_time_between_incidents": ["pump_id"],
    "technician_workload": ["technician", "month"],
    "report_id_mismatches": ["file_name"],
    "incidents_without_reports": ["incident_id", "pump_id", "date", "patient_impact"],
    "recurring_faults": ["reset_method"],
    "search_reports": ["query_id", "rank"],
    "search_reports_filtered": ["query_id", "rank"],
    "semantic_search": ["query_id", "rank"],
    "report_fields": ["file_name"],
    "report_sections": ["file_name", "position"],
    "reports_mentioning": ["file_name"],
    "pump_dossier": ["pump_id"],
    "high_vibration_with_reports": ["pump_id", "file_name"],
    "maintenance_priorities": ["rank"],
    "cost_benefit": ["file_name"],
    "vibration_percentiles_by_model": ["model"],
    "daily_reporting_pumps": ["reading_date"],
    "report_near_duplicates": ["file_a", "file_b"],
    "load_maintenance_reports": ["file_name"],
    "telemetry_daily_rollup": ["pump_id", "reading_date"],
    "warranty_exposure_by_model": ["model"],
    "fault_code_trends": ["fault_code", "month"],
    "failure_episodes": ["pump_id", "episode_start"],
    "pump_daily_metrics": ["pump_id", "day"],
    "sensor_shift_before_incidents": ["incident_type"],
    "failure_risk_backtest": ["cutoff", "risk_category"],
    "sensor_forecast": ["pump_id", "sensor", "day"],
    "search_reports_by_meaning": ["query_id", "rank"],
    "overdue_services": ["pump_id", "due_date"],
    "service_outcomes": ["service_type"],
    "replacement_cases": ["pump_id"],
    "failure_training_set": ["pump_id", "day"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_key(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/odd")
    repeated = df.groupBy(*KEYS[name]).count().where(F.col("count") > 1)
    assert repeated.count() == 0

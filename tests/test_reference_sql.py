"""Jobs compared with reference SQL run by DuckDB over the same Parquet tables."""

import pytest

from fleetlens.operators import daily_sql, metrics_sql, reports_sql, services_sql, training_sql
from fleetlens.streaming import streams_sql
from fleetlens.plans import jobs
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("telemetry_metrics", metrics_sql.TELEMETRY_METRICS_BY_MODEL_MONTH_SQL, False),
    ("incident_metrics", metrics_sql.INCIDENT_METRICS_BY_TYPE_IMPACT_2024_SQL, False),
    ("fault_metrics", metrics_sql.FAULT_METRICS_BY_COMPONENT_MODEL_SQL, False),
    ("asset_metrics", metrics_sql.ASSET_METRICS_BY_MODEL_SQL, False),
    ("cross_table_metrics", metrics_sql.CROSS_TABLE_METRICS_BY_MODEL_SQL, False),
    ("fact_rows", metrics_sql.FAULT_FACT_ROWS_SQL, False),
    ("key_violations", metrics_sql.KEY_VIOLATIONS_SQL, False),
    ("orphan_rows", metrics_sql.ORPHAN_ROWS_SQL, False),
    ("telemetry_quality_profile", metrics_sql.TELEMETRY_QUALITY_PROFILE_SQL, False),
    ("sensor_gap_detection", metrics_sql.SENSOR_GAP_DETECTION_SQL, False),
    ("incident_fault_precursors", metrics_sql.INCIDENT_FAULT_PRECURSORS_SQL, False),
    ("reading_before_incident", metrics_sql.READING_BEFORE_INCIDENT_SQL, False),
    ("recurring_faults", metrics_sql.RECURRING_FAULTS_SQL, False),
    ("telemetry_daily_rollup", metrics_sql.TELEMETRY_DAILY_ROLLUP_SQL, False),
    ("load_maintenance_reports", reports_sql.MAINTENANCE_REPORTS_SQL, False),
    ("incidents_without_reports", reports_sql.INCIDENTS_WITHOUT_REPORTS_SQL, False),
    ("list_landing_files", reports_sql.LANDING_FILES_SQL, False),
    ("search_reports", reports_sql.SEARCH_REPORTS_SQL, False),
    ("search_reports_filtered", reports_sql.SEARCH_REPORTS_FILTERED_SQL, False),
    ("pump_incident_history", reports_sql.PUMP_INCIDENT_HISTORY_SQL, False),
    ("report_fields", reports_sql.REPORT_FIELDS_SQL, False),
    ("technician_workload", reports_sql.TECHNICIAN_WORKLOAD_SQL, False),
    ("report_id_mismatches", reports_sql.REPORT_ID_MISMATCHES_SQL, False),
    ("cost_benefit", reports_sql.COST_BENEFIT_SQL, False),
    ("reports_mentioning", reports_sql.REPORTS_MENTIONING_BEARING_OR_SEAL_SQL, False),
    ("high_vibration_with_reports", reports_sql.HIGH_VIBRATION_BEARING_FAILURE_REPORTS_SQL, False),
    ("semantic_search", reports_sql.COSINE_SEARCH_SQL, False),
    ("pump_dossier", reports_sql.PUMP_DOSSIER_SQL, False),
    ("load_fleet_tables", streams_sql.LOADED_ROW_COUNTS_SQL, False),
    ("publish_health_views", streams_sql.HEALTH_SNAPSHOT_SQL, False),
    ("stream_telemetry_ingest", streams_sql.FIRST_COPIES_SQL, False),
    ("stream_pump_health", streams_sql.STREAMED_HEALTH_SQL, False),
    ("stream_vibration_alerts", streams_sql.VIBRATION_ALERTS_SQL, False),
    ("build_report_search_index", streams_sql.REPORT_POSTINGS_SQL, False),
    ("refresh_report_search_index", streams_sql.REPORT_POSTINGS_SQL, False),
    ("ingest_fault_exports", streams_sql.TYPED_EXPORT_ROWS_SQL, False),
    ("upsert_fault_history", streams_sql.MERGED_FAULT_HISTORY_SQL, False),
    ("report_sections", reports_sql.REPORT_SECTIONS_SQL, False),
    ("maintenance_priorities", reports_sql.MAINTENANCE_PRIORITIES_SQL, True),
    ("reports_recommending_retirement", reports_sql.RETIREMENT_RECOMMENDED_SQL, False),
    ("pump_daily_metrics", daily_sql.PUMP_DAILY_METRICS_SQL, False),
    ("sensor_shift_before_incidents", daily_sql.SENSOR_SHIFT_BEFORE_INCIDENTS_SQL, False),
    ("failure_episodes", daily_sql.FAILURE_EPISODES_SQL, False),
    ("failure_risk_backtest", daily_sql.FAILURE_RISK_BACKTEST_SQL, False),
    ("load_constrained_tables", daily_sql.CONSTRAINED_ROW_COUNTS_SQL, False),
    ("overdue_services", services_sql.OVERDUE_SERVICES_SQL, False),
    ("service_outcomes", services_sql.SERVICE_OUTCOMES_SQL, False),
    ("replacement_cases", services_sql.REPLACEMENT_CASES_SQL, False),
    ("failure_training_set", training_sql.FAILURE_TRAINING_SET_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, ordered, which):
    data_dir = f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck_rows(sql, data_dir), ordered=ordered, rel=1e-7)

import pytest

from fleetlens.operators import analyses_sql, health_sql
from fleetlens.plans import jobs
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("recent_critical_incidents", analyses_sql.RECENT_CRITICAL_INCIDENTS_SQL, True),
    ("recent_telemetry", analyses_sql.RECENT_TELEMETRY_SQL, False),
    ("vibration_trends", analyses_sql.VIBRATION_TRENDS_SQL, True),
    ("fault_analysis_by_component", analyses_sql.FAULT_ANALYSIS_BY_COMPONENT_SQL, True),
    ("top_vibration_pumps", analyses_sql.TOP_VIBRATION_PUMPS_SQL, True),
    ("telemetry_trend_risk", analyses_sql.TELEMETRY_TREND_RISK_SQL, False),
    ("critical_out_of_warranty", analyses_sql.CRITICAL_OUT_OF_WARRANTY_SQL, False),
    ("monthly_incidents_by_model", analyses_sql.MONTHLY_INCIDENTS_BY_MODEL_SQL, False),
    ("model_performance", analyses_sql.MODEL_PERFORMANCE_SQL, False),
    ("mean_time_between_incidents", analyses_sql.MEAN_TIME_BETWEEN_INCIDENTS_SQL, False),
    ("service_age_correlation", health_sql.SERVICE_AGE_CORRELATION_SQL, False),
    ("warranty_exposure_by_model", analyses_sql.WARRANTY_EXPOSURE_BY_MODEL_SQL, False),
    ("fault_code_trends", analyses_sql.FAULT_CODE_TRENDS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, ordered, which):
    data_dir = f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck_rows(sql, data_dir), ordered=ordered, rel=1e-7)

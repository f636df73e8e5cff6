import pytest

from fleetlens.operators import health_sql
from fleetlens.plans import jobs
from tests.compare import assert_same_rows, duck_rows

CASES = [
    ("pump_health_summary", health_sql.PUMP_HEALTH_SUMMARY_SQL, False),
    ("high_risk_pumps", health_sql.HIGH_RISK_PUMPS_SQL, False),
    ("high_risk_by_vibration", health_sql.HIGH_RISK_BY_VIBRATION_SQL, True),
    ("failure_risk_score", health_sql.FAILURE_RISK_SCORE_SQL, False),
    ("risk_category", health_sql.RISK_CATEGORY_SQL, False),
    ("recommended_action", health_sql.RECOMMENDED_ACTION_SQL, False),
    ("failure_risk_prediction", health_sql.FAILURE_RISK_PREDICTION_SQL, False),
    ("ranked_failure_risk", health_sql.RANKED_FAILURE_RISK_SQL, True),
    ("fleet_risk_ranking", health_sql.RANKED_FAILURE_RISK_SQL, True),
    ("pumps_needing_attention", health_sql.PUMPS_NEEDING_ATTENTION_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, ordered, which):
    data_dir = f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck_rows(sql, data_dir), ordered=ordered)

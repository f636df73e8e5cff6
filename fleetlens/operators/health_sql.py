"""Reference SQL (DuckDB dialect) for the health and risk queries, as of 2024-11-30.

Tables are registered as views under their stored names. Each child table is summarised by
pump on its own before the summaries meet the registered pumps.
"""

PUMP_HEALTH_SUMMARY_SQL = """
WITH pumps AS (
    SELECT DISTINCT pump_id, model, service_age_days, warranty_expiry_date FROM asset_master
), failures AS (
    SELECT pump_id, count(DISTINCT incident_id) AS n, max(date) AS latest FROM incident_log GROUP BY pump_id
), alarms AS (
    SELECT pump_id, count(DISTINCT fault_history_id) AS n, max(fault_date) AS latest FROM fault_history GROUP BY pump_id
), sensors AS (
    SELECT pump_id, avg(pump_vibration_rms) AS vibration, avg(flow_rate_lps) AS flow,
           avg(pipe_pressure_psi) AS pressure, avg(chlorine_level_ppm) AS chlorine
    FROM pump_telemetry GROUP BY pump_id
)
SELECT pump_id, model, service_age_days, warranty_expiry_date,
       CAST(warranty_expiry_date - DATE '2024-11-30' AS INTEGER) AS warranty_days_remaining,
       coalesce(failures.n, 0) AS total_incidents, coalesce(alarms.n, 0) AS total_faults,
       failures.latest AS last_incident_date, alarms.latest AS last_fault_date,
       vibration AS avg_vibration, flow AS avg_flow_rate, pressure AS avg_pressure, chlorine AS avg_chlorine
FROM pumps LEFT JOIN failures USING (pump_id) LEFT JOIN alarms USING (pump_id) LEFT JOIN sensors USING (pump_id)
"""

_WITH_HEALTH = "WITH health AS (" + PUMP_HEALTH_SUMMARY_SQL + ")\n"

RISK_FACTOR_SQL = """CASE WHEN avg_vibration > 5.0 THEN 'CRITICAL_VIBRATION'
     WHEN avg_flow_rate < 40.0 THEN 'LOW_FLOW'
     WHEN service_age_days > 1400 THEN 'HIGH_SERVICE_AGE'
     WHEN total_incidents >= 3 THEN 'REPEAT_FAILURES'
     ELSE 'ELEVATED_RISK' END"""

FAILURE_RISK_SCORE_SQL_EXPR = """CAST(CASE
     WHEN avg_vibration > 5.5 AND service_age_days > 1400 THEN 95
     WHEN avg_vibration > 5.0 AND service_age_days > 1200 THEN 85
     WHEN avg_vibration > 4.5 OR service_age_days > 1300 THEN 70
     WHEN avg_vibration > 4.0 OR service_age_days > 1100 THEN 55
     WHEN avg_vibration > 3.5 OR service_age_days > 900 THEN 40
     WHEN total_incidents >= 3 THEN 75
     WHEN total_incidents >= 2 THEN 60
     ELSE 25 END AS INTEGER)"""

RISK_CATEGORY_SQL_EXPR = """CASE
     WHEN avg_vibration > 5.0 OR service_age_days > 1400 OR total_incidents >= 3 THEN 'HIGH'
     WHEN avg_vibration > 4.0 OR service_age_days > 1100 OR total_incidents >= 2 THEN 'MEDIUM'
     ELSE 'LOW' END"""

RECOMMENDED_ACTION_SQL_EXPR = """CASE
     WHEN avg_vibration > 5.5 THEN 'Schedule immediate bearing inspection'
     WHEN avg_vibration > 5.0 THEN 'Plan bearing replacement within 30 days'
     WHEN service_age_days > 1400 THEN 'Consider unit replacement or major overhaul'
     WHEN total_incidents >= 3 THEN 'Evaluate for retirement - high failure rate'
     WHEN avg_flow_rate < 40.0 THEN 'Inspect impeller and seals'
     ELSE 'Continue normal monitoring' END"""

HIGH_RISK_PUMPS_SQL = (
    _WITH_HEALTH
    + "SELECT *, "
    + RISK_FACTOR_SQL
    + """ AS risk_factor FROM health
WHERE avg_vibration > 4.0 OR avg_flow_rate < 42.0 OR service_age_days > 1200 OR total_incidents >= 2"""
)

HIGH_RISK_BY_VIBRATION_SQL = (
    "SELECT * FROM ("
    + HIGH_RISK_PUMPS_SQL
    + """) ORDER BY avg_vibration DESC NULLS LAST, pump_id ASC NULLS LAST, model ASC NULLS LAST,
       service_age_days ASC NULLS LAST, warranty_expiry_date ASC NULLS LAST"""
)

FAILURE_RISK_SCORE_SQL = (
    _WITH_HEALTH
    + "SELECT pump_id, model, service_age_days, warranty_expiry_date, avg_vibration, total_incidents, "
    + FAILURE_RISK_SCORE_SQL_EXPR
    + " AS failure_risk_score FROM health"
)

RISK_CATEGORY_SQL = (
    _WITH_HEALTH
    + "SELECT pump_id, model, service_age_days, warranty_expiry_date, avg_vibration, total_incidents, "
    + RISK_CATEGORY_SQL_EXPR
    + " AS risk_category FROM health"
)

RECOMMENDED_ACTION_SQL = (
    _WITH_HEALTH
    + "SELECT pump_id, model, service_age_days, warranty_expiry_date, avg_vibration, avg_flow_rate, total_incidents, "
    + RECOMMENDED_ACTION_SQL_EXPR
    + " AS recommended_action FROM health"
)

FAILURE_RISK_PREDICTION_SQL = (
    _WITH_HEALTH
    + "SELECT pump_id, model, service_age_days, avg_vibration, avg_flow_rate, total_incidents, "
    + FAILURE_RISK_SCORE_SQL_EXPR
    + " AS failure_risk_score, "
    + RISK_CATEGORY_SQL_EXPR
    + " AS risk_category, "
    + RECOMMENDED_ACTION_SQL_EXPR
    + " AS recommended_action FROM health"
)

RANKED_FAILURE_RISK_SQL = (
    "SELECT * FROM ("
    + FAILURE_RISK_PREDICTION_SQL
    + """) WHERE risk_category IN ('HIGH', 'MEDIUM')
ORDER BY failure_risk_score DESC, pump_id ASC NULLS LAST, model ASC NULLS LAST, service_age_days ASC NULLS LAST"""
)

PUMPS_NEEDING_ATTENTION_SQL = (
    _WITH_HEALTH
    + """SELECT pump_id, model, service_age_days, warranty_days_remaining, total_incidents FROM health
WHERE service_age_days > 1200 OR total_incidents >= 2 OR warranty_days_remaining < 0"""
)

SERVICE_AGE_CORRELATION_SQL = (
    _WITH_HEALTH
    + """, p AS (SELECT model, CAST(service_age_days AS DOUBLE) AS age,
         CASE WHEN NOT isnan(avg_vibration) THEN avg_vibration END AS v,
         CASE WHEN NOT isnan(avg_flow_rate) THEN avg_flow_rate END AS f,
         CAST(total_incidents AS DOUBLE) AS n FROM health)
SELECT model, COUNT(*) AS pumps,
  CASE WHEN COUNT(v * age) >= 2 AND var_samp(CASE WHEN v IS NOT NULL THEN age END) > 0 AND var_samp(CASE WHEN age IS NOT NULL THEN v END) > 0
       THEN corr(v, age) END AS corr_age_vibration,
  CASE WHEN COUNT(f * age) >= 2 AND var_samp(CASE WHEN f IS NOT NULL THEN age END) > 0 AND var_samp(CASE WHEN age IS NOT NULL THEN f END) > 0
       THEN corr(f, age) END AS corr_age_flow,
  CASE WHEN COUNT(n * age) >= 2 AND var_samp(CASE WHEN n IS NOT NULL THEN age END) > 0 AND var_samp(CASE WHEN age IS NOT NULL THEN n END) > 0
       THEN corr(n, age) END AS corr_age_incidents
FROM p GROUP BY model"""
)

"""Reference SQL (DuckDB dialect) for the analyses, with the default parameters."""

RECENT_CRITICAL_INCIDENTS_SQL = """
SELECT i.incident_id, i.pump_id, i.date, i.incident_type, i.patient_impact, a.model, a.service_age_days
FROM incident_log i JOIN asset_master a ON i.pump_id = a.pump_id
WHERE i.patient_impact IN ('HIGH', 'CRITICAL')
ORDER BY i.date DESC NULLS LAST, i.incident_id ASC NULLS LAST, i.pump_id ASC NULLS LAST,
         a.model ASC NULLS LAST, a.service_age_days ASC NULLS LAST
"""

RECENT_TELEMETRY_SQL = """
SELECT t.*, a.model, a.service_age_days
FROM pump_telemetry t JOIN asset_master a ON t.pump_id = a.pump_id
WHERE t.timestamp >= (SELECT MAX(timestamp) - INTERVAL 1 DAY FROM pump_telemetry)
"""

VIBRATION_TRENDS_SQL = """
SELECT pump_id, date_trunc('hour', timestamp) AS hour, AVG(pump_vibration_rms) AS avg_vibration
FROM pump_telemetry GROUP BY 1, 2 ORDER BY pump_id, hour
"""

FAULT_ANALYSIS_BY_COMPONENT_SQL = """
SELECT fc.component_impact, COUNT(*) AS fault_count
FROM fault_history fh JOIN fault_codes fc ON fh.fault_code = fc.fault_code
GROUP BY fc.component_impact ORDER BY fault_count DESC, component_impact ASC NULLS LAST
"""

TOP_VIBRATION_PUMPS_SQL = """
WITH r AS (
  SELECT pump_id, AVG(pump_vibration_rms) AS avg_vibration, MAX(pump_vibration_rms) AS max_vibration
  FROM pump_telemetry WHERE pump_vibration_rms IS NOT NULL AND NOT isnan(pump_vibration_rms)
  GROUP BY pump_id),
a AS (SELECT pump_id, MAX(service_age_days) AS service_age_days FROM asset_master GROUP BY pump_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_vibration DESC, r.pump_id) AS INTEGER) AS rank,
       r.pump_id, avg_vibration, max_vibration, service_age_days
FROM r JOIN a USING (pump_id)
ORDER BY avg_vibration DESC, pump_id LIMIT 10
"""

TELEMETRY_TREND_RISK_SQL = """
WITH w AS (
  SELECT *, epoch_us(timestamp - (SELECT MAX(timestamp) FROM pump_telemetry)) / 86400000000.0 AS x
  FROM pump_telemetry
  WHERE timestamp >= (SELECT MAX(timestamp) - INTERVAL 30 DAY FROM pump_telemetry)),
s AS (
  SELECT pump_id, COUNT(*) AS n_readings,
    CASE WHEN COUNT(DISTINCT CASE WHEN pump_vibration_rms IS NOT NULL AND NOT isnan(pump_vibration_rms) THEN x END) >= 2 THEN regr_slope(CASE WHEN NOT isnan(pump_vibration_rms) THEN pump_vibration_rms END, x) END AS vibration_slope,
    CASE WHEN COUNT(DISTINCT CASE WHEN flow_rate_lps IS NOT NULL AND NOT isnan(flow_rate_lps) THEN x END) >= 2 THEN regr_slope(CASE WHEN NOT isnan(flow_rate_lps) THEN flow_rate_lps END, x) END AS flow_slope,
    CASE WHEN COUNT(DISTINCT CASE WHEN pipe_pressure_psi IS NOT NULL AND NOT isnan(pipe_pressure_psi) THEN x END) >= 2 THEN regr_slope(CASE WHEN NOT isnan(pipe_pressure_psi) THEN pipe_pressure_psi END, x) END AS pressure_slope,
    CASE WHEN COUNT(DISTINCT CASE WHEN chlorine_level_ppm IS NOT NULL AND NOT isnan(chlorine_level_ppm) THEN x END) >= 2 THEN regr_slope(CASE WHEN NOT isnan(chlorine_level_ppm) THEN chlorine_level_ppm END, x) END AS chlorine_slope
  FROM w GROUP BY pump_id)
SELECT *, COALESCE(vibration_slope > 0.01, false) AS rising_vibration FROM s
"""

CRITICAL_OUT_OF_WARRANTY_SQL = """
WITH c AS (
  SELECT pump_id, COUNT(DISTINCT incident_id) AS critical_incidents, MAX(date) AS last_critical_date
  FROM incident_log WHERE patient_impact = 'CRITICAL' GROUP BY pump_id),
a AS (SELECT DISTINCT pump_id, model, warranty_expiry_date FROM asset_master
      WHERE warranty_expiry_date < DATE '2024-11-30')
SELECT a.pump_id, a.model, a.warranty_expiry_date, c.critical_incidents, c.last_critical_date
FROM a JOIN c ON a.pump_id = c.pump_id
"""

MONTHLY_INCIDENTS_BY_MODEL_SQL = """
SELECT date_trunc('month', i.date)::DATE AS month, m.model, COUNT(*) AS total_incidents
FROM incident_log i LEFT JOIN (SELECT DISTINCT pump_id, model FROM asset_master) m ON i.pump_id = m.pump_id
WHERE i.date IS NOT NULL
GROUP BY 1, 2
"""

MODEL_PERFORMANCE_SQL = """
SELECT m.model, COUNT(*) AS readings, AVG(t.pump_vibration_rms) AS avg_vibration, AVG(t.flow_rate_lps) AS avg_flow_rate
FROM pump_telemetry t LEFT JOIN (SELECT DISTINCT pump_id, model FROM asset_master) m ON t.pump_id = m.pump_id
GROUP BY m.model
"""

MEAN_TIME_BETWEEN_INCIDENTS_SQL = """
WITH d AS (SELECT pump_id, incident_id, MIN(date) AS date FROM incident_log
           WHERE pump_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT pump_id, COUNT(*) AS incidents, MIN(date) AS first_date, MAX(date) AS last_date,
       CASE WHEN COUNT(*) > 1 THEN datediff('day', MIN(date), MAX(date)) / (COUNT(*) - 1) END AS mtbi_days
FROM d GROUP BY pump_id
"""

WARRANTY_EXPOSURE_BY_MODEL_SQL = """
WITH e AS (SELECT DISTINCT pump_id, model, warranty_expiry_date FROM asset_master WHERE warranty_expiry_date < DATE '2024-11-30'),
p AS (SELECT model, COUNT(DISTINCT pump_id) AS pumps_out_of_warranty FROM e GROUP BY model),
i AS (SELECT e.model, COUNT(DISTINCT x.incident_id) AS n FROM incident_log x JOIN e ON x.pump_id = e.pump_id
      WHERE x.date > e.warranty_expiry_date AND x.date <= DATE '2024-11-30' GROUP BY e.model),
f AS (SELECT e.model, COUNT(DISTINCT x.fault_history_id) AS n FROM fault_history x JOIN e ON x.pump_id = e.pump_id
      WHERE x.fault_date > e.warranty_expiry_date AND x.fault_date <= DATE '2024-11-30' GROUP BY e.model)
SELECT p.model, p.pumps_out_of_warranty, COALESCE(i.n, 0) AS incidents_after_expiry, COALESCE(f.n, 0) AS faults_after_expiry
FROM p LEFT JOIN i ON p.model IS NOT DISTINCT FROM i.model LEFT JOIN f ON p.model IS NOT DISTINCT FROM f.model
"""

FAULT_CODE_TRENDS_SQL = """
WITH m AS (SELECT fault_code, date_trunc('month', fault_date)::DATE AS month, COUNT(*) AS faults
           FROM fault_history WHERE fault_date IS NOT NULL GROUP BY 1, 2)
SELECT m.fault_code, c.component_impact AS component, m.month, m.faults,
       COALESCE(p.faults, 0) AS previous_month_faults, m.faults - COALESCE(p.faults, 0) AS change
FROM m
LEFT JOIN m p ON m.fault_code IS NOT DISTINCT FROM p.fault_code AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN fault_codes c ON m.fault_code = c.fault_code
"""

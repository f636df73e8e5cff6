"""Reference SQL (DuckDB dialect) for the semantic-model metrics, audits and event analyses."""

_MODELS = "(SELECT DISTINCT pump_id, model FROM asset_master)"

TELEMETRY_METRICS_BY_MODEL_MONTH_SQL = f"""
SELECT m.model, date_trunc('month', t.timestamp)::DATE AS month,
       AVG(pump_vibration_rms) AS avg_vibration, MAX(pump_vibration_rms) AS max_vibration,
       AVG(flow_rate_lps) AS avg_flow_rate, MIN(flow_rate_lps) AS min_flow_rate,
       AVG(pipe_pressure_psi) AS avg_pressure, AVG(chlorine_level_ppm) AS avg_chlorine
FROM pump_telemetry t LEFT JOIN {_MODELS} m ON t.pump_id = m.pump_id
GROUP BY 1, 2
"""

INCIDENT_METRICS_BY_TYPE_IMPACT_2024_SQL = """
SELECT incident_type, patient_impact, COUNT(*) AS total_incidents
FROM incident_log WHERE year(date) = 2024 GROUP BY 1, 2
"""

FAULT_METRICS_BY_COMPONENT_MODEL_SQL = f"""
SELECT c.component_impact AS component, m.model, COUNT(*) AS total_faults
FROM fault_history f
LEFT JOIN fault_codes c ON f.fault_code = c.fault_code
LEFT JOIN {_MODELS} m ON f.pump_id = m.pump_id
GROUP BY 1, 2
"""

ASSET_METRICS_BY_MODEL_SQL = """
SELECT model, COUNT(DISTINCT pump_id) AS pumps, AVG(service_age_days) AS avg_service_age
FROM (SELECT DISTINCT * FROM asset_master) GROUP BY model
"""

CROSS_TABLE_METRICS_BY_MODEL_SQL = f"""
WITH i AS (SELECT m.model, COUNT(*) AS total_incidents FROM incident_log x LEFT JOIN {_MODELS} m ON x.pump_id = m.pump_id GROUP BY 1),
f AS (SELECT m.model, COUNT(*) AS total_faults FROM fault_history x LEFT JOIN {_MODELS} m ON x.pump_id = m.pump_id GROUP BY 1),
a AS (SELECT model, AVG(service_age_days) AS avg_service_age FROM (SELECT DISTINCT * FROM asset_master) GROUP BY 1),
t AS (SELECT m.model, AVG(pump_vibration_rms) AS avg_vibration FROM pump_telemetry x LEFT JOIN {_MODELS} m ON x.pump_id = m.pump_id GROUP BY 1),
k AS (SELECT model FROM i UNION SELECT model FROM f UNION SELECT model FROM a UNION SELECT model FROM t)
SELECT k.model, COALESCE(i.total_incidents, 0) AS total_incidents, COALESCE(f.total_faults, 0) AS total_faults,
       a.avg_service_age, t.avg_vibration
FROM k
LEFT JOIN i ON k.model IS NOT DISTINCT FROM i.model
LEFT JOIN f ON k.model IS NOT DISTINCT FROM f.model
LEFT JOIN a ON k.model IS NOT DISTINCT FROM a.model
LEFT JOIN t ON k.model IS NOT DISTINCT FROM t.model
"""

FAULT_FACT_ROWS_SQL = f"""
SELECT f.fault_history_id, f.pump_id, f.fault_date, f.reset_method, c.component_impact AS component,
       c.description AS fault_description, m.model, 1 AS fault_count
FROM fault_history f
LEFT JOIN fault_codes c ON f.fault_code = c.fault_code
LEFT JOIN {_MODELS} m ON f.pump_id = m.pump_id
"""

KEY_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'asset_master' AS table_name, pump_id AS key, COUNT(*) AS row_count FROM asset_master GROUP BY 2
  UNION ALL SELECT 'pump_telemetry', pump_id || '|' || strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f'), COUNT(*) FROM pump_telemetry GROUP BY 2
  UNION ALL SELECT 'incident_log', incident_id, COUNT(*) FROM incident_log GROUP BY 2
  UNION ALL SELECT 'fault_history', fault_history_id, COUNT(*) FROM fault_history GROUP BY 2
  UNION ALL SELECT 'fault_codes', fault_code, COUNT(*) FROM fault_codes GROUP BY 2
) WHERE key IS NULL OR row_count > 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'telemetry_to_pump' AS relationship, pump_id AS key, COUNT(*) AS row_count FROM pump_telemetry
  WHERE pump_id IS NOT NULL AND pump_id NOT IN (SELECT pump_id FROM asset_master WHERE pump_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'incident_to_pump', pump_id, COUNT(*) FROM incident_log
  WHERE pump_id IS NOT NULL AND pump_id NOT IN (SELECT pump_id FROM asset_master WHERE pump_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'fault_to_pump', pump_id, COUNT(*) FROM fault_history
  WHERE pump_id IS NOT NULL AND pump_id NOT IN (SELECT pump_id FROM asset_master WHERE pump_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'fault_to_code', fault_code, COUNT(*) FROM fault_history
  WHERE fault_code IS NOT NULL AND fault_code NOT IN (SELECT fault_code FROM fault_codes WHERE fault_code IS NOT NULL) GROUP BY 2
"""

TELEMETRY_QUALITY_PROFILE_SQL = """
SELECT pump_id, CAST(timestamp AS DATE) AS reading_date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE pump_vibration_rms IS NULL AND flow_rate_lps IS NULL AND pipe_pressure_psi IS NULL AND chlorine_level_ppm IS NULL) AS null_readings,
  COUNT(*) FILTER (WHERE isnan(pump_vibration_rms)) AS nan_vibration,
  COUNT(*) FILTER (WHERE flow_rate_lps < 0 OR pipe_pressure_psi >= 1000) AS glitches,
  COUNT(*) FILTER (WHERE received_at > timestamp + INTERVAL 1 HOUR) AS late_rows,
  COUNT(*) - COUNT(DISTINCT (pump_id, timestamp, pump_vibration_rms, flow_rate_lps, pipe_pressure_psi, chlorine_level_ppm, received_at)) AS repeated_rows
FROM pump_telemetry GROUP BY 1, 2
"""

SENSOR_GAP_DETECTION_SQL = """
WITH d AS (SELECT DISTINCT pump_id, timestamp FROM pump_telemetry),
g AS (SELECT pump_id, LAG(timestamp) OVER (PARTITION BY pump_id ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM d)
SELECT pump_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 3600000000.0 AS gap_hours
FROM g WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 7 DAY
"""

INCIDENT_FAULT_PRECURSORS_SQL = """
WITH i AS (SELECT DISTINCT incident_id, pump_id, date FROM incident_log WHERE pump_id IS NOT NULL AND date IS NOT NULL)
SELECT i.incident_id, i.pump_id, i.date, COUNT(DISTINCT f.fault_history_id) AS precursor_faults,
       COALESCE(list_sort(list_distinct(list(f.fault_code) FILTER (WHERE f.fault_code IS NOT NULL))), []) AS fault_codes
FROM i LEFT JOIN fault_history f
  ON f.pump_id = i.pump_id AND f.fault_date BETWEEN i.date - INTERVAL 14 DAY AND i.date
GROUP BY 1, 2, 3
"""

READING_BEFORE_INCIDENT_SQL = """
WITH i AS (SELECT DISTINCT incident_id, pump_id, date FROM incident_log WHERE pump_id IS NOT NULL AND date IS NOT NULL),
r AS (
  SELECT i.incident_id, i.pump_id, i.date, t.timestamp, t.pump_vibration_rms, t.flow_rate_lps, t.pipe_pressure_psi, t.chlorine_level_ppm,
         ROW_NUMBER() OVER (PARTITION BY i.incident_id, i.pump_id, i.date ORDER BY t.timestamp DESC NULLS LAST, t.received_at DESC NULLS LAST,
           t.pump_vibration_rms DESC NULLS LAST, t.flow_rate_lps DESC NULLS LAST, t.pipe_pressure_psi DESC NULLS LAST, t.chlorine_level_ppm DESC NULLS LAST) AS rn
  FROM i LEFT JOIN pump_telemetry t ON t.pump_id = i.pump_id AND t.timestamp < CAST(i.date + INTERVAL 1 DAY AS TIMESTAMP))
SELECT incident_id, pump_id, date, timestamp AS reading_time, pump_vibration_rms AS vibration, flow_rate_lps AS flow_rate,
       pipe_pressure_psi AS pressure, chlorine_level_ppm AS chlorine
FROM r WHERE rn = 1
"""

RECURRING_FAULTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fault_history
           WHERE pump_id IS NOT NULL AND fault_code IS NOT NULL AND fault_date IS NOT NULL AND fault_history_id IS NOT NULL),
flag AS (
  SELECT f.*, EXISTS (SELECT 1 FROM f g WHERE g.pump_id = f.pump_id AND g.fault_code = f.fault_code
                      AND g.fault_date > f.fault_date AND g.fault_date <= f.fault_date + INTERVAL 30 DAY) AS recurs
  FROM f)
SELECT reset_method, COUNT(*) AS faults, SUM(CASE WHEN recurs THEN 1 ELSE 0 END) AS recurred,
       SUM(CASE WHEN recurs THEN 1 ELSE 0 END) / COUNT(*) AS recurrence_rate
FROM flag GROUP BY reset_method
"""

TELEMETRY_DAILY_ROLLUP_SQL = """
SELECT pump_id, CAST(timestamp AS DATE) AS reading_date, COUNT(*) AS readings,
  AVG(pump_vibration_rms) AS avg_vibration, MAX(pump_vibration_rms) AS max_vibration,
  AVG(flow_rate_lps) AS avg_flow_rate, MAX(flow_rate_lps) AS max_flow_rate,
  AVG(pipe_pressure_psi) AS avg_pressure, MAX(pipe_pressure_psi) AS max_pressure,
  AVG(chlorine_level_ppm) AS avg_chlorine, MAX(chlorine_level_ppm) AS max_chlorine
FROM pump_telemetry GROUP BY 1, 2
"""

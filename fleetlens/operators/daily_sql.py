"""Reference SQL (DuckDB) for daily metrics, sensor shifts, episodes, the risk backtest and constrained loads.

Each query computes its result directly from the stored rows, without the library's running sums.
"""

PUMP_DAILY_METRICS_SQL = """
WITH registered AS (SELECT DISTINCT pump_id FROM asset_master),
rows_of_day AS (
    SELECT pump_id, CAST(timestamp AS DATE) AS day, pump_vibration_rms v, flow_rate_lps f, pipe_pressure_psi p, chlorine_level_ppm c, 0 AS i, 0 AS h
    FROM pump_telemetry
    UNION ALL SELECT pump_id, date, NULL, NULL, NULL, NULL, 1, 0 FROM incident_log
    UNION ALL SELECT pump_id, fault_date, NULL, NULL, NULL, NULL, 0, 1 FROM fault_history
)
SELECT a.pump_id, day, avg(v), max(v), avg(f), min(f), avg(p), avg(c), CAST(sum(i) AS BIGINT), CAST(sum(h) AS BIGINT)
FROM rows_of_day r LEFT JOIN registered a ON a.pump_id = r.pump_id
GROUP BY a.pump_id, day
"""

SENSOR_SHIFT_BEFORE_INCIDENTS_SQL = """
WITH readings AS (
    SELECT pump_id, timestamp AS ts,
        CASE WHEN NOT isnan(pump_vibration_rms) THEN pump_vibration_rms END AS v,
        CASE WHEN NOT isnan(flow_rate_lps) AND flow_rate_lps >= 0 THEN flow_rate_lps END AS f,
        CASE WHEN NOT isnan(pipe_pressure_psi) AND pipe_pressure_psi < 1000 THEN pipe_pressure_psi END AS p,
        CASE WHEN NOT isnan(chlorine_level_ppm) THEN chlorine_level_ppm END AS c
    FROM pump_telemetry
),
logged AS (SELECT DISTINCT incident_id, pump_id, date, incident_type FROM incident_log WHERE pump_id IS NOT NULL AND date IS NOT NULL),
shifts AS (
    SELECT l.incident_id, l.pump_id, l.date, l.incident_type,
        avg(v) FILTER (ts >= l.date - INTERVAL 7 DAY) - avg(v) FILTER (ts < l.date - INTERVAL 7 DAY) AS v,
        avg(f) FILTER (ts >= l.date - INTERVAL 7 DAY) - avg(f) FILTER (ts < l.date - INTERVAL 7 DAY) AS f,
        avg(p) FILTER (ts >= l.date - INTERVAL 7 DAY) - avg(p) FILTER (ts < l.date - INTERVAL 7 DAY) AS p,
        avg(c) FILTER (ts >= l.date - INTERVAL 7 DAY) - avg(c) FILTER (ts < l.date - INTERVAL 7 DAY) AS c
    FROM logged l LEFT JOIN readings r ON r.pump_id = l.pump_id AND r.ts < l.date
    GROUP BY ALL
)
SELECT incident_type, count(*), avg(v), avg(f), avg(p), avg(c) FROM shifts GROUP BY incident_type
"""

FAILURE_EPISODES_SQL = """
WITH logged AS (
    SELECT pump_id, date AS day, incident_id, NULL AS fault_id, patient_impact FROM incident_log
    UNION ALL SELECT pump_id, fault_date, NULL, fault_history_id, NULL FROM fault_history
),
known AS (SELECT * FROM logged WHERE pump_id IS NOT NULL AND day IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY pump_id ORDER BY day) AS quiet FROM known),
numbered AS (SELECT *, sum(CASE WHEN quiet > 14 THEN 1 ELSE 0 END) OVER (PARTITION BY pump_id ORDER BY day) AS episode FROM gaps)
SELECT pump_id, min(day), max(day), count(DISTINCT fault_id), count(DISTINCT incident_id), min(day) FILTER (incident_id IS NOT NULL),
    CASE max(CASE patient_impact WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 END)
        WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END
FROM numbered GROUP BY pump_id, episode
"""

FAILURE_RISK_BACKTEST_SQL = """
WITH cutoffs AS (SELECT CAST(c AS DATE) AS cutoff FROM generate_series(DATE '2024-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) s(c)),
pumps AS (SELECT DISTINCT pump_id, service_age_days AS age FROM asset_master),
sensors AS (SELECT cutoff, pump_id, avg(pump_vibration_rms) AS v FROM cutoffs JOIN pump_telemetry ON received_at < cutoff GROUP BY ALL),
before AS (SELECT cutoff, pump_id, count(DISTINCT incident_id) AS n FROM cutoffs JOIN incident_log ON date < cutoff GROUP BY ALL),
after AS (SELECT DISTINCT cutoff, pump_id FROM cutoffs JOIN incident_log ON date >= cutoff AND date < cutoff + INTERVAL 30 DAY),
rated AS (
    SELECT c.cutoff, p.pump_id, a.pump_id AS failed,
        CASE WHEN v > 5.0 OR age > 1400 OR n >= 3 THEN 'HIGH' WHEN v > 4.0 OR age > 1100 OR n >= 2 THEN 'MEDIUM' ELSE 'LOW' END AS category
    FROM cutoffs c CROSS JOIN pumps p
    LEFT JOIN sensors s ON s.cutoff = c.cutoff AND s.pump_id = p.pump_id
    LEFT JOIN before b ON b.cutoff = c.cutoff AND b.pump_id = p.pump_id
    LEFT JOIN after a ON a.cutoff = c.cutoff AND a.pump_id = p.pump_id
)
SELECT cutoff, category, count(DISTINCT pump_id), count(DISTINCT failed), count(DISTINCT failed) / count(DISTINCT pump_id) FROM rated GROUP BY ALL
"""

CONSTRAINED_ROW_COUNTS_SQL = """
WITH pumps AS (SELECT DISTINCT pump_id FROM asset_master), codes AS (SELECT DISTINCT fault_code FROM fault_codes),
rows_of AS (
    SELECT 'asset_master' AS name, pump_id AS key, FALSE AS orphan FROM asset_master
    UNION ALL SELECT 'fault_codes', fault_code, FALSE FROM fault_codes
    UNION ALL SELECT 'incident_log', incident_id, pump_id IS NOT NULL AND pump_id NOT IN (FROM pumps) FROM incident_log
    UNION ALL SELECT 'pump_telemetry', pump_id || '|' || timestamp, pump_id NOT IN (FROM pumps) FROM pump_telemetry
    UNION ALL SELECT 'fault_history', fault_history_id,
        (pump_id IS NOT NULL AND pump_id NOT IN (FROM pumps)) OR (fault_code IS NOT NULL AND fault_code NOT IN (FROM codes)) FROM fault_history
)
SELECT name, count(DISTINCT key) FILTER (NOT orphan), count(*) FILTER (orphan), count(*) FILTER (NOT orphan) - count(DISTINCT key) FILTER (NOT orphan)
FROM rows_of GROUP BY name
"""

"""Reference SQL (DuckDB) for the failure training set: every day is joined to the rows it may know."""

FAILURE_TRAINING_SET_SQL = """
WITH days AS (
    SELECT pump_id, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT pump_id FROM asset_master), generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-12-01', INTERVAL 1 DAY) s(d)
),
means AS (
    SELECT d.pump_id, day,
        avg(pump_vibration_rms) FILTER (NOT isnan(pump_vibration_rms)) AS v,
        avg(flow_rate_lps) FILTER (NOT isnan(flow_rate_lps) AND flow_rate_lps >= 0) AS f,
        avg(pipe_pressure_psi) FILTER (NOT isnan(pipe_pressure_psi) AND pipe_pressure_psi < 1000) AS p,
        avg(chlorine_level_ppm) FILTER (NOT isnan(chlorine_level_ppm)) AS c
    FROM days d JOIN pump_telemetry t ON t.pump_id = d.pump_id AND t.timestamp >= day - INTERVAL 30 DAY AND t.timestamp < day AND t.received_at < day
    GROUP BY ALL
),
logged AS (
    SELECT d.pump_id, day, count(DISTINCT incident_id) FILTER (date < day) AS incidents,
        datediff('day', max(date) FILTER (date < day), day) AS since, bool_or(date >= day AND date < day + 30) AS follows
    FROM days d JOIN incident_log i ON i.pump_id = d.pump_id GROUP BY d.pump_id, day
),
failing AS (
    SELECT d.pump_id, day, count(DISTINCT fault_history_id) AS faults
    FROM days d JOIN fault_history h ON h.pump_id = d.pump_id AND fault_date >= day - 30 AND fault_date < day GROUP BY ALL
)
SELECT pump_id, day, v, f, p, c, coalesce(faults, 0), coalesce(incidents, 0), since, coalesce(follows, false)
FROM days LEFT JOIN means USING (pump_id, day) LEFT JOIN logged USING (pump_id, day) LEFT JOIN failing USING (pump_id, day)
"""

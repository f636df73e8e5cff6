"""Reference SQL (DuckDB) for overdue services, service outcomes and replacement cases.

Periods are joined directly by date ranges, without the library's daily tables.
"""

from fleetlens.operators.reports_sql import COST_BENEFIT_SQL, MAINTENANCE_REPORTS_SQL, REPORT_FIELDS_SQL, RETIREMENT_RECOMMENDED_SQL

_SERVICES = f"""
reports AS ({MAINTENANCE_REPORTS_SQL}),
filed AS (SELECT * FROM ({REPORT_FIELDS_SQL}) JOIN reports USING (file_name)
    WHERE pump_id IS NOT NULL AND service_date <= DATE '2024-11-30')
"""

OVERDUE_SERVICES_SQL = f"""
WITH {_SERVICES},
due AS (SELECT DISTINCT pump_id, next_service_date AS due_date, service_date FROM filed
    WHERE next_service_date > service_date AND next_service_date < DATE '2024-11-30'),
overdue AS (
    SELECT *, (SELECT min(f.service_date) FROM filed f WHERE f.pump_id = due.pump_id AND f.service_date > due.due_date) AS done_date FROM due
    WHERE NOT EXISTS (SELECT 1 FROM filed f WHERE f.pump_id = due.pump_id AND f.service_date > due.service_date AND f.service_date <= due.due_date)
)
SELECT o.pump_id, due_date, service_date, done_date, datediff('day', due_date, coalesce(done_date, DATE '2024-11-30')), count(DISTINCT incident_id)
FROM overdue o LEFT JOIN incident_log i ON i.pump_id = o.pump_id AND i.date > due_date AND i.date <= coalesce(done_date, DATE '2024-11-30')
GROUP BY ALL
"""

SERVICE_OUTCOMES_SQL = f"""
WITH {_SERVICES},
done AS (SELECT DISTINCT pump_id, service_date, service_type FROM filed),
readings AS (SELECT pump_id, CAST(timestamp AS DATE) AS day, pump_vibration_rms AS v FROM pump_telemetry WHERE NOT isnan(pump_vibration_rms)),
changes AS (
    SELECT d.pump_id, d.service_date, d.service_type, avg(v) FILTER (day > service_date) - avg(v) FILTER (day < service_date) AS change
    FROM done d LEFT JOIN readings r ON r.pump_id = d.pump_id AND day BETWEEN service_date - 30 AND service_date + 30
    GROUP BY ALL
)
SELECT service_type, count(*), avg(change),
    avg(CASE WHEN EXISTS (SELECT 1 FROM incident_log i WHERE i.pump_id = c.pump_id AND i.date > c.service_date AND i.date <= c.service_date + 30) THEN 1.0 ELSE 0.0 END)
FROM changes c GROUP BY service_type
"""

REPLACEMENT_CASES_SQL = f"""
WITH {_SERVICES},
costs AS (SELECT pump_id, service_date, repair_to_replacement_ratio AS ratio FROM ({COST_BENEFIT_SQL}) JOIN filed USING (file_name)
    WHERE repair_to_replacement_ratio IS NOT NULL),
latest AS (SELECT pump_id, max(ratio) AS ratio FROM costs c
    WHERE service_date = (SELECT max(service_date) FROM costs o WHERE o.pump_id = c.pump_id) GROUP BY pump_id),
advice AS (SELECT f.pump_id, count(DISTINCT f.content) AS n FROM ({RETIREMENT_RECOMMENDED_SQL}) r JOIN filed f USING (file_name) GROUP BY f.pump_id),
failures AS (SELECT pump_id, count(DISTINCT incident_id) AS n FROM incident_log WHERE date <= DATE '2024-11-30' GROUP BY pump_id),
pumps AS (SELECT pump_id, max(service_age_days) AS age FROM asset_master GROUP BY pump_id),
found AS (
    SELECT pump_id, age, coalesce(f.n, 0) AS incidents, ratio, coalesce(a.n, 0) AS retirement,
        CAST(coalesce(age > 1400, false) AS INT) + CAST(coalesce(f.n, 0) >= 3 AS INT) + CAST(coalesce(ratio >= 0.7, false) AS INT) + CAST(coalesce(a.n, 0) >= 1 AS INT) AS grounds
    FROM pumps LEFT JOIN failures f USING (pump_id) LEFT JOIN latest USING (pump_id) LEFT JOIN advice a USING (pump_id)
)
SELECT * FROM found WHERE grounds > 0
"""

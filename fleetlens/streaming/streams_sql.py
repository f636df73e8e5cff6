"""Reference SQL (DuckDB dialect) for the final state of the loading and streaming jobs."""

from fleetlens.operators.analyses_sql import VIBRATION_TRENDS_SQL
from fleetlens.operators.health_sql import PUMP_HEALTH_SUMMARY_SQL
from fleetlens.operators.reports_sql import MAINTENANCE_REPORTS_SQL

LOADED_ROW_COUNTS_SQL = """
SELECT 'PUMP_TELEMETRY' AS table_name, COUNT(*) AS row_count FROM pump_telemetry
UNION ALL SELECT 'ASSET_MASTER', COUNT(*) FROM asset_master
UNION ALL SELECT 'INCIDENT_LOG', COUNT(*) FROM incident_log
UNION ALL SELECT 'FAULT_CODES', COUNT(*) FROM fault_codes
UNION ALL SELECT 'FAULT_HISTORY', COUNT(*) FROM fault_history
UNION ALL SELECT 'MAINTENANCE_REPORTS', COUNT(*) FROM report_files
"""

HEALTH_SNAPSHOT_SQL = "SELECT DATE '2024-11-30' AS snapshot_date, * FROM (" + PUMP_HEALTH_SUMMARY_SQL + ")"

FIRST_COPIES_SQL = """
SELECT pump_id, timestamp, pump_vibration_rms, flow_rate_lps, pipe_pressure_psi, chlorine_level_ppm,
       MIN(received_at) AS received_at, CAST(timestamp AS DATE) AS reading_date
FROM pump_telemetry GROUP BY 1, 2, 3, 4, 5, 6
"""

STREAMED_HEALTH_SQL = PUMP_HEALTH_SUMMARY_SQL

VIBRATION_ALERTS_SQL = "SELECT * FROM (" + VIBRATION_TRENDS_SQL + ") WHERE avg_vibration > 5.5"

REPORT_POSTINGS_SQL = (
    "SELECT term, file_name, COUNT(*) AS tf FROM (SELECT file_name, "
    "unnest(regexp_extract_all(lower(content), '[\\p{L}\\p{N}_]+')) AS term FROM ("
    + MAINTENANCE_REPORTS_SQL
    + ")) GROUP BY 1, 2"
)


def _field(i: int) -> str:
    raw = f"trim(fields[{i}])"
    quoted = f"(starts_with({raw}, '\"') AND ends_with({raw}, '\"') AND length({raw}) >= 2)"
    value = (
        f"trim(CASE WHEN {quoted} THEN replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"') "
        f"ELSE replace({raw}, '\\,', ',') END)"
    )
    return f"CASE WHEN {value} IN ('NULL', 'null', '', 'N/A', 'n/a') THEN NULL ELSE {value} END"


TYPED_EXPORT_ROWS_SQL = (
    """
WITH l AS (SELECT DISTINCT file_name, line_number, line, file_modified, regexp_replace(line, '\\r$', '') AS text
           FROM fault_export_lines),
f AS (SELECT file_name, line_number, line, file_modified,
        regexp_extract_all(',' || text, ',( *"(?:[^"]|"")*" *|(?:\\\\,|[^,])*)', 1) AS fields
      FROM l WHERE line_number > 1 AND text <> ''),
v AS (SELECT file_name, line_number, file_modified, """
    + _field(1)
    + """ AS fault_history_id, """
    + _field(2)
    + """ AS pump_id, """
    + _field(3)
    + """ AS fault_code, """
    + _field(4)
    + """ AS date_text, """
    + _field(5)
    + """ AS reset_method FROM f),
t AS (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END
        AS fault_date FROM v)
SELECT file_name, line_number, fault_history_id, pump_id, fault_code, fault_date, reset_method FROM t
WHERE NOT (date_text IS NOT NULL AND fault_date IS NULL)
"""
)


MERGED_FAULT_HISTORY_SQL = (
    """
WITH x AS ("""
    + TYPED_EXPORT_ROWS_SQL.replace(
        "SELECT file_name, line_number, fault_history_id, pump_id, fault_code, fault_date, reset_method FROM t",
        "SELECT file_name, line_number, file_modified, fault_history_id, pump_id, fault_code, fault_date, reset_method FROM t",
    )
    + """),
v AS (
  SELECT fault_history_id, pump_id, fault_code, fault_date, reset_method, 1 AS src, file_modified, file_name, line_number
  FROM x WHERE fault_history_id IS NOT NULL
  UNION ALL
  SELECT fault_history_id, pump_id, fault_code, fault_date, reset_method, 0, NULL, NULL, NULL
  FROM (SELECT DISTINCT * FROM fault_history) WHERE fault_history_id IS NOT NULL)
SELECT fault_history_id, pump_id, fault_code, fault_date, reset_method FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fault_history_id ORDER BY src DESC, file_modified DESC NULLS LAST,
                               file_name DESC NULLS LAST, line_number DESC NULLS LAST) AS rn FROM v)
WHERE rn = 1
"""
)

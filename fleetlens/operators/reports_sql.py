"""Reference SQL (DuckDB dialect) for the report queries that SQL can state exactly."""

MAINTENANCE_REPORTS_SQL = """
SELECT DISTINCT path AS file_name, COALESCE(content, '') AS content,
  NULLIF(regexp_extract(regexp_replace(path, '^.*?landing/reports/', ''), 'PUMP_[0-9]+'), '') AS pump_id,
  NULLIF(regexp_extract(regexp_replace(path, '^.*?landing/reports/', ''), 'INC_[0-9]+'), '') AS incident_id
FROM report_files
"""

INCIDENTS_WITHOUT_REPORTS_SQL = (
    """
SELECT DISTINCT incident_id, pump_id, date, patient_impact FROM incident_log
WHERE patient_impact IN ('HIGH', 'CRITICAL')
  AND incident_id NOT IN (SELECT incident_id FROM ("""
    + MAINTENANCE_REPORTS_SQL
    + """) WHERE incident_id IS NOT NULL)"""
)

LANDING_FILES_SQL = """
SELECT DISTINCT path, CAST(octet_length(encode(content)) AS BIGINT) AS length, modified_at AS modification_time FROM report_files
UNION ALL
SELECT file_name, SUM(octet_length(encode(line)) + 1), MAX(file_modified)
FROM (SELECT DISTINCT * FROM fault_export_lines) GROUP BY file_name
"""

BM25_SEARCH_SQL = (
    """
WITH r AS ("""
    + MAINTENANCE_REPORTS_SQL
    + """),
toks AS (SELECT file_name, pump_id, incident_id, regexp_extract_all(lower(content), '[\\p{L}\\p{N}_]+') AS t FROM r),
docs AS (SELECT file_name, pump_id, incident_id, len(t) AS len FROM toks),
post AS (SELECT term, file_name, COUNT(*) AS tf FROM (SELECT file_name, unnest(t) AS term FROM toks) GROUP BY 1, 2),
stats AS (SELECT COUNT(*) AS n, AVG(len) AS avg_len FROM docs),
df AS (SELECT term, COUNT(*) AS df FROM post GROUP BY 1),
q AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query_text), '[\\p{L}\\p{N}_]+')) AS term FROM report_queries),
s AS (
  SELECT q.query_id, p.file_name, d.pump_id, d.incident_id,
    round(SUM(ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2 / (p.tf + 1.2 * (1 - 0.75 + 0.75 * d.len / stats.avg_len))), 6) AS score
  FROM q JOIN post p ON p.term = q.term JOIN df ON df.term = q.term JOIN docs d ON d.file_name = p.file_name, stats
  WHERE {filter}
  GROUP BY 1, 2, 3, 4)
SELECT * FROM (
  SELECT query_id, CAST(ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY score DESC, file_name) AS INTEGER) AS rank,
         file_name, pump_id, incident_id, score FROM s) WHERE rank <= 10
"""
)

SEARCH_REPORTS_SQL = BM25_SEARCH_SQL.replace("{filter}", "TRUE")

SEARCH_REPORTS_FILTERED_SQL = BM25_SEARCH_SQL.replace("q AS (SELECT DISTINCT query_id,", "q AS (SELECT DISTINCT query_id, pump_id AS q_pump, incident_id AS q_incident,").replace(
    "{filter}",
    "(q.q_pump IS NULL OR d.pump_id = q.q_pump) AND (q.q_incident IS NULL OR d.incident_id = q.q_incident)",
)

PUMP_INCIDENT_HISTORY_SQL = (
    """
WITH r AS ("""
    + MAINTENANCE_REPORTS_SQL
    + """),
names AS (SELECT incident_id, list_sort(list_distinct(list(file_name))) AS report_names FROM r
          WHERE incident_id IS NOT NULL GROUP BY incident_id),
i AS (SELECT DISTINCT * FROM incident_log WHERE pump_id IS NOT NULL),
s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY pump_id ORDER BY date ASC NULLS LAST, incident_id ASC NULLS LAST,
             incident_type ASC NULLS LAST, patient_impact ASC NULLS LAST) AS seq FROM i),
p AS (SELECT *, LAG(date) OVER (PARTITION BY pump_id ORDER BY seq) AS prev FROM s)
SELECT p.pump_id, CAST(p.seq AS INTEGER) AS seq, p.incident_id, p.date, p.incident_type, p.patient_impact,
       CAST(datediff('day', p.prev, p.date) AS INTEGER) AS days_since_previous,
       COALESCE(n.report_names, []) AS report_names
FROM p LEFT JOIN names n ON p.incident_id = n.incident_id
"""
)


def _label(label: str) -> str:
    """Trimmed text after ``label:`` on the first line starting with it, null when empty."""
    return (
        "NULLIF(trim(regexp_replace(regexp_extract(content, '(?m)^"
        + label
        + ":([^\\n]*)', 1), '\\r$', '')), '')"
    )


REPORT_FIELDS_SQL = (
    """
WITH r AS ("""
    + MAINTENANCE_REPORTS_SQL
    + """)
SELECT file_name,
  """
    + _label("Report ID")
    + """ AS report_id,
  TRY_CAST(NULLIF(regexp_extract("""
    + _label("Service Date")
    + """, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS DATE) AS service_date,
  """
    + _label("Technician")
    + """ AS technician,
  """
    + _label("Service Type")
    + """ AS service_type,
  TRY_CAST(NULLIF(regexp_extract("""
    + _label("Total Service Time")
    + """, '[0-9]+(\\.[0-9]+)?'), '') AS DOUBLE) AS service_hours,
  TRY_CAST(NULLIF(regexp_extract("""
    + _label("Next Scheduled Maintenance")
    + """, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS DATE) AS next_service_date,
  TRY_CAST(NULLIF(regexp_extract("""
    + _label("Report Filed")
    + """, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), '') AS TIMESTAMP) AS filed_at
FROM r
"""
)

TECHNICIAN_WORKLOAD_SQL = (
    "SELECT technician, date_trunc('month', service_date)::DATE AS month, COUNT(*) AS reports, "
    "SUM(service_hours) AS service_hours FROM ("
    + REPORT_FIELDS_SQL
    + ") WHERE service_date IS NOT NULL GROUP BY 1, 2"
)

REPORT_ID_MISMATCHES_SQL = (
    """
WITH r AS ("""
    + MAINTENANCE_REPORTS_SQL
    + """),
h AS (SELECT file_name, pump_id AS path_pump_id, NULLIF("""
    + _label("Pump ID")
    + """, 'N/A') AS header_pump_id,
        incident_id AS path_incident_id, NULLIF("""
    + _label("Incident ID")
    + """, 'N/A') AS header_incident_id FROM r)
SELECT * FROM h
WHERE path_pump_id IS DISTINCT FROM header_pump_id OR path_incident_id IS DISTINCT FROM header_incident_id
"""
)


def _cost(label: str) -> str:
    pattern = "(?m)^- " + label + ": *\\$([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\\.[0-9]{1,2})?"
    whole = f"regexp_extract(content, '{pattern}', 1)"
    cents = f"regexp_extract(content, '{pattern}', 2)"
    return f"CASE WHEN {whole} <> '' THEN TRY_CAST(replace({whole}, ',', '') || {cents} AS DECIMAL(18, 2)) END"


COST_BENEFIT_SQL = (
    """
WITH r AS ("""
    + MAINTENANCE_REPORTS_SQL
    + """),
c AS (SELECT file_name,
  """
    + _cost("Planned maintenance cost")
    + """ AS planned_cost,
  """
    + _cost("Estimated emergency repair cost")
    + """ AS emergency_cost,
  """
    + _cost("Cumulative maintenance cost")
    + """ AS cumulative_cost,
  """
    + _cost("Estimated replacement cost")
    + """ AS replacement_cost
FROM r)
SELECT *, CAST(emergency_cost - planned_cost AS DECIMAL(18, 2)) AS cost_avoided,
  CASE WHEN replacement_cost <> 0 THEN CAST(cumulative_cost AS DOUBLE) / CAST(replacement_cost AS DOUBLE) END
    AS repair_to_replacement_ratio
FROM c
WHERE COALESCE(planned_cost, emergency_cost, cumulative_cost, replacement_cost) IS NOT NULL
"""
)

def _mentions(phrases: list[str]) -> str:
    listed = ", ".join(f"'{p}'" for p in phrases)
    return (
        """
WITH r AS ("""
        + MAINTENANCE_REPORTS_SQL
        + """),
n AS (SELECT file_name, pump_id, incident_id, regexp_replace(lower(content), '\\s+', ' ', 'g') AS t FROM r),
m AS (SELECT file_name, pump_id, incident_id,
        list_sort(list_filter(["""
        + listed
        + """], lambda p: contains(t, p))) AS matched_phrases FROM n)
SELECT * FROM m WHERE len(matched_phrases) > 0
"""
    )


REPORTS_MENTIONING_BEARING_OR_SEAL_SQL = _mentions(["bearing failure", "seal leak"])


def _high_vibration_with_reports() -> str:
    from fleetlens.operators.health_sql import PUMP_HEALTH_SUMMARY_SQL

    return (
        "SELECT h.pump_id, h.avg_vibration, m.file_name, f.service_date, m.matched_phrases FROM "
        "(SELECT DISTINCT pump_id, avg_vibration FROM ("
        + PUMP_HEALTH_SUMMARY_SQL
        + ") WHERE avg_vibration > 4.0) h JOIN ("
        + _mentions(["bearing failure"])
        + ") m ON m.pump_id = h.pump_id JOIN ("
        + REPORT_FIELDS_SQL
        + ") f ON f.file_name = m.file_name "
        "WHERE f.service_date > DATE '2024-11-30' - INTERVAL 180 DAY AND f.service_date <= DATE '2024-11-30'"
    )


HIGH_VIBRATION_BEARING_FAILURE_REPORTS_SQL = _high_vibration_with_reports()

def _vector(tokens: str) -> str:
    from fleetlens.operators.search import MEANING_TERMS

    return "[" + ", ".join(f"len(list_filter({tokens}, lambda x: x = '{w}'))" for w in MEANING_TERMS) + "]"


COSINE_SEARCH_SQL = (
    """
WITH r AS ("""
    + MAINTENANCE_REPORTS_SQL
    + """),
d AS (SELECT file_name, pump_id, incident_id, """
    + _vector("regexp_extract_all(lower(content), '[\\p{L}\\p{N}_]+')")
    + """ AS v FROM r),
q AS (SELECT query_id, pump_id AS q_pump, incident_id AS q_incident, """
    + _vector("regexp_extract_all(lower(query_text), '[\\p{L}\\p{N}_]+')")
    + """ AS v FROM report_queries),
dn AS (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS n FROM d),
qn AS (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS n FROM q),
s AS (
  SELECT qn.query_id, dn.file_name, dn.pump_id, dn.incident_id,
         round(list_sum(list_transform(list_zip(qn.v, dn.v), lambda z: z[1] * z[2])) / (qn.n * dn.n), 6) AS score
  FROM qn JOIN dn ON (qn.q_pump IS NULL OR dn.pump_id = qn.q_pump) AND (qn.q_incident IS NULL OR dn.incident_id = qn.q_incident)
  WHERE qn.n > 0 AND dn.n > 0)
SELECT * FROM (
  SELECT query_id, CAST(ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY score DESC, file_name) AS INTEGER) AS rank,
         file_name, pump_id, incident_id, score FROM s) WHERE rank <= 10
"""
)


DOSSIER_PUMP_IDS = "('PUMP_000000001', 'PUMP_000000002', 'PUMP_000000003', 'PUMP_000000004')"

PUMP_DOSSIER_SQL = (
    """
WITH r AS ("""
    + MAINTENANCE_REPORTS_SQL
    + """),
reg AS (SELECT pump_id, list_sort(list_distinct(list(model) FILTER (WHERE model IS NOT NULL))) AS models
        FROM asset_master WHERE pump_id IN """
    + DOSSIER_PUMP_IDS
    + """ GROUP BY pump_id),
t AS (SELECT pump_id, COUNT(*) AS readings, AVG(pump_vibration_rms) AS avg_vibration,
             MAX(pump_vibration_rms) AS max_vibration, AVG(flow_rate_lps) AS avg_flow_rate
      FROM pump_telemetry WHERE pump_id IN """
    + DOSSIER_PUMP_IDS
    + """ GROUP BY pump_id),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY pump_id ORDER BY timestamp DESC NULLS LAST, received_at DESC NULLS LAST,
             pump_vibration_rms DESC NULLS LAST, flow_rate_lps DESC NULLS LAST, pipe_pressure_psi DESC NULLS LAST,
             chlorine_level_ppm DESC NULLS LAST) AS rn
      FROM pump_telemetry WHERE pump_id IN """
    + DOSSIER_PUMP_IDS
    + """),
l AS (SELECT pump_id, list({'timestamp': timestamp, 'vibration': pump_vibration_rms, 'flow_rate': flow_rate_lps,
                            'pressure': pipe_pressure_psi, 'chlorine': chlorine_level_ppm} ORDER BY rn) AS latest_readings
      FROM o WHERE rn <= 5 GROUP BY pump_id),
n AS (SELECT pump_id, list_sort(list_distinct(list(file_name))) AS report_names FROM r
      WHERE pump_id IN """
    + DOSSIER_PUMP_IDS
    + """ GROUP BY pump_id)
SELECT reg.pump_id, reg.models, COALESCE(t.readings, 0) AS readings, t.avg_vibration, t.max_vibration, t.avg_flow_rate,
       COALESCE(l.latest_readings, []) AS latest_readings, COALESCE(n.report_names, []) AS report_names
FROM reg LEFT JOIN t USING (pump_id) LEFT JOIN l USING (pump_id) LEFT JOIN n USING (pump_id)
"""
)


REPORT_SECTIONS_SQL = (
    """
WITH r AS ("""
    + MAINTENANCE_REPORTS_SQL
    + """),
l AS (SELECT file_name, generate_subscripts(string_split(content, chr(10)), 1) AS idx,
             unnest(string_split(content, chr(10))) AS raw FROM r),
k AS (SELECT file_name, idx, regexp_replace(raw, '\\r$', '') AS line,
             regexp_full_match(rtrim(regexp_replace(raw, '\\r$', '')), '[A-Z0-9 /&-]+:') AS heading,
             regexp_matches(regexp_replace(raw, '\\r$', ''),
               '^(Total Service Time|Next Scheduled Maintenance|Warranty Status|Technician Signature|Report Filed):') AS trailer
      FROM l),
s AS (SELECT *, SUM(CASE WHEN heading THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY idx) AS position FROM k),
t AS (SELECT *, SUM(CASE WHEN trailer THEN 1 ELSE 0 END) OVER (PARTITION BY file_name, position ORDER BY idx) AS stops FROM s
      WHERE position > 0),
h AS (SELECT file_name, position, substring(rtrim(line), 1, length(rtrim(line)) - 1) AS section FROM t WHERE heading),
b AS (SELECT file_name, position, string_agg(line, chr(10) ORDER BY idx) AS body FROM t
      WHERE NOT heading AND stops = 0 GROUP BY 1, 2),
j AS (SELECT h.file_name, h.position, h.section, COALESCE(b.body, '') AS body
      FROM h LEFT JOIN b ON h.file_name = b.file_name AND h.position = b.position)
SELECT file_name, CAST(position AS INTEGER) AS position, section,
  CASE WHEN regexp_full_match(body, '\\s*') THEN ''
       ELSE regexp_replace(regexp_replace(body, '^(?:[^\\S\\n]*\\n)+', ''), '(?:\\n[^\\S\\n]*)+$', '') END AS body
FROM j
"""
)


def _maintenance_priorities() -> str:
    from fleetlens.operators.health_sql import FAILURE_RISK_SCORE_SQL_EXPR, PUMP_HEALTH_SUMMARY_SQL

    return (
        "WITH h AS ("
        + PUMP_HEALTH_SUMMARY_SQL
        + "), sc AS (SELECT pump_id, MAX("
        + FAILURE_RISK_SCORE_SQL_EXPR
        + ") AS failure_risk_score FROM h GROUP BY pump_id), r AS ("
        + MAINTENANCE_REPORTS_SQL
        + "), f AS ("
        + REPORT_FIELDS_SQL
        + "), sec AS ("
        + REPORT_SECTIONS_SQL
        + """),
rec AS (SELECT file_name, arg_min(body, position) AS recommendations FROM sec WHERE section = 'RECOMMENDATIONS' GROUP BY file_name),
lat AS (SELECT r.pump_id, f.file_name, f.next_service_date,
               ROW_NUMBER() OVER (PARTITION BY r.pump_id ORDER BY f.service_date DESC, f.file_name DESC) AS rn
        FROM r JOIN f ON r.file_name = f.file_name
        WHERE r.pump_id IS NOT NULL AND f.service_date <= DATE '2024-11-30')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sc.failure_risk_score DESC, lat.next_service_date ASC NULLS LAST, sc.pump_id) AS INTEGER)
         AS rank,
       sc.pump_id, sc.failure_risk_score, lat.file_name AS latest_report, lat.next_service_date, rec.recommendations
FROM sc LEFT JOIN lat ON sc.pump_id = lat.pump_id AND lat.rn = 1
LEFT JOIN rec ON rec.file_name = lat.file_name
ORDER BY rank LIMIT 10
"""
    )


MAINTENANCE_PRIORITIES_SQL = _maintenance_priorities()


RETIREMENT_RECOMMENDED_SQL = (
    "WITH r AS ("
    + MAINTENANCE_REPORTS_SQL
    + "), s AS ("
    + REPORT_SECTIONS_SQL
    + """)
SELECT r.file_name, r.pump_id, r.incident_id, ['retirement'] AS matched_phrases FROM r
WHERE EXISTS (SELECT 1 FROM s WHERE s.file_name = r.file_name AND lower(s.section) = 'recommendations'
              AND contains(regexp_replace(lower(s.body), '\\s+', ' ', 'g'), 'retirement'))
"""
)

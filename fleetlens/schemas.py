"""Fixed schemas of the fleet tables.

Every field is nullable: the sources promise very little, so operators never rely on a
declared key and audit keys separately (see :mod:`fleetlens.operators.quality`).
"""

from pyspark.sql import types as T

PUMP_TELEMETRY = T.StructType(
    [
        T.StructField("pump_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("pump_vibration_rms", T.DoubleType()),
        T.StructField("flow_rate_lps", T.DoubleType()),
        T.StructField("pipe_pressure_psi", T.DoubleType()),
        T.StructField("chlorine_level_ppm", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ASSET_MASTER = T.StructType(
    [
        T.StructField("pump_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("warranty_expiry_date", T.DateType()),
        T.StructField("service_age_days", T.IntegerType()),
    ]
)

INCIDENT_LOG = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("pump_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("incident_type", T.StringType()),
        T.StructField("patient_impact", T.StringType()),
    ]
)

FAULT_CODES = T.StructType(
    [
        T.StructField("fault_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("component_impact", T.StringType()),
    ]
)

FAULT_HISTORY = T.StructType(
    [
        T.StructField("fault_history_id", T.StringType()),
        T.StructField("pump_id", T.StringType()),
        T.StructField("fault_code", T.StringType()),
        T.StructField("fault_date", T.DateType()),
        T.StructField("reset_method", T.StringType()),
    ]
)

MAINTENANCE_REPORTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("pump_id", T.StringType()),
        T.StructField("incident_id", T.StringType()),
    ]
)

REPORT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

FAULT_EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
    ]
)

REPORT_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("pump_id", T.StringType()),
        T.StructField("incident_id", T.StringType()),
    ]
)

# Stored tables by file name.
BY_NAME = {
    "pump_telemetry": PUMP_TELEMETRY,
    "asset_master": ASSET_MASTER,
    "incident_log": INCIDENT_LOG,
    "fault_codes": FAULT_CODES,
    "fault_history": FAULT_HISTORY,
    "maintenance_reports": MAINTENANCE_REPORTS,
    "report_files": REPORT_FILES,
    "fault_export_lines": FAULT_EXPORT_LINES,
    "report_queries": REPORT_QUERIES,
}

SENSOR_COLUMNS = ("pump_vibration_rms", "flow_rate_lps", "pipe_pressure_psi", "chlorine_level_ppm")

"""The fleet's semantic model: tables, keys, relationships, facts, dimensions and metrics.

Names resolve case-insensitively, by canonical name or synonym. The model is plain data;
:mod:`fleetlens.operators.metrics` turns a request into ordinary joins and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ModelTable:
    name: str
    source: str  # attribute of FleetTables
    stored: str  # name of the stored table
    key: tuple[str, ...]
    identity: tuple[str, ...]  # columns that identify a fact row in unaggregated output
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship:
    name: str
    child: str
    child_column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    column: str
    synonyms: tuple[str, ...] = ()
    temporal: bool = False


@dataclass(frozen=True)
class Fact:
    name: str
    table: str
    column: str | None  # None for a constant count of 1


@dataclass(frozen=True)
class Metric:
    name: str
    table: str
    function: str  # avg, max, min, count, count_distinct
    fact: str
    synonyms: tuple[str, ...] = field(default=())


TABLES = (
    ModelTable("pumps", "assets", "asset_master", ("pump_id",), ("pump_id",), ("asset_master", "pumps", "assets", "equipment")),
    ModelTable(
        "telemetry",
        "telemetry",
        "pump_telemetry",
        ("pump_id", "timestamp"),
        ("pump_id", "timestamp"),
        ("pump_telemetry", "sensors", "readings", "measurements"),
    ),
    ModelTable(
        "incidents",
        "incidents",
        "incident_log",
        ("incident_id",),
        ("incident_id", "pump_id"),
        ("incident_log", "failures", "events", "problems"),
    ),
    ModelTable(
        "faults",
        "faults",
        "fault_history",
        ("fault_history_id",),
        ("fault_history_id", "pump_id"),
        ("fault_history", "faults", "errors", "alarms"),
    ),
    ModelTable("fault_refs", "fault_codes", "fault_codes", ("fault_code",), ("fault_code",), ("fault_codes", "fault codes", "error codes")),
)

RELATIONSHIPS = (
    Relationship("telemetry_to_pump", "telemetry", "pump_id", "pumps", "pump_id"),
    Relationship("incident_to_pump", "incidents", "pump_id", "pumps", "pump_id"),
    Relationship("fault_to_pump", "faults", "pump_id", "pumps", "pump_id"),
    Relationship("fault_to_code", "faults", "fault_code", "fault_refs", "fault_code"),
)

FACTS = (
    Fact("vibration", "telemetry", "pump_vibration_rms"),
    Fact("flow_rate", "telemetry", "flow_rate_lps"),
    Fact("pressure", "telemetry", "pipe_pressure_psi"),
    Fact("chlorine", "telemetry", "chlorine_level_ppm"),
    Fact("service_age", "pumps", "service_age_days"),
    Fact("pump_key", "pumps", "pump_id"),
    Fact("incident_count", "incidents", None),
    Fact("fault_count", "faults", None),
)

DIMENSIONS = (
    Dimension("pump_id", "pumps", "pump_id", ("pump", "pump number", "asset id")),
    Dimension("model", "pumps", "model", ("pump model", "equipment type")),
    Dimension("latitude", "pumps", "latitude"),
    Dimension("longitude", "pumps", "longitude"),
    Dimension("warranty_expiry", "pumps", "warranty_expiry_date", ("warranty date", "warranty expires"), temporal=True),
    Dimension("timestamp", "telemetry", "timestamp", ("time", "date", "when"), temporal=True),
    Dimension("incident_date", "incidents", "date", ("incident date", "failure date"), temporal=True),
    Dimension("incident_type", "incidents", "incident_type", ("failure type", "problem type")),
    Dimension("patient_impact", "incidents", "patient_impact", ("impact", "severity", "criticality")),
    Dimension("fault_date", "faults", "fault_date", temporal=True),
    Dimension("reset_method", "faults", "reset_method", ("repair method", "fix")),
    Dimension("fault_description", "fault_refs", "description"),
    Dimension("component", "fault_refs", "component_impact", ("component", "part", "affected component")),
)

# Metric synonyms are this library's own vocabulary for everyday questions.
METRICS = (
    Metric("avg_vibration", "telemetry", "avg", "vibration", ("average vibration", "mean vibration")),
    Metric("max_vibration", "telemetry", "max", "vibration", ("maximum vibration", "peak vibration")),
    Metric("avg_flow_rate", "telemetry", "avg", "flow_rate", ("average flow", "mean flow", "average flow rate")),
    Metric("min_flow_rate", "telemetry", "min", "flow_rate", ("minimum flow", "lowest flow")),
    Metric("avg_pressure", "telemetry", "avg", "pressure", ("average pressure", "mean pressure")),
    Metric("avg_chlorine", "telemetry", "avg", "chlorine", ("average chlorine", "mean chlorine")),
    Metric("total_incidents", "incidents", "count", "incident_count", ("incidents", "incident count", "number of incidents")),
    Metric("total_faults", "faults", "count", "fault_count", ("faults", "fault count", "number of faults")),
    Metric(
        "avg_service_age",
        "pumps",
        "avg",
        "service_age",
        ("mean age", "average age", "average service age", "mean service age"),
    ),
    Metric("pumps", "pumps", "count_distinct", "pump_key", ("pump count", "number of pumps")),
)

TEMPORAL_GRAINS = ("year", "quarter", "month", "week", "day", "hour")


def _lookup(items, name: str, kind: str):
    wanted = name.strip().lower()
    for item in items:
        if wanted == item.name.lower() or wanted in (s.lower() for s in getattr(item, "synonyms", ())):
            return item
    raise ValueError(f"unknown {kind}: {name!r}")


def table(name: str) -> ModelTable:
    return _lookup(TABLES, name, "table")


def dimension(name: str) -> Dimension:
    return _lookup(DIMENSIONS, name, "dimension")


def metric(name: str) -> Metric:
    return _lookup(METRICS, name, "metric")


def fact(name: str) -> Fact:
    return _lookup(FACTS, name, "fact")


def parents_of(table_name: str) -> dict[str, Relationship]:
    """Many-to-one parents reachable in one step, by parent table name."""
    return {r.parent: r for r in RELATIONSHIPS if r.child == table_name}

"""Helpers that compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

FLEET_TABLES = (
    "pump_telemetry",
    "asset_master",
    "incident_log",
    "fault_codes",
    "fault_history",
    "fault_export_lines",
    "report_files",
    "report_queries",
)


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in FLEET_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("float", v)
    if isinstance(v, Decimal):
        return ("float", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("list", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b, rel: float) -> bool:
    if a[0] == "float" and b[0] == "float":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple(repr(x) if x[0] != "float" else repr(("float", round(x[1], 6))) for x in row)


def assert_same_rows(spark_df, expected: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row {i}: {g} != {w}"

"""Metrics over the semantic model, grouped by dimensions of their table or of its parents.

A metric is aggregated at its own table's grain. Parent dimensions are attached through
many-to-one left joins to the distinct (key, dimension values) of the parent, so an
orphan child falls in the null group and totals are preserved; a pump registered under
two models counts once under each. When a parent dimension is needed, the child rows are
first partial-aggregated at (foreign key, own dimensions) and only those rows are joined.
Grouping by a dimension of an unrelated table (vibration by incident type) is rejected,
because it would multiply rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import semantic as sm
from fleetlens.tables import FleetTables


@dataclass(frozen=True)
class ByItem:
    dimension: sm.Dimension
    grain: str | None
    alias: str


def _by_item(spec) -> ByItem:
    """A dimension name or synonym, or a (name, grain) pair such as ("timestamp", "month")."""
    if isinstance(spec, (tuple, list)):
        name, grain = spec
    else:
        name, grain = spec, None
    dim = sm.dimension(name)
    if grain is not None:
        grain = grain.lower()
        if not dim.temporal or grain not in sm.TEMPORAL_GRAINS:
            raise ValueError(f"dimension {dim.name!r} has no grain {grain!r}")
    return ByItem(dim, grain, grain or dim.name)


def _dimension_value(item: ByItem) -> Column:
    c = F.col(item.dimension.name)
    if item.grain is None:
        return c
    if item.grain == "hour":
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
    return c.cast("date") if item.grain == "day" else F.trunc(c.cast("date"), item.grain)


def _source(t: FleetTables, table: sm.ModelTable, distinct_rows: bool) -> DataFrame:
    df = getattr(t, table.source)
    return df.distinct() if distinct_rows else df


def _named_view(t: FleetTables, table: sm.ModelTable) -> DataFrame:
    """The table's rows with dimension and fact names as columns (plus its raw columns)."""
    df = _source(t, table, distinct_rows=table.name == "pumps")
    cols = [F.col(c) for c in df.columns]
    for d in sm.DIMENSIONS:
        if d.table == table.name and d.name not in df.columns:
            cols.append(F.col(d.column).alias(d.name))
    for f in sm.FACTS:
        if f.table == table.name and f.name not in df.columns:
            cols.append((F.col(f.column) if f.column else F.lit(1)).alias(f.name))
    return df.select(*cols)


def _where_dimensions(where: str | None) -> set[str]:
    if not where:
        return set()
    unquoted = re.sub(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"", " ", where)  # quoted values name no dimension
    words = {w.lower() for w in re.findall(r"[A-Za-z_][A-Za-z0-9_]*", unquoted)}
    return {d.name for d in sm.DIMENSIONS if d.name.lower() in words}


_PARTIAL = {
    "avg": lambda c, n: [F.sum(c).alias(f"{n}__sum"), F.count(c).alias(f"{n}__n")],
    "max": lambda c, n: [F.max(c).alias(f"{n}__max")],
    "min": lambda c, n: [F.min(c).alias(f"{n}__min")],
    "count": lambda c, n: [F.count(c).alias(f"{n}__n")],
}

_MERGE = {
    "avg": lambda n: F.when(F.sum(f"{n}__n") > 0, F.sum(f"{n}__sum") / F.sum(f"{n}__n")),
    "max": lambda n: F.max(f"{n}__max"),
    "min": lambda n: F.min(f"{n}__min"),
    "count": lambda n: F.sum(f"{n}__n").cast("bigint"),
}


def _direct(m: sm.Metric) -> Column:
    c = F.col(m.fact)
    fn = {"avg": F.avg, "max": F.max, "min": F.min, "count": F.count, "count_distinct": F.count_distinct}[m.function]
    out = fn(c)
    return (out.cast("bigint") if m.function in ("count", "count_distinct") else out).alias(m.name)


def table_metrics(t: FleetTables, names: Sequence[str], by: Sequence = (), where: str | None = None) -> DataFrame:
    """Metrics of one table grouped by ``by``; ``where`` is SQL over dimension names, applied first."""
    metrics = [sm.metric(n) for n in names]
    tables = {m.table for m in metrics}
    if len(tables) != 1:
        raise ValueError("table_metrics takes metrics of one table; use cross_table_metrics")
    home = sm.table(tables.pop())
    items = [_by_item(b) for b in by]
    parents = sm.parents_of(home.name)
    needed = {i.dimension.name for i in items} | _where_dimensions(where)
    by_table: dict[str, list[str]] = {}
    for name in needed:
        d = sm.dimension(name)
        if d.table != home.name and d.table not in parents:
            raise ValueError(f"metric table {home.name!r} cannot be grouped or filtered by {d.name!r} of {d.table!r}")
        by_table.setdefault(d.table, []).append(d.name)

    view = _named_view(t, home)
    parent_tables = [p for p in by_table if p != home.name]
    where_own_only = all(sm.dimension(n).table == home.name for n in _where_dimensions(where))
    if where and where_own_only:
        view = view.where(F.expr(where))

    group_cols = [_dimension_value(i).alias(i.alias) for i in items]
    if not parent_tables:
        return view.groupBy(*group_cols).agg(*[_direct(m) for m in metrics])

    if any(m.function == "count_distinct" for m in metrics):
        raise ValueError("distinct counts are only grouped by their own table's dimensions")
    own_where = [n for n in _where_dimensions(where) if sm.dimension(n).table == home.name] if not where_own_only else []
    links = {p: f"__link_{parents[p].child_column}" for p in parent_tables}
    keys = {name: F.col(parents[p].child_column) for p, name in links.items()}
    keys |= {n: F.col(n) for n in own_where}
    keys |= {f"__by_{i.alias}": _dimension_value(i) for i in items if i.dimension.table == home.name}
    partial = view.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(
        *[a for m in metrics for a in _PARTIAL[m.function](F.col(m.fact), m.name)]
    )
    own = partial.columns
    for p, link in links.items():
        partial = partial.join(_parent_values(t, parents[p], p, link, by_table[p]), link, "left")
    if where and not where_own_only:
        partial = partial.where(F.expr(where))
    grouped = partial.select(
        *own, *[_dimension_value(i).alias(f"__by_{i.alias}") for i in items if i.dimension.table != home.name]
    )
    # Parent rows that differ only in what was filtered on are one value to group by.
    grouped = grouped.dropDuplicates()
    group_cols = [F.col(f"__by_{i.alias}").alias(i.alias) for i in items]
    return grouped.groupBy(*group_cols).agg(*[_MERGE[m.function](m.name).alias(m.name) for m in metrics])


def _parent_values(t: FleetTables, rel, parent: str, link: str, dimensions: Sequence[str]) -> DataFrame:
    """Distinct values of a parent's dimensions by its key, which is named ``link``."""
    return _named_view(t, sm.table(parent)).select(F.col(rel.parent_column).alias(link), *dimensions).dropDuplicates()


def cross_table_metrics(t: FleetTables, names: Sequence[str], by: Sequence = (), where: str | None = None) -> DataFrame:
    """Metrics of several tables side by side, each aggregated at its own grain.

    The per-table results are unioned and regrouped on the dimensions, which matches null
    to null; a group missing from a table gets 0 for its counts and null for averages.
    """
    metrics = [sm.metric(n) for n in names]
    items = [_by_item(b) for b in by]
    keys = [i.alias for i in items]
    per_table: dict[str, list[sm.Metric]] = {}
    for m in metrics:
        per_table.setdefault(m.table, []).append(m)
    parts = []
    for ms in per_table.values():
        part = table_metrics(t, [m.name for m in ms], by, where)
        others = [F.lit(None).cast(_metric_type(m)).alias(m.name) for m in metrics if m not in ms]
        parts.append(part.select(*keys, *[m.name for m in ms], *others).select(*keys, *[m.name for m in metrics]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = []
    for m in metrics:
        if m.function in ("count", "count_distinct"):
            aggs.append(F.coalesce(F.sum(m.name), F.lit(0)).cast("bigint").alias(m.name))
        else:
            aggs.append(F.first(m.name, ignorenulls=True).alias(m.name))
    return union.groupBy(*keys).agg(*aggs) if keys else union.agg(*aggs)


def _metric_type(m: sm.Metric) -> str:
    return "bigint" if m.function in ("count", "count_distinct") else "double"


def fact_rows(
    t: FleetTables, table_name: str, dimensions: Sequence[str], where: str | None = None, facts: Sequence[str] | None = None
) -> DataFrame:
    """Unaggregated facts of a table with its own and parent dimensions, under model names.

    ``facts`` picks some of the table's facts (default: all). A dimension that already
    identifies the rows, such as the pump, is not repeated.
    """
    home = sm.table(table_name)
    parents = sm.parents_of(home.name)
    dims = [d for d in map(sm.dimension, dimensions) if d.name not in home.identity]
    known = {f.name: f for f in sm.FACTS if f.table == home.name and f.name != "pump_key"}
    if unknown := set(facts or ()) - set(known):
        raise ValueError(f"{home.name!r} has no facts {sorted(unknown)}")
    view = _named_view(t, home)
    for p in dict.fromkeys(d.table for d in dims if d.table != home.name):
        if p not in parents:
            raise ValueError(f"{home.name!r} has no parent {p!r}")
        link = f"__link_{parents[p].child_column}"
        values = _parent_values(t, parents[p], p, link, [d.name for d in dims if d.table == p])
        view = view.join(values, F.col(parents[p].child_column) == F.col(link), "left").drop(link)
    if where:
        view = view.where(F.expr(where))
    chosen = [known[name] for name in facts] if facts else list(known.values())
    return view.select(
        *home.identity,
        *[d.name for d in dims],
        *[F.col(f.name).cast("int") if f.column is None else F.col(f.name) for f in chosen],
    )

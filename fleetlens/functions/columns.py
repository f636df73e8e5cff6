"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report paths are read relative to this folder of the landing area.
REPORTS_FOLDER = "landing/reports/"
PUMP_ID_PATTERN = "PUMP_[0-9]+"
INCIDENT_ID_PATTERN = "INC_[0-9]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_nan(c: str | Column) -> Column:
    """The value, or null when it is NaN (so aggregates skip it like a missing reading)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def path_relative_to_reports(path: str | Column) -> Column:
    """Strip everything up to and including the first ``landing/reports/``."""
    return F.regexp_replace(col(path), r"^.*?landing/reports/", "")


def first_match(text: Column, pattern: str) -> Column:
    """First case-sensitive match of ``pattern`` in ``text``, null when there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def path_pump_id(path: str | Column) -> Column:
    return first_match(path_relative_to_reports(path), PUMP_ID_PATTERN)


def path_incident_id(path: str | Column) -> Column:
    return first_match(path_relative_to_reports(path), INCIDENT_ID_PATTERN)


def tokens(text: str | Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(F.coalesce(col(text), F.lit(""))), F.lit(r"[\p{L}\p{N}_]+"), 0)




def micros_between(earlier: Column, later: Column) -> Column:
    """Wall-clock microseconds between two zone-less timestamps (no daylight-saving shift)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def fractional_days(ts: Column, origin: Column) -> Column:
    """Time from ``origin`` to ``ts`` in days, with microsecond resolution."""
    return micros_between(origin, ts) / F.lit(86_400_000_000.0)


def hour_start(ts: str | Column) -> Column:
    """Start of the clock hour of a zone-less timestamp, still zone-less.

    ``date_trunc`` returns a zoned timestamp and can move a reading across a
    daylight-saving change, so the hour is rebuilt from the timestamp's own fields.
    """
    ts = col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Lambdas of higher-order functions re-evaluate any expression they mention for every
    element; binding the value through a one-element ``transform`` computes it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)

"""Property tests on generated tables: health equals its naive definition; counts add up."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens import schemas
from fleetlens.operators import health

PUMPS = ["P1", "P2", "P3", "P4"]
pump = st.sampled_from(PUMPS + [None])
day = st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 3, 1))
reading = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 80).map(lambda x: x / 8))

assets = st.lists(
    st.tuples(st.sampled_from(PUMPS[:3]), st.sampled_from(["A", "B", None]), st.none(), st.none(), st.one_of(st.none(), day), st.one_of(st.none(), st.integers(0, 2000))),
    min_size=1,
    max_size=6,
)
incidents = st.lists(st.tuples(st.sampled_from(["I1", "I2", "I3", "I4"]), pump, st.one_of(st.none(), day), st.none(), st.none()), max_size=8)
faults = st.lists(st.tuples(st.sampled_from(["F1", "F2", "F3"]), pump, st.none(), st.one_of(st.none(), day), st.none()), max_size=8)
readings = st.lists(
    st.tuples(st.sampled_from(PUMPS), st.just(dt.datetime(2024, 1, 1)), reading, reading, reading, reading, st.just(dt.datetime(2024, 1, 1))),
    max_size=10,
)


def naive(a_rows, i_rows, f_rows, t_rows, as_of):
    out = {}
    for key in {(a[0], a[1], a[5], a[4]) for a in a_rows}:
        p = key[0]
        inc = [r for r in i_rows if r[1] == p]
        flt = [r for r in f_rows if r[1] == p]
        tel = [r for r in t_rows if r[0] == p]

        def mean(i):
            vals = [r[i] for r in tel if r[i] is not None]
            if not vals:
                return None
            return float("nan") if any(math.isnan(v) for v in vals) else sum(vals) / len(vals)

        def latest(rows, i):
            vals = [r[i] for r in rows if r[i] is not None]
            return max(vals) if vals else None

        out[key] = (
            None if key[3] is None else (key[3] - as_of).days,
            len({r[0] for r in inc}),
            len({r[0] for r in flt}),
            latest(inc, 2),
            latest(flt, 3),
            mean(2),
            mean(3),
            mean(4),
            mean(5),
        )
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b)
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(assets, incidents, faults, readings)
def test_health_equals_naive_definition(spark, a_rows, i_rows, f_rows, t_rows):
    frames = [
        spark.createDataFrame(rows, schema)
        for rows, schema in (
            (a_rows, schemas.ASSET_MASTER),
            (i_rows, schemas.INCIDENT_LOG),
            (f_rows, schemas.FAULT_HISTORY),
            (t_rows, schemas.PUMP_TELEMETRY),
        )
    ]
    got = health.pump_health_summary(frames[3], frames[0], frames[1], frames[2], "2024-02-01").collect()
    want = naive(a_rows, i_rows, f_rows, t_rows, dt.date(2024, 2, 1))
    assert len(got) == len(want)
    for r in got:
        expected = want[(r.pump_id, r.model, r.service_age_days, r.warranty_expiry_date)]
        actual = tuple(r)[4:]
        assert all(same(x, y) for x, y in zip(actual, expected)), (actual, expected)

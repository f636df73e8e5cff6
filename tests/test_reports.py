"""Report parsing checked against plain-Python readings of the same rules."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import reports, search
from fleetlens.tables import read_table
from tests import textref


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    files = read_table(spark, f"{data_root}/odd", "report_files")
    rows = reports.maintenance_reports(files).cache()
    return rows, [r.asDict() for r in rows.collect()]


def test_fields_match_plain_reading(corpus):
    df, docs = corpus
    got = {tuple(r) for r in reports.report_fields(df).collect()}
    want = {textref.fields(d["file_name"], d["content"]) for d in docs}
    assert got == want


def test_sections_match_plain_reading(corpus):
    df, docs = corpus
    got = sorted(tuple(r) for r in reports.report_sections(df).collect())
    want = sorted((d["file_name"], *s) for d in docs for s in textref.sections(d["content"]))
    assert got == want


@pytest.mark.parametrize("phrases,section", [(("bearing failure", "seal leak"), None), (("retirement",), "RECOMMENDATIONS")])
def test_mentions_match_plain_reading(corpus, phrases, section):
    df, docs = corpus
    got = {(r.file_name, tuple(r.matched_phrases)) for r in reports.reports_mentioning(df, phrases, section).collect()}
    want = set()
    for d in docs:
        m = textref.mentioned(d["content"], phrases, section)
        if m:
            want.add((d["file_name"], tuple(m)))
    assert got == want


def test_costs_match_plain_reading(corpus):
    df, docs = corpus
    got = {r.file_name: r for r in reports.cost_benefit(df).collect()}
    for d in docs:
        planned, emergency, cumulative, replacement = textref.costs(d["content"])
        if all(v is None for v in (planned, emergency, cumulative, replacement)):
            assert d["file_name"] not in got
            continue
        row = got[d["file_name"]]
        assert (row.planned_cost, row.emergency_cost, row.cumulative_cost, row.replacement_cost) == (
            planned,
            emergency,
            cumulative,
            replacement,
        )
        assert row.cost_avoided == (None if planned is None or emergency is None else emergency - planned)
        if cumulative is None or replacement in (None, 0):
            assert row.repair_to_replacement_ratio is None
        else:
            assert math.isclose(row.repair_to_replacement_ratio, float(cumulative) / float(replacement))


def test_header_mismatches_match_plain_reading(corpus):
    df, docs = corpus
    got = {r.file_name for r in reports.report_id_mismatches(df).collect()}

    def header(content, label):
        v = textref.labelled(content, label)
        return None if v in (None, "N/A") else v

    want = {
        d["file_name"]
        for d in docs
        if header(d["content"], "Pump ID") != d["pump_id"] or header(d["content"], "Incident ID") != d["incident_id"]
    }
    assert got == want


def test_sections_edge_cases(spark):
    # Made-up report text for the test: CRLF, a blank line inside a section, a section
    # after the trailer, padded heading, and text without headings.
    content = (
        "Report ID: R-1\r\nSUMMARY:  \r\n\r\nfirst\r\n\r\nsecond\r\n\r\nTotal Service Time: 2 hours\r\n"
        "NOTES & FOLLOW-UP/2:\nlate note\nReport Filed: 2024-01-02 03:04:05 by clerk\n"
    )
    df = spark.createDataFrame(
        [("a.txt", content, None, None), ("b.txt", "no headings here", None, None), ("c.txt", "", None, None)],
        "file_name string, content string, pump_id string, incident_id string",
    )
    got = sorted(tuple(r) for r in reports.report_sections(df).collect())
    assert got == [("a.txt", 1, "SUMMARY", "first\n\nsecond"), ("a.txt", 2, "NOTES & FOLLOW-UP/2", "late note")]
    fields = {r.file_name: r for r in reports.report_fields(df).collect()}
    assert fields["a.txt"].service_hours == 2.0
    assert str(fields["a.txt"].filed_at) == "2024-01-02 03:04:05"
    assert fields["b.txt"].report_id is None


def test_semantic_search_matches_brute_force(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.01", "report_files")
    queries = read_table(spark, f"{data_root}/sf0.01", "report_queries")
    docs = [r.asDict() for r in reports.maintenance_reports(files).collect()]
    got = {(r.query_id, r.rank): (r.file_name, r.score) for r in search.semantic_search(reports.maintenance_reports(files), queries).collect()}

    def vec(text):
        toks = textref.tokens(text)
        return [toks.count(w) for w in search.MEANING_TERMS]

    want = {}
    for q in queries.collect():
        qv = vec(q.query_text)
        qn = math.sqrt(sum(x * x for x in qv))
        if qn == 0:
            continue
        scored = []
        for d in docs:
            if q.pump_id is not None and d["pump_id"] != q.pump_id:
                continue
            if q.incident_id is not None and d["incident_id"] != q.incident_id:
                continue
            dv = vec(d["content"])
            dn = math.sqrt(sum(x * x for x in dv))
            if dn == 0:
                continue
            scored.append((-round(sum(a * b for a, b in zip(qv, dv)) / (qn * dn), 6), d["file_name"]))
        for rank, (neg, name) in enumerate(sorted(scored)[:10], start=1):
            want[(q.query_id, rank)] = (name, -neg)
    assert got.keys() == want.keys()
    for key, (name, score) in want.items():
        assert got[key][0] == name
        assert math.isclose(got[key][1], score, abs_tol=1e-6)


def test_near_duplicates_match_brute_force(spark, data_root):
    files = read_table(spark, f"{data_root}/odd", "report_files")
    docs = [r for r in reports.maintenance_reports(files).collect() if r.content]
    got = {(r.file_a, r.file_b): r.jaccard for r in search.report_near_duplicates(reports.maintenance_reports(files)).collect()}

    def shingles(text):
        toks = textref.tokens(text)
        if not toks:
            return set()
        if len(toks) < 5:
            return {" ".join(toks)}
        return {" ".join(toks[i : i + 5]) for i in range(len(toks) - 4)}

    sets = {d.file_name: shingles(d.content) for d in docs}
    text = {d.file_name: d.content for d in docs}
    names = sorted(sets)
    strong, identical = set(), set()
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if text[a] == text[b]:
                identical.add((a, b))
                continue
            union = sets[a] | sets[b]
            if union and len(sets[a] & sets[b]) / len(union) >= 0.9:
                strong.add((a, b))
    assert identical <= got.keys()
    assert len(strong & got.keys()) >= 0.95 * len(strong)
    for (a, b), j in got.items():
        assert a < b and j >= 0.8
        if (a, b) not in identical:
            union = sets[a] | sets[b]
            assert math.isclose(j, len(sets[a] & sets[b]) / len(union))


def test_priorities_and_vibration_reports_match_brute_force(spark, data_root):
    import datetime as dt

    from fleetlens.operators import health, risk
    from fleetlens.tables import read_fleet_tables

    root = f"{data_root}/odd"
    t = read_fleet_tables(spark, root)
    summary = health.pump_health_summary(t.telemetry, t.assets, t.incidents, t.faults, "2024-11-30")
    rep = reports.maintenance_reports(read_table(spark, root, "report_files"))
    docs = [r.asDict() for r in rep.collect()]
    scores = {}
    for r in risk.failure_risk_score(summary).collect():
        scores[r.pump_id] = max(scores.get(r.pump_id, -1), r.failure_risk_score)
    as_of = dt.date(2024, 11, 30)
    latest = {}
    for d in docs:
        f = textref.fields(d["file_name"], d["content"])
        if d["pump_id"] is None or f[2] is None or f[2] > as_of:
            continue
        key = (f[2], d["file_name"])
        if d["pump_id"] not in latest or key > latest[d["pump_id"]][0]:
            recs = [body for _, name, body in textref.sections(d["content"]) if name == "RECOMMENDATIONS"]
            latest[d["pump_id"]] = (key, f[6], recs[0] if recs else None)
    rows = []
    for pump, score in scores.items():
        key, nxt, recs = latest.get(pump, ((None, None), None, None))
        rows.append((score, nxt, pump, key[1], recs))
    rows.sort(key=lambda r: (-r[0], r[1] is None, r[1] or dt.date.min, r[2]))
    want = [(i + 1, r[2], r[0], r[3], r[1], r[4]) for i, r in enumerate(rows[:10])]
    got = [tuple(r) for r in reports.maintenance_priorities(summary, rep, "2024-11-30").orderBy("rank").collect()]
    assert got == want

    high = {r.pump_id: r.avg_vibration for r in summary.collect() if r.avg_vibration is not None and not (r.avg_vibration <= 4.0)}
    expected = set()
    for d in docs:
        f = textref.fields(d["file_name"], d["content"])
        phrases = textref.mentioned(d["content"], ["bearing failure"])
        if d["pump_id"] in high and phrases and f[2] is not None and as_of - dt.timedelta(days=180) < f[2] <= as_of:
            expected.add((d["pump_id"], d["file_name"], f[2], tuple(phrases)))
    found = reports.high_vibration_with_reports(summary, rep, ["bearing failure"], "2024-11-30").collect()
    assert {(r.pump_id, r.file_name, r.service_date, tuple(r.matched_phrases)) for r in found} == expected


def test_dossier_matches_brute_force(spark, data_root):
    import math as m

    from fleetlens.plans import jobs

    root = f"{data_root}/odd"
    ids = list(jobs.DOSSIER_PUMPS)
    got = {r.pump_id: r for r in jobs.pump_dossier(spark, root).collect()}
    assets = read_table(spark, root, "asset_master").collect()
    tel = [r for r in read_table(spark, root, "pump_telemetry").collect() if r.pump_id in ids]
    docs = reports.maintenance_reports(read_table(spark, root, "report_files")).collect()
    registered = {a.pump_id for a in assets if a.pump_id in ids}
    assert set(got) == registered
    for pump in registered:
        row = got[pump]
        mine = [r for r in tel if r.pump_id == pump]
        assert row.models == sorted({a.model for a in assets if a.pump_id == pump and a.model is not None})
        assert row.readings == len(mine)
        vib = [r.pump_vibration_rms for r in mine if r.pump_vibration_rms is not None]
        if vib and not any(m.isnan(v) for v in vib):
            assert m.isclose(row.avg_vibration, sum(vib) / len(vib)) and row.max_vibration == max(vib)
        newest = sorted(mine, key=lambda r: (r.timestamp, r.received_at), reverse=True)[:5]
        assert [x.timestamp for x in row.latest_readings] == [r.timestamp for r in newest]
        assert row.report_names == sorted({d.file_name for d in docs if d.pump_id == pump})


def test_terms_are_counted_within_each_report(spark):
    reports = spark.createDataFrame(
        [("a", "seal b seal"), ("b", "seal"), ("b", "seal"), ("c", ""), (None, "x x")], "file_name string, content string"
    ).selectExpr("*", "null as pump_id", "null as incident_id")
    postings = search.build_search_index(reports).postings
    assert sorted(map(tuple, postings.collect()), key=str) == [("b", "a", 1), ("seal", "a", 2), ("seal", "b", 1), ("x", None, 2)]
    counted = spark.range(1).select(search.term_counts(F.split(F.lit("b a b"), " ")).alias("c")).first().c
    assert [tuple(t) for t in counted] == [("a", 1), ("b", 2)]

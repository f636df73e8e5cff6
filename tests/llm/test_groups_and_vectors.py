"""Fingerprint groups, spelling variants and whitened vectors against plain definitions, on made-up rows."""

import collections
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import simhash, spelling, whitening

DOCUMENTS = "doc_id long, text string, print string, word string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def documents(spark):
    """Null, empty, long, repeated and slightly changed texts, a null id, and columns named like helpers."""
    rng = random.Random(7)
    words = ["pump", "Seal", "Größe", "день", "rotor,", "a", "\n", "vibration", "vibratoin", "Vibrations", "sealed", "seals", "motor"]
    texts = [" ".join(rng.choices(words, k=k)) for k in (1, 2, 3, 40, 400, 400, 5000)]
    near = texts[5].split(" ")
    near[17] = "other"
    texts += [None, "", " \t", texts[3], texts[5].replace(" ", "\n"), " ".join(near), "x" * 5000 + " " + "x" * 4999 + "y"]
    rows = [(i * 7 % 101, t, "p", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[4], None, None)], DOCUMENTS).repartition(3)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _smallest_reachable(ids, linked):
    group = dict(zip(ids, ids))
    for _ in ids:
        for a, b in itertools.permutations(ids, 2):
            if linked(a, b):
                group[a] = min(group[a], group[b])
    return group


def test_simhash_groups(spark, documents):
    prints = {r.doc_id: _fingerprint(r.text) for r in documents.collect() if r.doc_id is not None}
    want = _smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash.simhash_groups(documents).collect()
    assert len(rows) == documents.count()
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in rows if r.doc_id is not None} == {(i, prints[i], want[i]) for i in prints}
    assert [r.component_id in prints for r in rows if r.doc_id is None] == [True]  # it repeats another text
    assert simhash.simhash_groups(documents.limit(0)).count() == 0


def test_crowded_shards_lose_no_link(spark):
    """Fingerprints that differ in few bits only, so that shards are dealt anew several times."""
    rng = np.random.default_rng(5)
    values = np.unique(np.concatenate([rng.integers(0, 1 << 14, 900), rng.integers(-(1 << 62), 1 << 62, 300)]))
    prints = spark.createDataFrame([(int(v),) for v in values], "print long")
    links = simhash.near_fingerprints(prints, 3, tree_size=8).collect()
    place = {int(v): i for i, v in enumerate(values)}
    group = simhash.merge_groups(np.arange(len(values)), *np.array([(place[a], place[b]) for a, b in links]).T)
    near = np.argwhere(np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)) <= 3)
    assert (group == simhash.merge_groups(np.arange(len(values)), *near.T)).all()
    assert all((a ^ b) % 2**64 < 2**64 and a != b for a, b in links) and len(links) < len(near)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 255)), min_size=1, max_size=80, unique=True), st.integers(0, 4))
def test_trees_find_every_near_fingerprint(rows, radius):
    shards, prints = (np.array(c, np.int64) for c in zip(*sorted(rows)))
    found = simhash.BKForest(shards, prints.view(np.uint64)).search(np.arange(len(rows)), radius)
    pairs = itertools.permutations(range(len(rows)), 2)
    assert sorted(zip(*(f.tolist() for f in found))) == sorted((i, j) for i, j in pairs if shards[i] == shards[j] and int(prints[i] ^ prints[j]).bit_count() <= radius)


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _variants(texts):
    found = collections.Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_spelling_variants(spark, documents, monkeypatch):
    rng = random.Random(2)
    letters = [("".join(rng.choices("abé", k=rng.randrange(4, 8))) + " ") * rng.randrange(1, 40) for _ in range(300)]
    made = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(letters)], DOCUMENTS)
    for rows in (documents, made, documents.unionByName(documents).unionByName(documents)):
        got = spelling.spelling_variants(rows)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {tuple(r) for r in got.collect()} == _variants([r.text for r in rows.collect()])
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 3)  # words of one block in several pieces
    assert {tuple(r) for r in spelling.spelling_variants(made).collect()} == _variants(letters)
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


VECTORS = "vec_id long, vector array<double>, whitened string, weight int"


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors(spark, weigh_copies):
    rng = np.random.default_rng(1)
    x = 1e6 + rng.normal(size=(60, 4)) @ np.diag([5, 3, 2, 0])
    x = np.concatenate([x, x[:25], x[:1]])
    odd = [None, [1.0, None, 2.0, 3.0], [1.0, float("nan"), 2.0, 3.0], [float("inf")] * 4, []]
    rows = spark.createDataFrame([(i, v, "w", 9) for i, v in enumerate([*x.tolist(), *odd])], VECTORS).repartition(4)
    got, fit = whitening.whiten(rows, "vec_id", "vector", 4, weigh_copies)
    y = np.array([r.whitened for r in got.orderBy("vec_id").collect()])
    base = x if weigh_copies else x[:60]
    centred = base - base.mean(axis=0)
    assert len(y) == len(x) and fit.moments.n == len(base) and fit.identity_error < 1e-6
    assert np.allclose(fit.variances, np.linalg.eigvalsh(centred.T @ centred / len(base))[::-1], atol=1e-6) and (np.diff(fit.explained) <= 0).all()
    inside = y if weigh_copies else y[:60]
    assert np.allclose(inside.T @ inside / len(inside), np.diag([1, 1, 1, 0]), atol=1e-6)
    assert np.allclose(inside.mean(axis=0), 0, atol=1e-6) and np.allclose(y[60:85], y[:25])


def test_whitening_without_spread_or_rows(spark):
    rows = spark.createDataFrame([(i, [3.0, 4.0], None, None) for i in range(5)], VECTORS)
    got, fit = whitening.whiten(rows, "vec_id", "vector")
    assert [r.whitened for r in got.collect()] == [[0, 0]] * 5 and fit.identity_error == 0 and fit.explained.tolist() == [0, 0]
    got, fit = whitening.whiten(rows.limit(0), "vec_id", "vector")
    assert got.count() == 0 and fit is None

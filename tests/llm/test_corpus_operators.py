"""Corpus operators against plain definitions, on small made-up texts with odd rows among them."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import encoding, exact_dedup, fingerprint_exchange, jobs, mixing, near_duplicates, packing, quality, repeated_spans, syncmers, token_counts, token_files, warc
from fleetlens.llm.components import connected_components
from fleetlens.llm.elias_fano import EliasFano
from fleetlens.llm.encoding import tokenizer_file, word_encoder
from fleetlens.session import materialize

DOCUMENTS = "doc_id long, text string, source string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["pump", "seal", "Größe", "день", "x,", "don't", "a", "vibration.", "\n", "  ", "12"]
    base = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 3, 5, 60, 200, 200, 3000)]
    near = base[5].split(" ")
    near[40] = "other"
    return [None, "", " ", "\t \n", *base, base[5], base[5].replace(" ", "\n"), " ".join(near), base[6] + base[5], "aaaa" * 300, "aaaa" * 300 + "b"]


@pytest.fixture(scope="module")
def documents(spark):
    """Null, empty, long and repeated texts, a null source and a column named like a result."""
    rows = [(i * 7 % 101, t, None if i % 5 == 0 else f"s{i % 3}", "kept") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Repeated rows, one id for two texts, and rows without id."""
    rows = [(1, "same text"), (1, "same text"), (2, "sametext "), (3, "p" * 300), (3, "q" * 300), (None, "lost"), (None, None)]
    return spark.createDataFrame([(*r, None, None) for r in rows], DOCUMENTS)


def _rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**41 - 1), max_size=300))
def test_golomb_codes_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    block = fingerprint_exchange.golomb_encode(values)
    got, end = fingerprint_exchange.golomb_decode(block + b"tail")
    assert end == len(block) and got.tolist() == values.tolist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-(2**62), 2**62), max_size=1500))
def test_elias_fano_finds_each_value(values):
    values = np.array(sorted(values), np.int64)
    coded = EliasFano(EliasFano.encode(values))
    assert coded.all().tolist() == values.tolist() == [coded[i] for i in range(len(coded))]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab ,.'s\n\t \x1cé1_", max_size=40))
def test_remembered_words_encode_like_the_tokenizer(text):
    plain = Tokenizer.from_file(tokenizer_file())
    assert np.frombuffer(word_encoder(tokenizer_file()).encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_special_tokens_in_a_text():
    text = "a <|endoftext|> b"
    for plain in (False, True):
        tokenizer = Tokenizer.from_file(tokenizer_file())
        tokenizer.encode_special_tokens = plain
        assert np.frombuffer(word_encoder(tokenizer_file(), plain).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_with_full_tables(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 3)
    encoder, plain = encoding.WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    text = "one two three four five one two six, seven one eight nine two one" * 3
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(encoder) <= 3 and len(encoder._older) <= 3


def test_texts_encoded_together(monkeypatch):
    """Each distinct word is merged once, however small the table of remembered words and however often it returns."""
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 3)
    encoder, plain = encoding.WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    merged, merge = [], encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda piece: merged.append(piece) or merge(piece))
    texts = [" one two three été four día five six", " six five four three two one"] * 20
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts))]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(merged) == sorted(f" {word}" for word in texts[0].split())
    odd = pa.array(["cut off", None, "", " ", "a \n  b", "x <|endoftext|> y", "don't, 12ème\nÊtre x2!", "\x1c  z ", *texts[:2]])[1:]
    monkeypatch.setattr(encoding, "TOGETHER_BYTES", 30)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(odd)]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in odd.to_pylist()]
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_exact_duplicates(documents, nothing, odd_rows):
    groups = collections.defaultdict(list)
    for r in documents.collect():
        groups[re.sub("[ \t-\r]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    got = _rows(exact_dedup.exact_duplicates(documents))
    assert len(got) == documents.count()
    for bare, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members)[1], len(members), i == min(members)[1])
            assert got[i].text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert collections.Counter(r.kept for r in exact_dedup.exact_duplicates(odd_rows).collect()) == {True: 5, False: 2}
    left = exact_dedup.distinct_documents(odd_rows)
    assert left.columns == odd_rows.columns and left.count() == 5


def test_mixing_nears_its_targets(spark, documents, nothing, odd_rows):
    many = spark.createDataFrame([(i, "w " * (i % 50), f"s{i % 4}", None) for i in range(4000)], DOCUMENTS)
    rows = mixing.mixing_plan(many).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.mixing_plan(many.repartition(5)).collect()), key=repr)
    assert mixing.mixing_plan(nothing).count() == 0 and mixing.mixing_plan(odd_rows).count() == 7
    assert mixing.mix_sources(documents).columns == documents.columns


def test_mixing_leaves_columns_alone(spark):
    names = ["size", "source_size", "target", "copies", "taken", "again", "every", "last_slot", "of", "extra", "slot"]
    rows = spark.createDataFrame([(i, "w " * 9, f"s{i % 3}", *names) for i in range(60)], ["doc_id", "text", "source", *names])
    mixed = mixing.mix_sources(rows)
    assert not mixed.isEmpty() and mixed.columns == rows.columns and mixed.distinct().exceptAll(rows).isEmpty()
    taken = {r.doc_id: r.taken // r["size"] for r in mixing.mixing_plan(rows).collect()}
    assert collections.Counter(r.doc_id for r in mixed.collect()) == {i: n for i, n in taken.items() if n}


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 10, "c": 500, "d": 3}, {"a": 5, None: 5000, "b": 40}, {"x": 7}])
def test_source_targets_after_capping(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, [5, 2, 1, 5, 2, 1]))
    want, open_sources, words = {}, set(names), 1.5 * sum(sizes.values())
    while open_sources:  # share by weight, cut at the limit, and share the excess again
        level = (words - sum(want.values())) / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] for s in full} or {s: level * weight[s] for s in open_sources}
        open_sources = open_sources - full if full else set()
    got = {r.source: r.target for r in mixing.source_targets(rows, (5, 2, 1), 1.5, 2).collect()}
    assert got == pytest.approx(want)


def test_ids_too_large_for_their_width():
    ids = np.array([1, 65_536], "<u4").tobytes()
    assert encoding.narrow_ids(ids, 4).tolist() == [1, 65_536]
    with pytest.raises(ValueError):
        encoding.narrow_ids(ids, 2)


def test_token_counts_across_blocks_and_in_flat_files(spark, documents, nothing, scratch_dir):
    plain = Tokenizer.from_file(tokenizer_file())
    want = {r.doc_id: len(plain.encode(r.text or "", add_special_tokens=False).ids) for r in documents.collect()}
    for block_ids in (7, 1 << 20):
        blocks = materialize(token_counts.token_stream_blocks(documents, tokenizer_file(), 50256, block_ids))
        assert {r.doc_id: r.n_tokens for r in token_counts.named_token_counts(blocks, 50256).collect()} == want
    assert token_counts.named_token_counts(token_counts.token_stream_blocks(nothing, tokenizer_file(), 50256), 50256).count() == 0
    np.array([5, 6, 9, 9, 1, 9, 4], "<u2").tofile(f"{scratch_dir}/ids.bin")
    for block_ids in (2, 3, 100):
        found = token_counts.separator_scan(token_counts.flat_file_blocks(spark, scratch_dir, 2, block_ids), 9).orderBy("nth").collect()
        assert [(r.start, r.n_tokens, r.finished) for r in found] == [(0, 2, True), (3, 0, True), (4, 1, True), (6, 1, False)]


def test_token_counts_of_a_folder_with_exclamation_marks(spark, scratch_dir):
    plain = Tokenizer.from_file(tokenizer_file())
    plain.encode_special_tokens = True
    texts = {1: "Stop! Go", 2: "!", 3: "a <|endoftext|> b", 4: None, 5: "the last one"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1).write.parquet(f"{scratch_dir}/documents.parquet")
    want = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in jobs.document_token_counts(spark, scratch_dir).collect()} == want


def test_token_files_round_trip(spark, documents, nothing, odd_rows, scratch_dir):
    plain, start = Tokenizer.from_file(tokenizer_file()), 0
    token_files.write_token_files(documents, f"{scratch_dir}/a", tokenizer_file(), 2)
    got = _rows(token_files.read_token_files(spark, f"{scratch_dir}/a"))
    for r in sorted(documents.collect(), key=lambda r: r.doc_id):
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens, got[r.doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for name, rows in (("b", nothing), ("c", odd_rows)):
        token_files.write_token_files(rows, f"{scratch_dir}/{name}", tokenizer_file(), 2)
        assert token_files.read_token_files(spark, f"{scratch_dir}/{name}").count() == rows.count()


def test_repeated_spans(documents, nothing, odd_rows):
    seen, got = set(), _rows(repeated_spans.remove_repeated_spans(documents))
    for r in sorted(documents.collect(), key=lambda r: r.doc_id):
        text = (r.text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        assert bytes(got[r.doc_id].kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert got[r.doc_id].n_spans == len(re.findall(b"\1+", gone)) and got[r.doc_id].n_removed == sum(gone)
    assert repeated_spans.remove_repeated_spans(nothing).count() == 0
    assert repeated_spans.remove_repeated_spans(odd_rows).count() == 7


def test_near_duplicates(spark, documents, nothing, odd_rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for r in documents.collect():
        words = WORD.findall((r.text or "").translate(lower))
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = min(group[i], group[j])
    got = _rows(near_duplicates.near_duplicate_groups(documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert near_duplicates.near_duplicate_groups(odd_rows).count() == 7


def test_sketches_differ_no_more_than_their_sets():
    generator = np.random.default_rng(3)
    pool = generator.integers(0, 2**64, 4000, dtype=np.uint64)
    for size in (0, 1, 20, 300, 4000):
        x, y = (np.unique(generator.choice(pool, size)) for _ in range(2))
        differ = sum(int(a ^ b).bit_count() for a, b in zip(*(near_duplicates.parity_sketch(z).view(np.uint64) for z in (x, y))))
        assert differ <= len(np.setxor1d(x, y))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (91, 90)}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=40))
def test_packing_bounds_enclose_the_sequences(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset, left = packing.best_fit_decreasing(lengths, 64)
    assert packing.lower_bound(lengths, 64) <= len(left) and (len(lengths) == 0 or -(-lengths.sum() // 64) <= packing.lower_bound(lengths, 64))
    for s in range(len(left)):
        spans = sorted(zip(offset[sequence == s], lengths[sequence == s]))
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))] and sum(n for _, n in spans) == 64 - left[s]


def test_packed_documents_fill_sequences(documents, nothing, odd_rows):
    rows = packing.pack_documents(documents, tokenizer_file(), 0, capacity=128).collect()
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for spans in filled.values():
        spans.sort()
        assert all(a == sum(n for _, n in spans[:k]) for k, (a, _) in enumerate(spans)) and sum(n for _, n in spans) <= 128
    assert len(filled) <= -(-sum(r.length for r in rows) // 128) + 1 and {r.doc_id for r in rows} == {r.doc_id for r in documents.collect()}
    assert packing.pack_documents(nothing, tokenizer_file(), 0).count() == 0 and packing.pack_documents(odd_rows, tokenizer_file(), 0).count() == 7


def test_packing_mixes_lengths_that_are_stored_apart(spark):
    lengths = F.when(F.col("id") < 10_000, 1200).otherwise(800).cast("int")
    rows = spark.range(0, 20_000, 1, 2).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), lengths.alias("length"), F.col("id").alias("ids_crc32"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        packed = packing.pack_pieces(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert packed.count() == 20_000 and packed.select("sequence_id").distinct().count() <= 10_010


def test_quality_of_held_out_texts(spark, nothing, odd_rows):
    rng = random.Random(1)
    clean = lambda: " ".join(rng.choices(["The", "pump", "runs", "well", "today.", "seal"], k=60))
    rows = [(i, clean() if i % 3 else " | ".join(rng.choices(["pump", "seal", "x"], k=60)), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    scores = quality.score_documents(spark.createDataFrame(rows, DOCUMENTS), labels).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores)
    assert quality.score_documents(nothing, labels).count() == 0
    assert {r.score for r in quality.score_documents(odd_rows, labels.limit(0)).collect()} == {0.5}


def _anchors(text):
    """Runs of 16 bytes whose smallest byte, by groups of last digits, stands first; then those where it stands last."""
    rank = [next((n for n, low in enumerate((15, 12, 6, 1)) if b % 16 >= low), 4) for b in text.encode()]
    runs = [(i, rank[i : i + 16]) for i in range(len(rank) - 15)]
    at_edge = [[i for i, run in runs if run[edge] == min(run) < 4 and (run.count(min(run)) == 1 or edge == 0 < min(run))] for edge in (0, 15)]
    return [[text.encode()[i : i + 16] for i in places] for places in at_edge]


def test_syncmers_are_the_runs_with_their_smallest_byte_at_an_edge(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=rng.randrange(400))) for letters in ("etaoin shrdlu\n", "ACGT", "0123456789", "été 東京都で🙂", "\x00\r\n 0") for _ in range(12)]
    first, last = syncmers.closed_syncmers(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", first.alias("first"), last.alias("last")).collect()
    assert sum(len(r.first) + len(r["last"]) for r in rows) > 200
    for r in rows:
        assert [[a.encode("latin-1") for a in found] for found in (r.first, r["last"])] == _anchors(r.text)


def test_likeness_of_edited_texts(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(20_000)]
    rows = [("", None, ""), ("a b", "a b", "a c")]
    for separator, n in ((" ", 2000), ("", 2000), ("\n", 2000), (" ", 100_000)):
        text, other = (separator.join(rng.choices(words, k=n)) for _ in range(2))
        quarter = len(text) // 4
        rows.append((text, text[:-quarter] + other[:quarter], other))
    sketches = spark.createDataFrame(rows, "x string, y string, z string").select(*(syncmers.anchor_sketch(F.col(c)).alias(c) for c in "xyz"))
    near = sketches.select(syncmers.likeness(F.col("x"), F.col("y")).alias("edited"), syncmers.likeness(F.col("x"), F.col("z")).alias("other")).collect()
    assert [tuple(r) for r in near[:2]] == [(1, 1), (1, 0)]
    assert all(0.65 < r.edited < 0.85 and r.other < 0.01 for r in near[2:])


def test_likeness_counts_repeated_anchors(spark):
    rng = random.Random(5)
    line = "the same line again and again "
    texts = [" ".join(rng.choices(["alpha", "or", "none", "moon"], k=rng.randrange(60))) for _ in range(60)] + [line * 50 + "end", line * 40 + "other words stand at the end of it"]
    sketches = spark.createDataFrame(list(zip(texts, texts[1:])), "x string, y string").select(*(syncmers.anchor_sketch(F.col(c)).alias(c) for c in "xy"))
    for r in sketches.select("x", "y", syncmers.likeness(F.col("x"), F.col("y")).alias("near"), syncmers.fingerprint(F.col("x")).alias("print")).collect():
        places = [{}, {}]
        for found, sketch in zip(places, (r.x, r.y)):
            for anchor in sketch:
                found.setdefault(anchor >> 32, []).append(anchor % 2**31)
        x, y = places
        shared = sum(min(len(x[h]), len(y[h])) for h in x.keys() & y.keys() if abs(x[h][0] - y[h][0]) <= max(len(r.x), len(r.y)) / 2)
        assert r.near == 2 * shared / (len(r.x) + len(r.y))
        assert r.print == "".join(f"{anchor >> 32:08X}" for anchor in r.x)


def test_archives_and_their_index(spark, scratch_dir):
    page = "<p>" + "made-up page " * 20 + "\r\n\r\nWARC/1.1 é</p>"
    rows = [(3, "https://www.Example.org:80/a?b=1", page), (5, "http://example.org", page), (4, None, "short"), (6, "x\r\ny", "short"), (7, "http://b.example.org/ü", None)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload_digest string")
    warc.write_archives(pages, f"{scratch_dir}/w")
    warc.write_index(warc.read_captures(spark, f"{scratch_dir}/w"), f"{scratch_dir}/i", block_captures=2)
    got = _rows(warc.read_index(spark, f"{scratch_dir}/i"), "page_id")
    for i, _, html in rows:
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if i == 5 else ("response", None))
    index = warc.CaptureIndex(spark, f"{scratch_dir}/i")
    (capture,) = index.captures("org,example,www)/a?b=1")
    assert index.read(capture).payload == page.encode() and index.captures("org,none)/") == []
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_captures(spark, f"{scratch_dir}/none").count() == 0


def test_statistics_of_odd_texts_are_finite():
    assert np.isfinite(quality.document_statistics(pa.array([None, "", " ", "\n\n", "é" * 9, "a b"]))).all()


def test_larger_corpora_get_more_slots(spark):
    three_gb = spark.range(3 << 10).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert fingerprint_exchange.slot_bits_for(three_gb, 20, 30) == 22
    assert fingerprint_exchange.slot_bits_for(three_gb, 20, 21) == 21
    assert fingerprint_exchange.slot_bits_for(three_gb.limit(1), 20, 30) == 20


def test_shingles_within_one_group_are_left_out(spark):
    rows = [(doc, 9, 0, order, shingle, 5, True) for order in (0, 1) for doc, shingle in ((1, 10), (2, 10), (2, 20), (3, 20), (3, 30))]
    early = spark.createDataFrame(rows, "id long, n long, own long, order int, shingle long, rest long, leads boolean")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    left = near_duplicates._between_groups(early, groups).select("order", "shingle", "id").collect()
    assert sorted(map(tuple, left)) == [(order, 20, doc) for order in (0, 1) for doc in (2, 3)]


def test_archives_stay_small_however_large_the_input_part(spark, scratch_dir):
    html = F.repeat(F.sha2(F.col("id").cast("string"), 256), 1 << 14)  # made-up pages of 1 MB
    pages = spark.range(0, 30, 1, 1).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), html.alias("html"))
    warc.write_archives(pages, f"{scratch_dir}/warc")
    sizes = [r.length for r in spark.read.format("binaryFile").load(f"{scratch_dir}/warc/part-*").select("length").collect()]
    assert max(sizes) < warc.ARCHIVE_BYTES + (2 << 20)
    assert warc.read_captures(spark, f"{scratch_dir}/warc").count() == 30

"""The whole corpus pipeline on a small made-up corpus with null, empty, repeated and long texts."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_packs_clean_documents_once(spark, scratch_dir):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("pump", "seal", "rotor", "valve", "motor") for b in ("", "s", "ing", "ed")]
    good = lambda n=80: " ".join(rng.choices(words, k=n)).capitalize() + "."
    poor = lambda: " | ".join(rng.choices(["$$", "x", "%%", "pump"], k=80))
    texts = {i: good() if i % 4 else poor() for i in range(400)}
    texts |= {401: texts[1], 402: texts[1].replace(" ", "  "), 403: texts[2] + " once more", 404: good(6000), 405: None, 406: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not ids & {i for i in range(0, 400, 4)}  # poor texts go
    assert len(ids & {1, 401, 402}) <= 1 and len(ids & {2, 403}) <= 1  # one of each group of copies stays
    assert len(ids) > 150
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    assert filled.where("length > 2048").isEmpty()

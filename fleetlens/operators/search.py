"""Report search: a BM25 keyword index, exact cosine search, embeddings and near-duplicates.

The index is two plain tables: postings ``(term, file_name, tf)`` and documents
``(file_name, length, pump_id, incident_id)``. Corpus statistics (N, document frequency,
mean length) always come from the whole corpus at query time, so attribute filters never
change a score and new reports only have to be appended.

Top-k per request uses ``row_number() <= k``, which Spark plans as a partial group
limit before the shuffle: each task forwards at most k rows per request, so a request
matching most of the corpus is not funnelled whole into one task.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import let, tokens
from fleetlens.session import materialize

K1 = 1.2
B = 0.75


@dataclass(frozen=True)
class SearchIndex:
    postings: DataFrame  # term, file_name, tf
    documents: DataFrame  # file_name, length, pump_id, incident_id


def term_counts(token_array: Column) -> Column:
    """Each distinct token with the number of times it occurs: an array of (term, found)."""

    def runs(toks: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(toks)), lambda i: (i == 1) | (toks[i - 1] != toks[F.greatest(i - 2, F.lit(0))]))
        ends = lambda found: F.concat(F.slice(found, 2, F.size(found)), F.array(F.size(toks) + 1))
        return let(starts, lambda found: F.zip_with(found, ends(found), lambda i, end: F.struct(toks[i - 1].alias("term"), (end - i).cast("bigint").alias("found"))))

    return let(F.array_sort(token_array), lambda toks: F.when(F.size(toks) > 0, runs(toks)))


def build_search_index(reports: DataFrame) -> SearchIndex:
    """Postings and document entries of every report; empty reports have no postings.

    Each report's terms are counted within its row, so no task groups the words of many reports.
    Files listed several times are the same each time, so only their counts are summed and
    divided by the number of listings; no text is shuffled to drop them first.
    """
    tokenised = reports.select("file_name", "pump_id", "incident_id", tokens("content").alias("tokens"))
    listed = reports.groupBy("file_name").agg(F.count(F.lit(1)).alias("listed")).where("listed > 1 or file_name is null")
    counted = lambda rows: rows.select("file_name", F.explode(term_counts(tokens("content"))).alias("p")).select("p.term", "file_name", F.col("p.found").alias("tf"))
    once = counted(reports.where("file_name is not null").join(listed, "file_name", "left_anti"))
    again = counted(reports.join(listed.select(F.col("file_name").alias("name")), F.col("file_name").eqNullSafe(F.col("name")), "left_semi"))
    again = again.groupBy("term", "file_name").agg(F.sum("tf").alias("found")).join(listed, "file_name", "left")
    postings = once.unionByName(again.select("term", "file_name", (F.col("found") / F.coalesce("listed", F.lit(1))).cast("bigint").alias("tf")))
    documents = tokenised.select("file_name", F.size("tokens").cast("bigint").alias("length"), "pump_id", "incident_id").dropDuplicates(["file_name"])
    return SearchIndex(postings, documents)


def materialized_index(index: SearchIndex) -> SearchIndex:
    """The index computed once and read from the shared checkpoint folder."""
    return SearchIndex(materialize(index.postings), materialize(index.documents))


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct tokens of each request."""
    return queries.select("query_id", F.explode(F.array_distinct(tokens("query_text"))).alias("term")).dropDuplicates()


def _passes_filters(q_pump: Column, q_incident: Column, pump: Column, incident: Column) -> Column:
    """A null request filter passes everything; a report with a null id fails a set filter."""
    return (q_pump.isNull() | (pump == q_pump)) & (q_incident.isNull() | (incident == q_incident))


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("file_name"))
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "file_name", "pump_id", "incident_id", "score")
    )


def search_reports(index: SearchIndex, queries: DataFrame, k: int = 10, filtered: bool = False) -> DataFrame:
    """Top ``k`` reports per request by BM25 (k1 = 1.2, b = 0.75), scores rounded to 6 places.

    With ``filtered`` a report qualifies only if it matches the request's pump_id and
    incident_id where those are set; the filter applies before the top k is taken.
    """
    terms = query_terms(queries)
    stats = index.documents.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("avg_len"))
    n_docs = stats.select("n").scalar()
    avg_len = stats.select("avg_len").scalar()
    postings = index.postings.join(terms.select("term").distinct(), "term", "left_semi")
    df = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    matched = terms.join(postings, "term", "inner").join(df, "term", "inner")
    matched = matched.join(index.documents, "file_name", "inner")
    if filtered:
        filters = queries.select(
            "query_id", F.col("pump_id").alias("q_pump"), F.col("incident_id").alias("q_incident")
        )
        matched = matched.join(filters, "query_id", "inner").where(
            _passes_filters(F.col("q_pump"), F.col("q_incident"), F.col("pump_id"), F.col("incident_id"))
        )
    tf = F.col("tf")
    norm = 1 - B + B * F.col("length") / avg_len
    contribution = idf * tf * (K1 + 1) / (tf + K1 * norm)
    scored = matched.groupBy("query_id", "file_name", "pump_id", "incident_id").agg(
        F.round(F.sum(contribution), 6).alias("score")
    )
    return _top_k(scored, k)


# Stand-in vocabulary for search by meaning: each report and request becomes the counts of
# these 16 maintenance terms, in this order.
MEANING_TERMS = (
    "bearing",
    "seal",
    "leak",
    "impeller",
    "motor",
    "vibration",
    "flow",
    "cavitation",
    "coupling",
    "cooling",
    "probe",
    "chlorine",
    "retirement",
    "replacement",
    "pressure",
    "lubricant",
)


def _count_of(word: str):
    return lambda toks: F.size(F.filter(toks, lambda t: t == F.lit(word)))


def term_count_vector(token_array: Column, vocabulary: Sequence[str] = MEANING_TERMS) -> Column:
    """Counts of each vocabulary term in a token array (the array is computed once)."""
    return let(token_array, lambda toks: F.array(*[_count_of(w)(toks) for w in vocabulary]))


def semantic_search(reports: DataFrame, queries: DataFrame, k: int = 10, vocabulary: Sequence[str] = MEANING_TERMS) -> DataFrame:
    """Exact top ``k`` by cosine similarity of term-count vectors, with the request filters.

    Dot products are formed only for (request, report) pairs that share a non-zero
    dimension. Reports sharing none score 0; they can still fill a request's list, and
    the only ones that can are its ``k`` smallest-named eligible reports, found per filter
    key by an equi-join. Zero vectors are skipped on both sides.
    """
    docs = reports.select("file_name", "pump_id", "incident_id", term_count_vector(tokens("content"), vocabulary).alias("v"))
    docs = docs.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))).where(F.col("norm") > 0)
    docs = materialize(docs.dropDuplicates(["file_name"]))
    reqs = queries.select(
        "query_id",
        F.col("pump_id").alias("q_pump"),
        F.col("incident_id").alias("q_incident"),
        term_count_vector(tokens("query_text"), vocabulary).alias("qv"),
    )
    reqs = reqs.withColumn("q_norm", F.sqrt(F.aggregate("qv", F.lit(0.0), lambda acc, x: acc + x * x))).where(
        F.col("q_norm") > 0
    )
    doc_dims = docs.select("file_name", "pump_id", "incident_id", "norm", F.posexplode("v").alias("dim", "x")).where("x > 0")
    req_dims = reqs.select("query_id", "q_pump", "q_incident", "q_norm", F.posexplode("qv").alias("dim", "y")).where("y > 0")
    positive = (
        req_dims.join(doc_dims, "dim", "inner")
        .where(_passes_filters(F.col("q_pump"), F.col("q_incident"), F.col("pump_id"), F.col("incident_id")))
        .groupBy("query_id", "file_name", "pump_id", "incident_id")
        .agg((F.sum(F.col("x") * F.col("y")) / (F.first("norm") * F.first("q_norm"))).alias("cos"))
    )
    # The k smallest-named eligible reports for each filter key (pump or null, incident or null).
    keyed = docs.select(
        "file_name",
        "pump_id",
        "incident_id",
        F.explode(
            F.array(
                F.struct(F.lit(None).cast("string").alias("fp"), F.lit(None).cast("string").alias("fi")),
                F.struct(F.col("pump_id").alias("fp"), F.lit(None).cast("string").alias("fi")),
                F.struct(F.lit(None).cast("string").alias("fp"), F.col("incident_id").alias("fi")),
                F.struct(F.col("pump_id").alias("fp"), F.col("incident_id").alias("fi")),
            )
        ).alias("key"),
    ).select("file_name", "pump_id", "incident_id", "key.fp", "key.fi")
    keyed = keyed.dropDuplicates(["file_name", "fp", "fi"])
    first_names = Window.partitionBy("fp", "fi").orderBy("file_name")
    smallest = keyed.withColumn("rn", F.row_number().over(first_names)).where(F.col("rn") <= k).drop("rn")
    fill = reqs.join(
        smallest,
        F.col("q_pump").eqNullSafe(F.col("fp")) & F.col("q_incident").eqNullSafe(F.col("fi")),
        "inner",
    ).select("query_id", "file_name", "pump_id", "incident_id", F.lit(0.0).alias("cos"))
    candidates = positive.unionByName(fill).groupBy("query_id", "file_name", "pump_id", "incident_id").agg(
        F.round(F.max("cos"), 6).alias("score")
    )
    return _top_k(candidates, k)


def embed_reports(reports: DataFrame, num_features: int = 1 << 18, encoder=None) -> DataFrame:
    """Each report with a sparse vector of its words: their counts, weighted by rarity (tf-idf).

    Every word counts, hashed to one of ``num_features`` places, so no vocabulary is gathered
    and the same reports always get the same vectors. A caller with its own text encoder passes
    it as ``encoder``: a function from the content column to a vector column, typically a
    pandas UDF.
    """
    if encoder is not None:
        return reports.select("file_name", "pump_id", "incident_id", encoder(F.col("content")).alias("vector")).dropDuplicates(["file_name"])
    from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
    from pyspark.ml.linalg import Vectors

    corpus = reports.select("file_name", "pump_id", "incident_id", tokens("content").alias("tokens"))
    counted = materialize(HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="counts").transform(corpus).drop("tokens").dropDuplicates(["file_name"]))
    if counted.isEmpty():
        return counted.withColumnRenamed("counts", "vector")
    # One more than the logarithm, so that words of every report count too.
    rarity = Vectors.dense(IDF(inputCol="counts").fit(counted).idf.toArray() + 1)
    weighted = ElementwiseProduct(scalingVec=rarity, inputCol="counts", outputCol="vector").transform(counted)
    return weighted.select("file_name", "pump_id", "incident_id", "vector")


# Near-duplicate detection ------------------------------------------------------------

SHINGLE = 5
BANDS = 12
ROWS_PER_BAND = 8
PRIME = 2_147_483_647  # 2^31 - 1
_RNG = random.Random(20240101)
# Coefficients of the universal hash functions h(x) = (a x + b) mod PRIME, one per MinHash row.
HASH_COEFFICIENTS = tuple((_RNG.randrange(1, PRIME), _RNG.randrange(0, PRIME)) for _ in range(BANDS * ROWS_PER_BAND))


def shingles(token_array: Column, width: int = SHINGLE) -> Column:
    """Distinct windows of ``width`` tokens (a shorter text is one shingle of all its tokens)."""

    def windows(toks: Column) -> Column:
        n = F.size(toks)
        starts = F.sequence(F.lit(1), F.greatest(n - width + 1, F.lit(1)))
        found = F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(toks, i, width), " ")))
        return F.when(n == 0, F.array().cast("array<string>")).otherwise(found)

    return let(token_array, windows)


def report_near_duplicates(reports: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of reports whose 5-token shingle sets have Jaccard similarity >= ``threshold``.

    Reports with identical text are grouped first and paired directly (similarity 1).
    Distinct texts go through MinHash with 12 bands of 8 rows: a pair with similarity 0.9
    shares a band with probability 0.9988. The 96 MinHash values of a text are 96 ``min``
    aggregates over its exploded shingle hashes, one code-generated aggregation. Every
    candidate pair is then verified with its exact Jaccard similarity over 64-bit
    shingle hashes.
    """
    docs = reports.where(F.length("content") > 0).select("file_name", "content")
    texts = docs.withColumn("text_key", F.sha2("content", 256))
    groups = texts.groupBy("text_key").agg(F.min("file_name").alias("rep"))
    members = materialize(texts.select("text_key", "file_name").join(groups, "text_key", "inner"))

    same_text = (
        members.alias("a")
        .join(members.alias("b"), F.col("a.text_key") == F.col("b.text_key"))
        .where(F.col("a.file_name") < F.col("b.file_name"))
        .select(F.col("a.file_name").alias("file_a"), F.col("b.file_name").alias("file_b"), F.lit(1.0).alias("jaccard"))
    )

    distinct_texts = docs.join(members.where(F.col("file_name") == F.col("rep")), "file_name", "inner")
    shingled = distinct_texts.select("rep", shingles(tokens("content")).alias("sh"))
    shingled = shingled.where(F.size("sh") > 0)
    hashed = materialize(
        shingled.select(
            "rep",
            let(F.col("sh"), lambda sh: F.transform(sh, lambda s: F.xxhash64(s))).alias("h64"),
            let(F.col("sh"), lambda sh: F.transform(sh, lambda s: F.pmod(F.hash(s).cast("bigint"), F.lit(PRIME)))).alias("h32"),
        )
    )
    exploded = hashed.select("rep", F.explode(F.array_distinct("h32")).alias("x"))
    minima = exploded.groupBy("rep").agg(
        *[F.min(F.pmod(F.lit(a) * F.col("x") + F.lit(b), F.lit(PRIME))).alias(f"m{i}") for i, (a, b) in enumerate(HASH_COEFFICIENTS)]
    )
    bands = minima.select(
        "rep",
        F.posexplode(
            F.array(
                *[
                    F.xxhash64(*[F.col(f"m{band * ROWS_PER_BAND + j}") for j in range(ROWS_PER_BAND)])
                    for band in range(BANDS)
                ]
            )
        ).alias("band", "bucket"),
    )
    candidates = (
        bands.alias("a")
        .join(bands.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.rep") < F.col("b.rep"))
        .select(F.col("a.rep").alias("ra"), F.col("b.rep").alias("rb"))
        .distinct()
    )
    sets = hashed.select("rep", F.explode(F.array_distinct("h64")).alias("h"))
    sizes = sets.groupBy("rep").agg(F.count(F.lit(1)).alias("size"))
    common = (
        candidates.join(sets.withColumnRenamed("rep", "ra"), "ra")
        .join(sets.withColumnRenamed("rep", "rb"), ["rb", "h"])
        .groupBy("ra", "rb")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    scored = (
        candidates.join(common, ["ra", "rb"], "left")
        .join(sizes.select(F.col("rep").alias("ra"), F.col("size").alias("size_a")), "ra")
        .join(sizes.select(F.col("rep").alias("rb"), F.col("size").alias("size_b")), "rb")
        .select(
            "ra",
            "rb",
            (F.coalesce("common", F.lit(0)) / (F.col("size_a") + F.col("size_b") - F.coalesce("common", F.lit(0)))).alias("jaccard"),
        )
        .where(F.col("jaccard") >= threshold)
    )
    # Expand each pair of distinct texts to every pair of their files.
    ma = members.select(F.col("rep").alias("ra"), F.col("file_name").alias("fa"))
    mb = members.select(F.col("rep").alias("rb"), F.col("file_name").alias("fb"))
    near = scored.join(ma, "ra").join(mb, "rb").select(
        F.least("fa", "fb").alias("file_a"), F.greatest("fa", "fb").alias("file_b"), "jaccard"
    )
    return same_text.unionByName(near)

"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize

#: Steps in which a source's share of extra copies is set: its words miss the target by less
#: than a step of its words or one document.
STEPS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[int], total_share: float, most_repeats: int) -> DataFrame:
    """Target words for each source: source, source_size, target.

    Sources in code-point order, null last, get the weights in turn and share ``total_share``
    times all words. No target exceeds ``most_repeats`` times its source; what is cut off goes
    to the others by weight. Works on one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    nth = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = (F.col("source_size") * most_repeats).cast("double")
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth.cast("int"))).withColumn("limit", limit)
    # Sources reach their limit in the order of limit / weight. The common level for the rest
    # is the largest over all possible numbers of sources at their limit.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words = F.sum("source_size").over(everything) * total_share
    level = (words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def mixing_plan(
    documents: DataFrame, weights: Sequence[int] = (5, 2, 1), total_share: float = 1.5, most_repeats: int = 2, seed: int = 17
) -> DataFrame:
    """How often to take each document so that every source nears its target.

    A source's repetition rate is its target over its size. Each document is taken
    ``floor(rate)`` times, and once more if its seeded hash falls below the rate's fraction;
    that bound is set by the words the hash order really holds, so few long documents do not
    pull a source off its target. Depends on ids, texts and sources only, so reruns agree.

    Returns the input columns with size (words; null text: 0), source_size, target, copies and
    taken (words). Columns of these names in the input are replaced. Empty sources have target
    0. A null source is a source; rows with equal ids are taken alike.
    """
    slot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(STEPS))
    sized = documents.withColumn("size", word_count(F.col("text")))
    slots = materialize(sized.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("size")))
    targets = source_targets(slots, weights, total_share, most_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = targets.withColumn("__every", F.floor(rate)).withColumn("extra", (rate - F.floor(rate)) * F.col("source_size"))
    middle = F.sum("size").over(Window.partitionBy("source").orderBy("slot")) - F.col("size") / 2
    bounds = (
        slots.withColumn("middle", middle)
        .join(targets.select(F.col("source").alias("__of"), "source_size", "target", "__every", "extra"), F.col("source").eqNullSafe(F.col("__of")))
        .groupBy(F.col("source").alias("__of"), "source_size", "target", "__every")
        .agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("extra"), F.col("slot"))), F.lit(-1)).alias("__last_slot"))
    )
    own = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    # Written first, so that Spark knows how small it is before it joins the documents.
    planned = sized.select(*own, "size").join(materialize(bounds), F.col("source").eqNullSafe(F.col("__of")), "left")
    return planned.withColumn("copies", F.col("__every") + (slot <= F.col("__last_slot")).cast("long")).select(
        *own, "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_sources(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document repeated as often as ``mixing_plan`` takes it, with its own columns."""
    whole = documents.select("doc_id", "text", "source", F.struct("*").alias("__document"))
    plan = mixing_plan(whole, **settings)
    again = F.explode(F.array_repeat("__document", F.col("copies").cast("int"))).alias("__document")
    return plan.select(again).select("__document.*")

"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of distinct edges, to see whether a step changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each id in ``links`` (a, b) to the smallest id it is connected with: node, component.

    Alternates two steps until nothing changes: every node points its larger neighbours, then
    its smaller ones, to the smallest neighbour. Each step is a grouped minimum joined back, so
    a node with very many links is neither gathered nor copied, and each state is written to
    the shared folder, so a lost executor does not restart the search. The number of steps
    grows with the logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(larger.where("a > b").distinct())
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        smaller = stars.join(low, "a")
        again = smaller.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        following = materialize(again.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, _state(following)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges = following

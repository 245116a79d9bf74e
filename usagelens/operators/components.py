"""Connected components of a graph given as a table of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.sources.storage import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lesser neighbours to the least of them (u > v in every edge)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def component_labels(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of ``pairs`` (a, b) that has a partner.

    ``component`` is the least node reachable. Alternating large-star and
    small-star steps turn every component into a star around its least node in
    about log(n) rounds, long paths included; the loop ends when a round
    changes no edge. Both steps are a partial aggregation and a join, so a
    node with very many partners is split like any skewed join key. Pairs of
    a node with itself or with null are ignored. Every round is checkpointed.
    """
    edges = ensure_checkpoint_dir(
        pairs.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    ).checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()

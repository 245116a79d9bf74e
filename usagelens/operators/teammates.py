"""The teammate graph.

w(a, b) is the teammates-map weight of key b summed over all rows of entity a
(repeated rows counting again, a row's entry for its own entity ignored).
Nodes are all entity values and all teammate keys. The edge list is built by
one partial aggregation over the usage table; the iterative algorithms then
run on that aggregated graph, cutting lineage with reliable checkpoints so a
lost executor replays one iteration, not the whole loop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.components import component_labels
from usagelens.sources.storage import ensure_checkpoint_dir

DEFAULT_MIN_WEIGHT = 1.0
DAMPING = 0.85


def teammate_weights(usage: DataFrame) -> DataFrame:
    """(src, dst, weight): w(src, dst) for every listed pair of distinct names."""
    return (
        usage.select(F.col("entity").alias("src"), F.explode("teammates").alias("dst", "w"))
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.sum("w").alias("weight"))
    )


def teammate_nodes(usage: DataFrame) -> DataFrame:
    """(node): every entity value and every teammate key, once."""
    entities = usage.select(F.col("entity").alias("node"))
    keys = usage.select(F.explode(F.map_keys("teammates")).alias("node"))
    return entities.unionByName(keys).distinct()


def teammate_pair_totals(usage: DataFrame) -> DataFrame:
    """(entity_a, entity_b, weight_ab, weight_ba, total_weight) per unordered
    pair, entity_a < entity_b; one aggregation keyed by the ordered pair, so
    both directions meet without a join."""
    listed = (
        usage.select(F.col("entity").alias("src"), F.explode("teammates").alias("dst", "w"))
        .where(F.col("src") != F.col("dst"))
    )
    forward = F.col("src") < F.col("dst")
    pairs = listed.groupBy(
        F.least("src", "dst").alias("entity_a"), F.greatest("src", "dst").alias("entity_b")
    ).agg(
        F.sum(F.when(forward, F.col("w"))).alias("weight_ab"),
        F.sum(F.when(~forward, F.col("w"))).alias("weight_ba"),
    )
    return pairs.where(F.col("weight_ab").isNotNull() | F.col("weight_ba").isNotNull()).select(
        "entity_a",
        "entity_b",
        "weight_ab",
        "weight_ba",
        (F.coalesce("weight_ab", F.lit(0.0)) + F.coalesce("weight_ba", F.lit(0.0))).alias("total_weight"),
    )


def top_teammate(usage: DataFrame) -> DataFrame:
    """(entity, top, weight): each entity's heaviest teammate, ties by name.
    ``min_by`` keeps one candidate per task before the shuffle."""
    w = teammate_weights(usage).where(F.col("weight").isNotNull())
    best = w.groupBy("src").agg(
        F.min_by(F.struct("dst", "weight"), F.struct((-F.col("weight")).alias("nw"), F.col("dst"))).alias("b")
    )
    return best.select(F.col("src").alias("entity"), F.col("b.dst").alias("top"), F.col("b.weight").alias("weight"))


def mutual_top_teammates(usage: DataFrame) -> DataFrame:
    """(entity_a, entity_b, weight_ab, weight_ba): pairs that are each
    other's top teammate, entity_a < entity_b."""
    top = top_teammate(usage)
    a = top.select(F.col("entity").alias("entity_a"), F.col("top").alias("entity_b"), F.col("weight").alias("weight_ab"))
    b = top.select(F.col("top").alias("entity_a"), F.col("entity").alias("entity_b"), F.col("weight").alias("weight_ba"))
    return a.join(b, ["entity_a", "entity_b"]).where(F.col("entity_a") < F.col("entity_b"))


def joined_pairs(usage: DataFrame, min_weight: float = DEFAULT_MIN_WEIGHT) -> DataFrame:
    """(a, b) with a < b for every pair joined by w(a, b) or w(b, a) >= min_weight."""
    strong = teammate_weights(usage).where(F.col("weight") >= F.lit(min_weight))
    return strong.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """(entity, component): the least node name reachable from each node of
    ``nodes``, itself if it is in none of the ``pairs``."""
    return nodes.join(component_labels(pairs), "node", "left").select(
        F.col("node").alias("entity"), F.coalesce("component", "node").alias("component")
    )


def teammate_graph_components(usage: DataFrame, min_weight: float = DEFAULT_MIN_WEIGHT) -> DataFrame:
    """(entity, component) for every node of the teammate graph; component is
    the least node name (binary order) in its connected community."""
    return connected_components(teammate_nodes(usage), joined_pairs(usage, min_weight))


def teammate_pagerank(
    usage: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-6,
    check_every: int = 3,
) -> DataFrame:
    """(entity, pagerank): weighted PageRank of the teammate graph.

    Edge a -> b carries w(a, b) / W(a) for w(a, b) > 0; nodes without edges
    out spread their rank evenly over all N nodes. Power iteration until the
    largest relative change falls below ``tolerance`` (tested every
    ``check_every`` rounds). Each round joins the ranks with the edge list
    (partitioned by source) and aggregates by destination; the dangling mass
    is a scalar subquery of the same plan, so no value travels through the
    Spark driver between rounds. Every round is checkpointed.
    """
    nodes = ensure_checkpoint_dir(teammate_nodes(usage)).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("entity"), F.lit(0.0).alias("pagerank"))
    positive = teammate_weights(usage).where(F.col("weight") > 0).checkpoint()
    out_weight = positive.groupBy("src").agg(F.sum("weight").alias("_total"))
    edges = (
        positive.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_total")).alias("p"))
        .repartition("src")
        .checkpoint()
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    ranks = (
        nodes.join(has_out, "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"), F.lit(1.0 / n).alias("pr"))
        .checkpoint()
    )
    base = (1.0 - damping) / n
    for iteration in count():  # each round shrinks the change by the damping factor, so this ends
        dangling_mass = F.coalesce(ranks.where("dangling").select(F.sum("pr")).scalar(), F.lit(0.0))
        contrib = (
            edges.join(ranks.select(F.col("node").alias("src"), "pr"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("pr") * F.col("p")).alias("_in"))
        )
        new = (
            ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
            .select(
                "node",
                "dangling",
                (
                    F.lit(base)
                    + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling_mass / F.lit(float(n)))
                ).alias("pr"),
                ranks["pr"].alias("_prev"),
            )
            .checkpoint()
        )
        ranks = new.drop("_prev")
        if iteration % check_every == check_every - 1:
            change = new.agg(F.max(F.abs(F.col("pr") - F.col("_prev")) / F.col("pr"))).first()[0]
            if change is None or change < tolerance:
                break
    return ranks.select(F.col("node").alias("entity"), F.col("pr").alias("pagerank"))


def teammate_triangles(usage: DataFrame, min_weight: float = DEFAULT_MIN_WEIGHT) -> DataFrame:
    """(entity_a, entity_b, entity_c), a < b < c: trios pairwise joined.

    Edges are oriented from the lower to the higher (degree, name) end, so a
    node only pairs up its higher-degree neighbours: a hub listed with
    everyone has few such neighbours, and no node emits more than about
    sqrt(2m) x sqrt(2m) wedges. Each triangle is found once, at its
    lowest-ranked node, then closed by a join with the edge list.
    """
    pairs = ensure_checkpoint_dir(joined_pairs(usage, min_weight)).checkpoint()
    ends = pairs.select(F.col("a").alias("n")).unionByName(pairs.select(F.col("b").alias("n")))
    degree = ends.groupBy("n").agg(F.count(F.lit(1)).alias("d"))
    da = degree.select(F.col("n").alias("a"), F.col("d").alias("da"))
    db = degree.select(F.col("n").alias("b"), F.col("d").alias("db"))
    ranked = pairs.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    )
    wedges = (
        oriented.alias("x")
        .join(oriented.alias("y"), F.col("x.u") == F.col("y.u"))
        .where(F.col("x.v") < F.col("y.v"))
        .select(F.col("x.u").alias("u"), F.col("x.v").alias("v1"), F.col("y.v").alias("v2"))
    )
    closed = wedges.join(pairs, (F.col("v1") == F.col("a")) & (F.col("v2") == F.col("b")), "left_semi")
    trio = F.sort_array(F.array("u", "v1", "v2"))
    return closed.select(trio[0].alias("entity_a"), trio[1].alias("entity_b"), trio[2].alias("entity_c"))


def teammate_synergy(usage: DataFrame) -> DataFrame:
    """(entity, teammate, together, teams, conditional_share, base_share,
    lift): how much more often a teammate joins an entity's teams than its
    overall usage predicts.

    ``together`` is w(entity, teammate), ``teams`` the entity's summed raw
    count, ``conditional_share`` = together / teams (share of the entity's
    teams that carry the teammate), ``base_share`` the teammate's mean usage
    ratio / 2 (share of all teams that carry it) and ``lift`` their quotient;
    above 1 the pair is chosen together more than chance. Pairs whose entity
    has no counted teams, or whose teammate has no usage, are left out. Every
    input is a partial aggregation keyed by entity or pair, joined on names.
    """
    pairs = teammate_weights(usage).select(
        F.col("src").alias("entity"), F.col("dst").alias("teammate"), F.col("weight").alias("together")
    )
    teams = usage.groupBy("entity").agg(F.sum("raw_count").alias("teams"))
    base = usage.groupBy(F.col("entity").alias("teammate")).agg(
        (F.avg("usage_ratio") / F.lit(2.0)).alias("base_share")
    )
    joined = pairs.join(teams, "entity").join(base, "teammate").where(
        (F.col("teams") > 0) & (F.col("base_share") > 0) & F.col("together").isNotNull()
    )
    conditional = F.col("together") / F.col("teams").cast("double")
    return joined.select(
        "entity",
        "teammate",
        "together",
        "teams",
        conditional.alias("conditional_share"),
        "base_share",
        (conditional / F.col("base_share")).alias("lift"),
    )

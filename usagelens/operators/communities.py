"""Communities of the teammate graph: groups of entities mostly played with each other.

Connected components join nearly every entity, because popular ones appear with
everyone. Communities weigh the links instead: a partition is good when its
groups hold more link weight than their members' degrees let one expect. That
surplus is the modularity, the sum over groups of (weight inside / W) -
(summed degrees / 2W) squared, with W the weight of all links.

The search raises modularity round by round. Every node names the neighbouring
group where it would gain most. Moves made at the same time can get in each
other's way, so several choices of them are measured and the best one counts:
large and small shares of the nodes, and the best move of every group, whose
gains add up exactly. Then whole groups move in the same way, which merges
them. Early passes stop once a round brings little. Groups that have come apart
are split, and the search ends when nothing helps any more.

Every round is a join and an aggregation of the link table, stored in the shared
checkpoint folder; only one number for each choice reaches the Spark driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.components import component_labels
from usagelens.operators.teammates import teammate_nodes, teammate_pair_totals
from usagelens.sources.storage import shared_work_dir

LEAST_GAIN = 1e-7
# Percentages of the nodes that may move at once.
MOVING_SHARES = (80, 40, 10)
# Rises of modularity below which a pass ends; later passes go on to the end.
PASS_ENDS = (0.005, 0.005, 0.001)


def stored(table: DataFrame) -> DataFrame:
    """``table``, written to the shared checkpoint folder and read again. Unlike a
    checkpoint, this also forgets what the optimizer inferred about earlier
    rounds, which would make planning slower with each of them."""
    path = shared_work_dir(table.sparkSession, "communities")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def best_moves(groups: DataFrame, links: DataFrame, total: float, new_group: str) -> DataFrame:
    """(node, from, to, gain): each node's move that raises modularity most, if any does.

    A node moves to a group it has links to, or into a group of its own, whose
    name is ``new_group`` and the node.
    """
    place = groups.select(F.col("node").alias("b"), F.col("group").alias("to"))
    toward = links.join(place, "b").groupBy(F.col("a").alias("node"), "to").agg(F.sum("weight").alias("w"))
    degrees = groups.groupBy(F.col("group").alias("to")).agg(F.sum("degree").alias("to_degree"))
    elsewhere = F.col("to") != F.col("group")
    # What the new group adds; what the old one loses is the same for all of a node's moves.
    added = F.col("w") / total - F.col("degree") * F.col("to_degree") / (2 * total * total)
    options = (
        toward.join(degrees, "to")
        .join(groups, "node")
        .groupBy("node", "group", "degree")
        .agg(
            F.max(F.when(elsewhere, F.struct(added.alias("added"), "to"))).alias("best"),
            F.coalesce(F.max(F.when(~elsewhere, F.col("w"))), F.lit(0.0)).alias("staying"),
        )
    )
    alone = F.struct(F.lit(0.0).alias("added"), F.concat(F.lit(new_group), "node").alias("to"))
    lost = F.col("staying") / total - F.col("degree") * (F.col("group_degree") - F.col("degree")) / (2 * total * total)
    return (
        options.join(degrees.toDF("group", "group_degree"), "group")
        .withColumn("best", F.greatest("best", alone))
        .select("node", F.col("group").alias("from"), "best.to", (F.col("best.added") - lost).alias("gain"))
        .where(F.col("gain") > LEAST_GAIN)
    )


def separate_moves(moves: DataFrame) -> DataFrame:
    """(node) of those moves that are the best of both groups they touch: each group takes part in one at most."""
    touched = moves.select(F.explode(F.array("from", "to")).alias("group"), "node", "gain")
    best = touched.groupBy("group").agg(F.max(F.struct("gain", "node")).alias("m")).select("m.node")
    return best.groupBy("node").count().where("count = 2").select("node")


def modularities(choices: DataFrame, links: DataFrame, total: float) -> list[float]:
    """Modularity of each choice of groups in ``choices`` (node, degree, groups),
    less the constant part of links inside single nodes. ``links`` (a, b, weight) holds both directions."""
    place, size = choices.select("node", "groups"), len(MOVING_SHARES) + 1
    ends = links.where("a < b").join(place.toDF("a", "g"), "a").join(place.toDF("b", "h"), "b")
    inside = ends.agg(*(F.sum(F.when(F.col("g")[i] == F.col("h")[i], F.col("weight"))).alias(f"w{i}") for i in range(size)))
    degrees = choices.select("degree", F.posexplode("groups").alias("i", "group")).groupBy("i", "group").agg(F.sum("degree").alias("d"))
    squares = degrees.agg(*(F.sum(F.when(F.col("i") == i, F.pow(F.col("d") / (2 * total), 2))).alias(f"s{i}") for i in range(size)))
    found = inside.crossJoin(squares).first()  # one row each
    return [(found[f"w{i}"] or 0.0) / total - found[f"s{i}"] for i in range(size)]


def improved(groups: DataFrame, links: DataFrame, total: float, enough: float = 0.0) -> tuple[DataFrame, bool]:
    """``groups`` (node, degree, group) after rounds of moves, and whether any node moved.

    It ends when no single move raises modularity, or after a round that brings less than ``enough``.
    """
    reached = None
    for number in count(1):
        moves = stored(best_moves(groups, links, total, f"{number} "))
        if moves.isEmpty():
            return groups, number > 1
        chance = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(100))
        moving = [F.col("to").isNotNull() & (chance < share) for share in MOVING_SHARES] + [F.col("separate")]
        choices = stored(
            groups.join(moves.select("node", "to"), "node", "left")
            .join(separate_moves(moves).withColumn("separate", F.lit(True)), "node", "left")
            .select("node", "degree", F.array(*(F.when(m, F.col("to")).otherwise(F.col("group")) for m in moving)).alias("groups"))
        )
        found = modularities(choices, links, total)
        best = max(found)
        groups = choices.select("node", "degree", F.col("groups")[found.index(best)].alias("group"))
        if reached is not None and best - reached < enough:
            return groups, True
        reached = best


def _split(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups cut into their connected parts, each named after its least node."""
    place = groups.select("node", "group")
    inside = links.join(place.toDF("a", "g"), "a").join(place.toDF("b", "h"), "b").where("g = h AND a < b")
    parts = component_labels(inside.select("a", "b"))
    return stored(groups.join(parts, "node", "left").select("node", "degree", F.coalesce("component", "node").alias("group")))


def communities(links: DataFrame) -> DataFrame:
    """(node, community) for every node of ``links`` (a, b, weight), one row for
    each pair of different nodes with a positive weight; ``community`` is its least node."""
    both = links.select("a", "b", "weight").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    both = stored(both)
    total = (both.agg(F.sum("weight")).first()[0] or 0.0) / 2
    groups = stored(both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")).withColumn("group", F.col("node")))
    ends = iter(PASS_ENDS)
    while total > 0:
        enough = next(ends, 0.0)
        groups, moved = improved(groups, both, total, enough)
        place = groups.select("node", "group")
        between = stored(
            both.join(place.toDF("a", "g"), "a")
            .join(place.toDF("b", "h"), "b")
            .where("g != h")
            .groupBy(F.col("g").alias("a"), F.col("h").alias("b"))
            .agg(F.sum("weight").alias("weight"))
        )
        whole = stored(groups.groupBy(F.col("group").alias("node")).agg(F.sum("degree").alias("degree")).withColumn("group", F.col("node")))
        merged, changed = improved(whole, between, total, enough)
        if changed:
            renamed = merged.select(F.col("node").alias("group"), F.col("group").alias("merged"))
            groups = stored(groups.join(renamed, "group").select("node", "degree", F.col("merged").alias("group")))
        if changed or (moved and enough):
            continue
        parts = _split(groups, both)
        if parts.select("group").distinct().count() == whole.count():
            groups = parts
            break
        groups = parts
    return groups.select("node", F.col("group").alias("community"))


def teammate_communities(usage: DataFrame) -> DataFrame:
    """(entity, community, size) for every node of the teammate graph.

    Two entities are linked by their summed weights in both directions, where
    that is positive. ``community`` is the least member's name in binary order;
    an entity without links is alone. No move of one entity and no merger of two
    communities would raise modularity, and every community is connected.
    """
    pairs = teammate_pair_totals(usage).where("total_weight > 0")
    found = communities(pairs.select(F.col("entity_a").alias("a"), F.col("entity_b").alias("b"), F.col("total_weight").alias("weight")))
    named = teammate_nodes(usage).join(found, "node", "left").select(
        F.col("node").alias("entity"), F.coalesce("community", "node").alias("community")
    )
    sizes = named.groupBy("community").agg(F.count("*").alias("size"))
    return named.join(sizes, "community").select("entity", "community", "size")

"""Facet maps: explode, total, rank.

A facet is a map from a choice (ability, item, move, teammate, nature or
spread) to a weight. Null or empty maps contribute nothing; empty-string keys
and zero or negative weights are kept. Entity and key comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import nature_from_spread, normalize_move_name
from usagelens.schema import FACETS

DEFAULT_TOP_KEYS = 10

# The facet derived from spread keys: the nature before the first ':'.
SPREAD_NATURES = "spread_natures"


def for_entity(usage: DataFrame, entity: str) -> DataFrame:
    """Rows of one entity, matched exactly; the filter reaches the Parquet scan."""
    return usage.where(F.col("entity") == F.lit(entity))


def explode_facet(usage: DataFrame, facet: str, key: str = "key", keep: tuple[str, ...] = ("period",)) -> DataFrame:
    """One row per entry of a facet map: (*keep, key, weight)."""
    return usage.select(*keep, F.explode(facet).alias(key, "weight"))


def _key_totals(entries: DataFrame, key: str) -> DataFrame:
    return (
        entries.groupBy(key)
        .agg(F.sum("weight").alias("total_weight"))
        .orderBy(F.col("total_weight").desc_nulls_last(), F.col(key).asc())
    )


def facet_totals(usage: DataFrame, entity: str, facet: str, key: str) -> DataFrame:
    """(key, total_weight): one entity's facet keys by weight summed over all
    its rows and periods, heaviest first, ties by key."""
    return _key_totals(explode_facet(for_entity(usage, entity), facet, key, keep=()), key)


def nature_totals(usage: DataFrame, entity: str) -> DataFrame:
    """(nature, total_weight): one entity's spread weights rolled up by the
    nature before the first ':' of each spread key. The stored natures map is
    not read, so the grand total equals that of the spreads."""
    spreads = explode_facet(for_entity(usage, entity), "spreads", "spread", keep=())
    natures = spreads.select(nature_from_spread("spread").alias("nature"), "weight")
    return _key_totals(natures, "nature")


def top_facet_keys(usage: DataFrame, entity: str, facet: str, key: str, n: int = DEFAULT_TOP_KEYS) -> DataFrame:
    """The n heaviest keys of one entity's facet (fewer if there are fewer)."""
    return facet_totals(usage, entity, facet, key).limit(n)


def matching_move(usage: DataFrame, move_name: str) -> DataFrame:
    """Entries of the moves maps whose stored key equals the normalised move
    name: (period, entity, weight).

    Only matching entries are exploded: ``map_filter`` drops the rest inside
    the scan's code-generated stage, so the generator emits a handful of rows
    per usage row instead of the whole map.
    """
    key = normalize_move_name(move_name)
    matched = F.map_filter("moves", lambda k, v: k == F.lit(key))
    return usage.select("period", "entity", F.explode(matched).alias("move", "weight")).select(
        "period", "entity", "weight"
    )


def move_history(usage: DataFrame, move_name: str) -> DataFrame:
    """(period, total_weight): one move's summed weight per period across all
    entities; periods without it are absent. Oldest first."""
    return (
        matching_move(usage, move_name)
        .groupBy("period")
        .agg(F.sum("weight").alias("total_weight"))
        .orderBy("period")
    )


def move_users(usage: DataFrame, move_name: str) -> DataFrame:
    """(entity, total_weight): entities by their summed weight of one move."""
    return (
        matching_move(usage, move_name)
        .groupBy("entity")
        .agg(F.sum("weight").alias("total_weight"))
        .orderBy(F.col("total_weight").desc_nulls_last(), F.col("entity").asc())
    )


def all_move_histories(usage: DataFrame) -> DataFrame:
    """(move, period, total_weight, n_entities) for every stored move key."""
    return (
        explode_facet(usage, "moves", "move", keep=("period", "entity"))
        .groupBy("move", "period")
        .agg(F.sum("weight").alias("total_weight"), F.count_distinct("entity").alias("n_entities"))
    )


def _facet_entries(facets: tuple[str, ...], with_spread_natures: bool) -> Column:
    """All map entries of a row as one array of (facet, key, weight)."""
    def tagged(facet: str):
        return lambda e: F.struct(
            F.lit(facet).alias("facet"), e["key"].alias("key"), e["value"].alias("weight")
        )

    parts = []
    for facet in facets:
        parts.append(
            F.coalesce(
                F.transform(F.map_entries(facet), tagged(facet)),
                F.array().cast("array<struct<facet:string,key:string,weight:double>>"),
            )
        )
    if with_spread_natures:
        parts.append(
            F.coalesce(
                F.transform(
                    F.map_entries("spreads"),
                    lambda e: F.struct(
                        F.lit(SPREAD_NATURES).alias("facet"),
                        nature_from_spread(e["key"]).alias("key"),
                        e["value"].alias("weight"),
                    ),
                ),
                F.array().cast("array<struct<facet:string,key:string,weight:double>>"),
            )
        )
    return F.concat(*parts)


def facet_long_view(usage: DataFrame, facets: tuple[str, ...] = FACETS) -> DataFrame:
    """Every map entry of every row as a long row:
    (source_file, period, entity, facet, key, weight). One scan, one generator."""
    return usage.select(
        "source_file", "period", "entity", F.inline(_facet_entries(facets, False))
    ).select("source_file", "period", "entity", "facet", "key", "weight")


def all_entity_facet_totals(usage: DataFrame, with_spread_natures: bool = True) -> DataFrame:
    """(entity, facet, key, total_weight, n_entries) for every entity, facet
    and key in one pass. ``spread_natures`` rolls spreads up by nature.

    The aggregation is partial before the shuffle, so an entity present in
    every file sends at most one row per key and task.
    """
    entries = usage.select("entity", F.inline(_facet_entries(FACETS, with_spread_natures)))
    return entries.groupBy("entity", "facet", "key").agg(
        F.sum("weight").alias("total_weight"), F.count(F.lit(1)).alias("n_entries")
    )


def top_keys_per_entity_facet(usage: DataFrame, n: int = 5) -> DataFrame:
    """(entity, facet, rank, key, total_weight): the n heaviest keys of each
    facet of every entity. The window runs over aggregated keys, so one
    partition holds one entity's keys of one facet."""
    totals = all_entity_facet_totals(usage, with_spread_natures=False)
    w = Window.partitionBy("entity", "facet").orderBy(
        F.col("total_weight").desc_nulls_last(), F.col("key").asc()
    )
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("entity", "facet", "rank", "key", "total_weight")
    )


def item_share_series(usage: DataFrame, entity: str) -> DataFrame:
    """(period, item, weight, share): month by month, each item's share of one
    entity's item weight; share is null when the period's total is 0."""
    per_item = (
        explode_facet(for_entity(usage, entity), "items", "item", keep=("period",))
        .groupBy("period", "item")
        .agg(F.sum("weight").alias("weight"))
    )
    total = F.sum("weight").over(Window.partitionBy("period"))
    return per_item.select(
        "period", "item", "weight", F.try_divide(F.col("weight"), total).alias("share")
    ).orderBy("period", F.col("weight").desc_nulls_last(), "item")


STATS = ("hp", "atk", "def", "spa", "spd", "spe")
_SIX_NUMBERS = r"^[0-9]+(?:/[0-9]+){5}\z"


def stat_investment(usage: DataFrame) -> DataFrame:
    """(entity, hp, atk, def, spa, spd, spe, total_weight, unreadable_weight):
    how each entity's builds divide their training points.

    A spread key is readable when six whole numbers, set apart by ``/``, follow
    its first ``:``. The stats are means of these numbers weighted by usage,
    null when the readable weights sum to 0. Entities without any weighted
    spread are left out.
    """
    entries = explode_facet(usage, "spreads", "spread", keep=("entity",)).where(F.col("weight").isNotNull())
    # Weights are summed per key first, so each key's text is read once.
    keys = entries.groupBy("entity", "spread").agg(F.sum("weight").alias("weight"))
    points = F.expr("substring(spread, instr(spread, ':') + 1)")
    readable = F.col("spread").contains(":") & points.rlike(_SIX_NUMBERS)
    split = keys.withColumn("points", F.when(readable, F.split(points, "/").cast("array<double>")))
    known = F.when(F.col("points").isNotNull(), F.col("weight"))
    sums = split.groupBy("entity").agg(
        F.coalesce(F.sum(known), F.lit(0.0)).alias("total_weight"),
        F.coalesce(F.sum(F.when(F.col("points").isNull(), F.col("weight"))), F.lit(0.0)).alias("unreadable_weight"),
        *(F.sum(F.col("weight") * F.get("points", F.lit(i))).alias(stat) for i, stat in enumerate(STATS)),
    )
    return sums.select(
        "entity", *(F.try_divide(stat, "total_weight").alias(stat) for stat in STATS), "total_weight", "unreadable_weight"
    )

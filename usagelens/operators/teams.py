"""Whole teams, built partner by partner for all entities at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.sources.storage import ensure_checkpoint_dir

TEAM_SIZE = 6
SAME_FIT = 1e-9


def teammate_shares(usage: DataFrame) -> DataFrame:
    """(member, name, share): the part of an entity's teammate weight that each
    partner has. Pairs without a positive weight, and an entity itself, don't count."""
    pairs = (
        usage.select(F.col("entity").alias("member"), F.explode("teammates").alias("name", "weight"))
        .where("member != name")
        .groupBy("member", "name")
        .agg(F.sum("weight").alias("weight"))
        .where("weight > 0")
    )
    total = F.sum("weight").over(Window.partitionBy("member"))
    return pairs.select("member", "name", (F.col("weight") / total).alias("share"))


def suggest_teams(usage: DataFrame, size: int = TEAM_SIZE) -> DataFrame:
    """(entity, slot, member, fit): a team of up to ``size`` around every entity.

    An entity starts its own team in slot 1. Each next slot goes to the name
    outside the team that fits best: the sum of its shares in the teammate
    weight of all members so far. Fits within SAME_FIT of the best count as
    equal, and the least name wins. A team without a fitting name stays short.

    A slot is one join and one aggregation for all teams. A team's fits are
    carried on, so only the newest member's partners are joined, and they are
    saved in every round.
    """
    ensure_checkpoint_dir(usage)
    shares = teammate_shares(usage).checkpoint()
    newest = usage.select("entity").distinct().select(
        "entity", F.lit(1).alias("slot"), F.col("entity").alias("member"), F.lit(None).cast("double").alias("fit")
    )
    teams = newest = newest.checkpoint()
    fits = None
    for slot in range(2, size + 1):
        added = newest.join(shares, "member").select("entity", "name", F.col("share").alias("fit"))
        summed = (added if fits is None else fits.union(added)).groupBy("entity", "name").agg(F.sum("fit").alias("fit"))
        members = teams.select("entity", F.col("member").alias("name"))
        fits = summed.join(members, ["entity", "name"], "left_anti").checkpoint()
        best = F.max("fit").over(Window.partitionBy("entity"))
        close = fits.withColumn("best", best).where(F.col("fit") >= F.col("best") - SAME_FIT)
        newest = close.groupBy("entity").agg(F.min("name").alias("member"), F.min_by("fit", "name").alias("fit"))
        newest = newest.select("entity", F.lit(slot).alias("slot"), "member", "fit").checkpoint()
        teams = teams.union(newest)
    return teams

"""How entities fare against each other, pooled over all snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THREATS = 5


def counter_matchups(figures: DataFrame) -> DataFrame:
    """(entity, opponent, n_lists, encounters, rate) over all (entity,
    opponent, encounters, rate) figures.

    ``rate`` weighs each figure by its encounters, so a small file hardly moves
    it; it is null where the encounters sum to 0.
    """
    pooled = figures.groupBy("entity", "opponent").agg(
        F.count("*").alias("n_lists"),
        F.sum("encounters").alias("encounters"),
        F.sum(F.col("encounters") * F.col("rate")).alias("won"),
    )
    return pooled.select("entity", "opponent", "n_lists", "encounters", F.try_divide("won", "encounters").alias("rate"))


def team_threats(teams: DataFrame, matchups: DataFrame, n: int = THREATS) -> DataFrame:
    """(entity, rank, opponent, threat, n_members): the ``n`` opponents that most
    endanger each team, from teams as (entity, member) and the matchup table.

    A threat is the mean of an opponent's positive rates against all members,
    with 0 for those that it has no rate against, so countering several members
    outweighs countering one. Ties go to the least name.
    """
    rates = matchups.where("rate > 0").select(F.col("entity").alias("member"), "opponent", "rate")
    sizes = teams.groupBy("entity").agg(F.count("*").alias("size"))
    # At most one rate for each member; added in order, equal sets of rates give equal sums.
    against = teams.join(rates, "member").groupBy("entity", "opponent").agg(F.array_sort(F.collect_list("rate")).alias("rates"))
    total = F.aggregate("rates", F.lit(0.0), lambda a, b: a + b)
    threats = against.join(sizes, "entity").withColumn("threat", total / F.col("size"))
    order = Window.partitionBy("entity").orderBy(F.desc("threat"), "opponent")
    return (
        threats.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("entity", "rank", "opponent", "threat", F.size("rates").cast("long").alias("n_members"))
    )

"""Approximate aggregates with bounded error, for scans too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.operators.facets import explode_facet

# Relative standard deviation of the HyperLogLog++ distinct counts: 1%, so a
# 5% error is a five-sigma event.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_entities_per_period(usage: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(period, n_entities_est): HyperLogLog++ estimate of distinct entities.
    The sketch is a fixed-size partial aggregate, so a period of any size
    costs the same memory."""
    return usage.groupBy("period").agg(
        F.approx_count_distinct("entity", rsd).cast("double").alias("n_entities_est")
    )


def approx_usage_quantiles(usage: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(period, n_values, p50, p90) of the non-null usage ratios per period,
    from a mergeable quantile sketch; each quantile is a value of the data."""
    q = F.percentile_approx("usage_ratio", [0.5, 0.9], accuracy)
    return (
        usage.where(F.col("usage_ratio").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select("period", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_move_heavy_hitters(usage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(period, move, est_weight): moves carrying at least ``min_share`` of
    their period's move weight.

    Move weights are summed with a partial aggregation per (period, move):
    the number of groups is bounded by the move vocabulary times the months,
    so the exact sum costs no more than a sketch and its estimate has no
    error. The share test runs over the aggregated keys of each period.
    """
    per_move = (
        explode_facet(usage, "moves", "move", keep=("period",))
        .groupBy("period", "move")
        .agg(F.sum("weight").alias("est_weight"))
    )
    total = F.sum("est_weight").over(Window.partitionBy("period"))
    return (
        per_move.withColumn("_share", F.try_divide(F.col("est_weight"), total))
        .where(F.col("_share") >= F.lit(min_share))
        .select("period", "move", "est_weight")
    )

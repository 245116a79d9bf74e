"""Monthly series, rankings and their changes over time.

Series are built per (entity, period) after aggregation, so window functions
only ever see one entity's months (or one month's entities), never raw rows.
Calendar arithmetic uses valid ``YYYY-MM`` periods; queries that say so
ignore rows with malformed periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import (
    is_valid_period,
    month_index,
    next_period,
    period_to_date,
    previous_period,
    ratio_to_percent,
)
from usagelens.operators.facets import matching_move
from usagelens.operators.usage import in_period_range

DEFAULT_SERIES_START = "2014-11"
DEFAULT_SERIES_END = "2025-10"


def valid_rows(usage: DataFrame) -> DataFrame:
    """Rows whose period is a YYYY-MM calendar month."""
    return usage.where(is_valid_period("period"))


def period_means(usage: DataFrame) -> DataFrame:
    """(period, entity, mean_ratio) for every pair present, malformed periods
    included; mean of non-null ratios, null when there are none."""
    return usage.groupBy("period", "entity").agg(F.avg("usage_ratio").alias("mean_ratio"))


def monthly_usage_ranking(usage: DataFrame) -> DataFrame:
    """(period, entity, mean_ratio, rank): entities ranked within each period
    by mean ratio, nulls last, ties by name; ranks run 1..k without gaps."""
    w = Window.partitionBy("period").orderBy(F.col("mean_ratio").desc_nulls_last(), F.col("entity"))
    return period_means(usage).withColumn("rank", F.row_number().over(w))


def top_entities_per_period(usage: DataFrame, n: int = 10) -> DataFrame:
    """(period, rank, entity, mean_ratio) for the n best entities of every period."""
    return (
        monthly_usage_ranking(usage)
        .where(F.col("rank") <= n)
        .select("period", "rank", "entity", "mean_ratio")
    )


def rank_change_month_over_month(usage: DataFrame) -> DataFrame:
    """(period, entity, rank, prev_rank, rank_change) for valid periods:
    prev_rank is the rank in the calendar month before, rank_change =
    prev_rank - rank (positive when the entity rose).

    The previous month's rank comes from ``lag`` over each entity's valid
    months, kept only when that month is the calendar month before: one
    window over the entity's ranks instead of a self-join.
    """
    ranks = monthly_usage_ranking(usage).where(is_valid_period("period")).withColumn("_m", month_index("period"))
    w = Window.partitionBy("entity").orderBy("_m")
    prev_rank = F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("rank").over(w))
    return ranks.select("period", "entity", "rank", prev_rank.alias("prev_rank")).select(
        "period", "entity", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change")
    )


def cumulative_usage_to_date(usage: DataFrame) -> DataFrame:
    """(entity, period, period_count, cumulative_count) over valid periods:
    the entity's raw count in the month (0 when all null) and its running
    total up to that month."""
    per_month = (
        valid_rows(usage)
        .groupBy("entity", "period")
        .agg(F.coalesce(F.sum("raw_count"), F.lit(0).cast("bigint")).alias("period_count"))
    )
    w = Window.partitionBy("entity").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative_count", F.sum("period_count").over(w))


def moving_average_usage(usage: DataFrame, months: int = 3) -> DataFrame:
    """(entity, period, period_ratio, ma3): monthly mean ratio and its mean
    over a calendar window of ``months`` months ending at this one; months
    without rows are skipped, not counted as zero."""
    per_month = (
        valid_rows(usage)
        .groupBy("entity", "period")
        .agg(F.avg("usage_ratio").alias("period_ratio"))
        .withColumn("_m", month_index("period"))
    )
    w = Window.partitionBy("entity").orderBy("_m").rangeBetween(-(months - 1), 0)
    return per_month.select("entity", "period", "period_ratio", F.avg("period_ratio").over(w).alias("ma3"))


def new_entities_per_period(usage: DataFrame) -> DataFrame:
    """(period, entity): each entity under the first valid month it appears in."""
    return valid_rows(usage).groupBy("entity").agg(F.min("period").alias("period")).select("period", "entity")


def dropped_entities_per_period(usage: DataFrame) -> DataFrame:
    """(period, entity): entities with rows in the calendar month before a
    month P that has data, and no rows in P.

    Each entity's distinct valid months are walked in order with ``lead``:
    where the next month it appears in is not the next calendar month, it is
    absent from that calendar month, which counts when that month has data
    (a semi-join with the months, one row each).
    """
    present = valid_rows(usage).select("period", "entity").distinct().withColumn("_m", month_index("period"))
    w = Window.partitionBy("entity").orderBy("_m")
    gaps = (
        present.withColumn("_next", F.lead("_m").over(w))
        .where(F.col("_next").isNull() | (F.col("_next") != F.col("_m") + 1))
        .select(next_period("period").alias("period"), "entity")
    )
    months_with_data = present.select("period").distinct()
    return gaps.join(months_with_data, "period", "left_semi")


def usage_presence_gaps(usage: DataFrame) -> DataFrame:
    """(entity, first_period, last_period, n_present, n_span, n_missing): the
    months inside an entity's active span in which it has no rows."""
    agg = (
        valid_rows(usage)
        .groupBy("entity")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count_distinct("period").alias("n_present"),
        )
    )
    span = (month_index("last_period") - month_index("first_period") + 1).cast("bigint")
    return agg.select(
        "entity",
        "first_period",
        "last_period",
        "n_present",
        span.alias("n_span"),
        (span - F.col("n_present")).alias("n_missing"),
    )


def yearly_usage_rollup(usage: DataFrame) -> DataFrame:
    """(year, entity, total_count, n_rows) per year and entity over valid
    periods, plus one subtotal row per year with entity null."""
    rolled = (
        valid_rows(usage)
        .withColumn("year", F.substring("period", 1, 4))
        .rollup("year", "entity")
        .agg(
            F.sum("raw_count").alias("total_count"),
            F.count(F.lit(1)).alias("n_rows"),
            F.grouping("year").alias("_gy"),
        )
    )
    return rolled.where(F.col("_gy") == 0).select("year", "entity", "total_count", "n_rows")


def usage_series(
    usage: DataFrame,
    entities: list[str],
    start_period: str | None = DEFAULT_SERIES_START,
    end_period: str | None = DEFAULT_SERIES_END,
) -> DataFrame:
    """(entity, period, period_start, usage_pct): monthly mean usage percentage
    of each listed entity within a period range, in one query for all names.
    Months without rows are absent, not zero."""
    rows = in_period_range(usage, start_period, end_period).where(F.col("entity").isin(list(entities)))
    return (
        rows.groupBy("entity", "period")
        .agg(F.avg("usage_ratio").alias("_mean"))
        .select(
            "entity",
            "period",
            period_to_date("period").alias("period_start"),
            ratio_to_percent("_mean").alias("usage_pct"),
        )
        .orderBy("entity", "period")
    )


def move_history_series(usage: DataFrame, move_name: str) -> DataFrame:
    """(period, period_start, total_weight): one move's summed weight per
    period on a date axis, nulls (malformed periods) last; no gap filling."""
    return (
        matching_move(usage, move_name)
        .groupBy("period")
        .agg(F.sum("weight").alias("total_weight"))
        .select("period", period_to_date("period").alias("period_start"), "total_weight")
        .orderBy(F.col("period_start").asc_nulls_last(), "period")
    )


def rising_falling_entities(usage: DataFrame, period_a: str, period_b: str, n: int = 10) -> DataFrame:
    """(direction, rank, entity, ratio_a, ratio_b, change): the n entities
    whose mean ratio rose most and the n that fell most from period_a to
    period_b. Each list is a top-k, so no step sorts every entity."""
    pair = usage.where(F.col("period").isin(period_a, period_b))
    means = pair.groupBy("entity").agg(
        F.avg(F.when(F.col("period") == period_a, F.col("usage_ratio"))).alias("ratio_a"),
        F.avg(F.when(F.col("period") == period_b, F.col("usage_ratio"))).alias("ratio_b"),
    )
    both = means.where(F.col("ratio_a").isNotNull() & F.col("ratio_b").isNotNull()).withColumn(
        "change", F.col("ratio_b") - F.col("ratio_a")
    )
    lists = []
    for direction, cond, order in (
        ("rising", F.col("change") > 0, F.col("change").desc()),
        ("falling", F.col("change") < 0, F.col("change").asc()),
    ):
        top = both.where(cond).orderBy(order, F.col("entity")).limit(n)
        w = Window.orderBy(order, F.col("entity"))
        lists.append(
            top.select(
                F.lit(direction).alias("direction"),
                F.row_number().over(w).alias("rank"),
                "entity",
                "ratio_a",
                "ratio_b",
                "change",
            )
        )
    return lists[0].unionByName(lists[1])

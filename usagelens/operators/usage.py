"""Usage rankings and per-period summaries.

Means are unweighted over the rows present: every row counts once, repeated
rows included, null ratios are skipped and absent months are not zeros.
Rankings order by the measure descending with nulls last and break ties by
name ascending, so a top-n is well defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_valid_period, ratio_to_percent

DEFAULT_TOP_N = 20


def in_period_range(
    usage: DataFrame, start_period: str | None = None, end_period: str | None = None
) -> DataFrame:
    """Rows with start_period <= period <= end_period in string order; a
    missing bound is open. Bounds are strings, so '2024-03-01' as a start
    excludes period '2024-03', and reversed bounds give no rows."""
    cond: Column = F.lit(True)
    if start_period is not None:
        cond = cond & (F.col("period") >= F.lit(start_period))
    if end_period is not None:
        cond = cond & (F.col("period") <= F.lit(end_period))
    return usage.where(cond)


def _ranked(df: DataFrame, measure: str, key: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc())


def mean_usage(usage: DataFrame) -> DataFrame:
    """(entity, mean_ratio): mean of non-null usage ratios, highest first."""
    agg = usage.groupBy("entity").agg(F.avg("usage_ratio").alias("mean_ratio"))
    return _ranked(agg, "mean_ratio", "entity")


def mean_usage_in_range(usage: DataFrame, start_period: str | None, end_period: str | None) -> DataFrame:
    """:func:`mean_usage` over the rows of a period range."""
    return mean_usage(in_period_range(usage, start_period, end_period))


def total_usage(usage: DataFrame) -> DataFrame:
    """(entity, total_count): summed raw counts, highest first; null when all
    of an entity's counts are null."""
    agg = usage.groupBy("entity").agg(F.sum("raw_count").alias("total_count"))
    return _ranked(agg, "total_count", "entity")


def total_usage_in_range(usage: DataFrame, start_period: str | None, end_period: str | None) -> DataFrame:
    """:func:`total_usage` over the rows of a period range."""
    return total_usage(in_period_range(usage, start_period, end_period))


def top_usage_pct(usage: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """(entity, usage_pct): the n entities with the highest mean usage, as a
    percentage of teams. Sort and limit plan as one top-k step."""
    agg = usage.groupBy("entity").agg(F.avg("usage_ratio").alias("mean_ratio"))
    return _ranked(agg, "mean_ratio", "entity").limit(n).select(
        "entity", ratio_to_percent("mean_ratio").alias("usage_pct")
    )


def top_usage_pct_in_range(
    usage: DataFrame, start_period: str | None, end_period: str | None, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """:func:`top_usage_pct` over the rows of a period range."""
    return top_usage_pct(in_period_range(usage, start_period, end_period), n)


def rows_per_period(usage: DataFrame) -> DataFrame:
    """(period, n_rows) for every period, malformed ones included, oldest first."""
    return usage.groupBy("period").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("period")


def distinct_entity_count(usage: DataFrame) -> DataFrame:
    """One row: the number of distinct entity names, compared exactly."""
    return usage.select("entity").distinct().agg(F.count(F.lit(1)).alias("n_entities"))


def period_summary(usage: DataFrame) -> DataFrame:
    """Per period: files, rows, distinct entities, summed counts and mean ratio."""
    return (
        usage.groupBy("period")
        .agg(
            F.count_distinct("source_file").alias("n_files"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("entity").alias("n_entities"),
            F.sum("raw_count").alias("total_count"),
            F.avg("usage_ratio").alias("mean_ratio"),
        )
        .orderBy("period")
    )


def entity_first_last_seen(usage: DataFrame) -> DataFrame:
    """Per entity: rows, files, distinct valid periods, and its first and last
    valid period (null when it has none)."""
    valid = F.when(is_valid_period("period"), F.col("period"))
    return usage.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct(valid).alias("n_periods"),
        F.min(valid).alias("first_period"),
        F.max(valid).alias("last_period"),
    )


def metagame_concentration(usage: DataFrame, top: int = 10) -> DataFrame:
    """How concentrated usage is in each period.

    Per period, each entity's count is its summed raw count (entities whose
    counts are all null are left out). Returns the number of such entities,
    the total count, the Herfindahl index (sum of squared shares) and the
    share of the ``top`` largest counts.
    """
    per_entity = (
        usage.groupBy("period", "entity")
        .agg(F.sum("raw_count").alias("count"))
        .where(F.col("count").isNotNull())
    )
    # One window partition per period holds that period's entities, already
    # aggregated: its size is bounded by the number of entities, not rows.
    w = Window.partitionBy("period").orderBy(F.col("count").desc(), F.col("entity"))
    ranked = per_entity.withColumn("_rank", F.row_number().over(w))
    agg = ranked.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.sum("count").alias("total_count"),
        F.sum(F.col("count").cast("double") * F.col("count").cast("double")).alias("_sq"),
        F.sum(F.when(F.col("_rank") <= top, F.col("count"))).alias("_top"),
    )
    total = F.col("total_count").cast("double")
    return agg.select(
        "period",
        "n_entities",
        "total_count",
        F.try_divide(F.col("_sq"), total * total).alias("hhi"),
        F.try_divide(F.col("_top").cast("double"), total).alias("top10_share"),
    )

"""Usage by game format and rating cutoff.

Snapshot files are published per format and rating cutoff, and their names
say so: ``2024-12_gen7dashmono-1500-d00000052.json`` is format
``gen7dashmono`` at cutoff 1500. These operators read both from
``source_file`` and break usage down by them; files named otherwise have a
null format and cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import month_to_period
from usagelens.operators.coverage import named_files
from usagelens.operators.facets import for_entity

# [<period>_]<format>-<cutoff>-<rest>: the format runs to the first '-'
# after the period (when there is one), the cutoff is the number after it.
FILE_NAME_PATTERN = r"^(?:[^_]*_)?([^-_]+)-([0-9]+)-"


def file_format(source_file: Column | str) -> Column:
    """The game format named in a snapshot file name, or null."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.nullif(F.regexp_extract(c, FILE_NAME_PATTERN, 1), F.lit(""))


def file_cutoff(source_file: Column | str) -> Column:
    """The rating cutoff named in a snapshot file name, or null."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.nullif(F.regexp_extract(c, FILE_NAME_PATTERN, 2), F.lit("")).cast("int")


def format_usage_ranking(usage: DataFrame) -> DataFrame:
    """(format, rank, entity, mean_ratio, total_count, n_files): entities
    ranked within each game format by mean usage ratio (nulls last, ties by
    name), with their summed raw count and number of files. Rows of files
    whose names carry no format are left out. The window runs over
    (format, entity) aggregates."""
    per_entity = (
        usage.select(file_format("source_file").alias("format"), "entity", "usage_ratio", "raw_count", "source_file")
        .where(F.col("format").isNotNull())
        .groupBy("format", "entity")
        .agg(
            F.avg("usage_ratio").alias("mean_ratio"),
            F.sum("raw_count").alias("total_count"),
            F.count_distinct("source_file").alias("n_files"),
        )
    )
    w = Window.partitionBy("format").orderBy(F.col("mean_ratio").desc_nulls_last(), F.col("entity"))
    return per_entity.select(
        "format",
        F.row_number().over(w).cast("int").alias("rank"),
        "entity",
        "mean_ratio",
        "total_count",
        "n_files",
    )


def cutoff_usage_comparison(usage: DataFrame, entity: str) -> DataFrame:
    """(period, format, cutoff, mean_ratio, n_files): one entity's mean usage
    ratio at each rating cutoff of each format and period, so its usage among
    stronger and weaker players can be compared month by month."""
    rows = for_entity(usage, entity).select(
        "period",
        file_format("source_file").alias("format"),
        file_cutoff("source_file").alias("cutoff"),
        "usage_ratio",
        "source_file",
    )
    return (
        rows.where(F.col("format").isNotNull())
        .groupBy("period", "format", "cutoff")
        .agg(F.avg("usage_ratio").alias("mean_ratio"), F.count_distinct("source_file").alias("n_files"))
        .orderBy("period", "format", "cutoff")
    )


def like_for_like_usage(usage: DataFrame) -> DataFrame:
    """(entity, period, previous_ratio, ratio, like_for_like_ratio, n_shared):
    each entity's monthly mean usage ratio beside that of the calendar month
    before, and what it would be without a change in the mix of files.

    The months are compared within each format and cutoff that the entity has in
    both (``n_shared`` of them), weighted by the mean of their shares in its
    rows. What then still separates ``like_for_like_ratio`` from ``ratio`` is the
    mix. Rows without a ratio, or of files whose names don't tell month,
    format and cutoff, are left out. Windows run over aggregated rows only.
    """
    groups = (
        named_files(usage.where("usage_ratio IS NOT NULL").select("entity", "source_file", "usage_ratio"))
        .groupBy("entity", "month", "format", "cutoff")
        .agg(F.count("*").alias("n"), F.sum("usage_ratio").alias("total"))
    )
    month = Window.partitionBy("entity", "month")
    shares = groups.select(
        "*",
        (F.col("total") / F.col("n")).alias("level"),
        (F.col("n") / F.sum("n").over(month)).alias("share"),
    )
    group = Window.partitionBy("entity", "format", "cutoff").orderBy("month")
    in_both = F.lag("month").over(group) == F.col("month") - 1
    change = (F.col("level") - F.lag("level").over(group)) * (F.col("share") + F.lag("share").over(group)) / 2
    months = (
        shares.withColumn("change", F.when(in_both, change))
        .groupBy("entity", "month")
        .agg(
            (F.sum("total") / F.sum("n")).alias("ratio"),
            F.sum("change").alias("change"),
            F.count("change").alias("n_shared"),
        )
    )
    entity = Window.partitionBy("entity").orderBy("month")
    return (
        months.withColumn("previous_ratio", F.when(F.lag("month").over(entity) == F.col("month") - 1, F.lag("ratio").over(entity)))
        .where("previous_ratio IS NOT NULL")
        .select(
            "entity",
            month_to_period("month").alias("period"),
            "previous_ratio",
            "ratio",
            (F.col("previous_ratio") + F.col("change")).alias("like_for_like_ratio"),
            "n_shared",
        )
    )

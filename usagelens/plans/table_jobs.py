"""Jobs that keep tables derived from the usage table: its clean form and the monthly summary."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators import cleaning
from usagelens.plans.ingest_jobs import incremental_snapshot_load
from usagelens.sources.storage import shared_work_dir
from usagelens.sources.tables import read_usage_table, table_path
from usagelens.sources.usage_table import copy_usage_rows, named_periods, read_loaded_table
from usagelens.streaming.arrivals import read_output

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("ratio_sum", T.DoubleType()),
        T.StructField("n_ratios", T.LongType()),
        T.StructField("period", T.StringType()),
    ]
)


def clean_usage_table(
    spark: SparkSession, tables_dir: str, table: str | None = None, removed: str | None = None
) -> DataFrame:
    """Write the usage table in a form fit for analysis and return it.

    Repeated loads count once, name variants become one entity and nulls are
    cleaned (see :mod:`usagelens.operators.cleaning`). Rows without a count say
    nothing about usage: they are written to ``removed`` as they are.
    """
    run = shared_work_dir(spark, "clean_usage_table")
    table = table or posixpath.join(run, "usage")
    rows = cleaning.without_repeats(read_usage_table(spark, table_path(tables_dir, "usage_history")))
    rows.where("raw_count IS NULL").write.parquet(removed or posixpath.join(run, "removed"))
    copy_usage_rows(cleaning.merged_rows(rows.where("raw_count IS NOT NULL")), table)
    return read_loaded_table(spark, table)


def _read_summary(spark: SparkSession, path: str) -> DataFrame:
    return named_periods(read_output(spark, path, SUMMARY_SCHEMA))


def outdated_months(usage: DataFrame, summary: DataFrame) -> list[str]:
    """Periods whose rows in the usage table are not all in the summary. Counting
    by period reads no column of a table that is partitioned by it."""
    loaded = usage.groupBy("period").agg(F.count("*").alias("n"))
    known = summary.groupBy("period").agg(F.sum("n_rows").alias("known"))
    differing = loaded.join(known, "period", "left").where(~F.col("n").eqNullSafe(F.col("known")))
    return [r["period"] for r in differing.select("period").collect()]


def summarise_months(usage: DataFrame, periods: list[str], path: str) -> None:
    """Write the summary of some periods in place of what ``path`` holds of them."""
    found = usage.where(F.col("period").isin(periods)).groupBy("period", "entity").agg(
        F.count("*").alias("n_rows"),
        F.sum("raw_count").alias("total_count"),
        F.sum("usage_ratio").alias("ratio_sum"),
        F.count("usage_ratio").alias("n_ratios"),
    )
    (
        found.select(*SUMMARY_SCHEMA.fieldNames())
        .hint("rebalance", "period")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path)
    )


def refresh_monthly_usage(
    spark: SparkSession, tables_dir: str, table: str, summary: str | None = None
) -> DataFrame:
    """Load the new snapshot files into the usage table at ``table`` and bring
    its monthly summary up to date.

    Returns (period, entity, n_rows, total_count, mean_ratio, refreshed);
    ``refreshed`` marks the months that got new rows. Only these are read and
    rewritten. A month is out of date when its rows in the table and in the
    summary differ in number, so a run that stopped after loading, or between
    two months, is made good by the next one.
    """
    summary = summary or table.rstrip("/") + "_monthly"
    usage = read_loaded_table(spark, table)
    if _read_summary(spark, summary).isEmpty():
        summarise_months(usage, outdated_months(usage, _read_summary(spark, summary)), summary)
    incremental_snapshot_load(spark, tables_dir, table)
    usage = read_loaded_table(spark, table)
    new = outdated_months(usage, _read_summary(spark, summary))
    if new:
        summarise_months(usage, new, summary)
    return _read_summary(spark, summary).select(
        "period",
        "entity",
        "n_rows",
        "total_count",
        F.try_divide("ratio_sum", "n_ratios").alias("mean_ratio"),
        F.col("period").isin(new).alias("refreshed"),
    )

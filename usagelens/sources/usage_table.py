"""Writing the usage table: a Parquet folder partitioned by period.

Appends keep every earlier row (loading a file twice doubles its rows);
replacing rewrites only the period partitions that hold the replaced files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.schema import USAGE_COLUMNS
from usagelens.sources.tables import read_usage_table

# Snapshot files whose rows one task brings together in one file of the table.
SNAPSHOTS_PER_FILE = 50

# Names of files or periods are sent to every executor up to this many; beyond
# it the usage rows are shuffled to them.
BROADCAST_VALUES = 1_000_000


def named_periods(table: DataFrame) -> DataFrame:
    """Rows read back from a table partitioned by period. A period is never
    null, but Parquet folders store the empty one (of a file name that begins
    with ``_``) as null: it becomes the empty text again."""
    return table.withColumn("period", F.coalesce("period", F.lit("")))


def read_loaded_table(spark: SparkSession, path: str) -> DataFrame:
    """Open a usage table written by this library."""
    return named_periods(read_usage_table(spark, path))


def copy_usage_rows(rows: DataFrame, table: str) -> None:
    """Write usage rows as a new period-partitioned table, rebalanced on the
    period so each partition gets a few well-sized files."""
    (
        rows.select(*USAGE_COLUMNS)
        .hint("rebalance", "period")
        .write.mode("errorifexists")
        .partitionBy("period")
        .parquet(table)
    )


def append_usage_rows(rows: DataFrame, table: str) -> None:
    """Append usage rows to the table, partitioned by period.

    Rows are brought together by period and groups of about SNAPSHOTS_PER_FILE
    snapshot files, so a period is written by as many tasks as its size asks for,
    and one task writes all rows of a snapshot file into one file
    (``maxRecordsPerFile`` is pinned to 0, no limit). The commit makes each task's files visible whole, so after a
    stop every snapshot's rows are either all in the table or absent.
    """
    files = rows.select("period", "source_file").distinct().groupBy("period").agg(F.count("*").alias("n"))
    groups = files.select("period", F.ceil(F.col("n") / SNAPSHOTS_PER_FILE).alias("groups"))
    (
        rows.join(groups, "period")
        .repartition("period", F.pmod(F.xxhash64("source_file"), F.col("groups")))
        .select(*USAGE_COLUMNS)
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("period")
        .parquet(table)
    )


def replace_partitions(rows: DataFrame, table: str, columns: tuple[str, ...] = USAGE_COLUMNS) -> None:
    """Overwrite exactly the period partitions present in ``rows``.

    Dynamic partition overwrite stages the new partitions and swaps them in
    when the job commits, after every task has read its input, so ``rows`` may
    come from the table itself; partitions absent from ``rows`` are not touched.
    Rows are rebalanced on the period first, so each rewritten partition gets
    a few well-sized files rather than one per task.
    """
    (
        rows.select(*columns)
        .hint("rebalance", "period")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(table)
    )


def loaded_source_files(usage: DataFrame) -> DataFrame:
    """(source_file) of every file with rows in the table, once."""
    return usage.select("source_file").distinct()


def _rows_matching(usage: DataFrame, values: DataFrame, column: str, how: str) -> DataFrame:
    """Usage rows with (or without) their ``column`` among ``values``. Rows are wide
    and values short, so the rows stay where they are read unless there are very many values."""
    values = values.select(column)
    few = values.limit(BROADCAST_VALUES + 1).count() <= BROADCAST_VALUES
    return usage.join(F.broadcast(values) if few else values, column, how).select(*USAGE_COLUMNS)


def rows_of_files(usage: DataFrame, files: DataFrame, keep: bool) -> DataFrame:
    """Rows whose source_file is (``keep``) or is not in ``files``."""
    return _rows_matching(usage, files, "source_file", "left_semi" if keep else "left_anti")


def rows_of_periods(usage: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows whose period is in ``periods``."""
    return _rows_matching(usage, periods, "period", "left_semi")


def period_values(rows: DataFrame) -> DataFrame:
    """(period) values present in rows, once."""
    return rows.select(F.col("period")).distinct()

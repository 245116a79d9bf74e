"""How the usage table and the intake folder match, month by month and file by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import month_index, month_to_period
from usagelens.schema import FACETS, USAGE_COLUMNS

# YYYY-MM_<format>-<cutoff>-<token>.json; the format may hold anything.
_NAME = r"(?s)^([0-9]{4}-(?:0[1-9]|1[0-2]))_(.+)-([0-9]+)-([^-]+)\.json\z"


def named_files(files: DataFrame) -> DataFrame:
    """(format, cutoff, month) of the file names that tell all three, with the other columns."""
    parts = [F.regexp_extract("source_file", _NAME, i) for i in (1, 2, 3)]
    return files.where(F.col("source_file").rlike(_NAME)).select(
        "*", parts[1].alias("format"), parts[2].alias("cutoff"), month_index(parts[0]).alias("month")
    )


def missing_snapshots(loaded: DataFrame, intake_status: DataFrame) -> DataFrame:
    """(format, cutoff, period, waiting): months without a loaded file.

    ``loaded`` has the ``source_file`` values of the usage table and
    ``intake_status`` the ``source_file`` and ``n_rows`` of the intake's files.
    Each format and cutoff is expected from the first to the last month for
    which either side has a file. ``waiting`` tells whether the intake has a
    file of that month that loads rows.
    """
    known = named_files(loaded.select("source_file").distinct()).withColumn("n_rows", F.lit(None).cast("bigint"))
    waiting = named_files(intake_status.select("source_file", "n_rows"))
    columns = ["format", "cutoff", "month", "n_rows"]
    both = known.select(*columns, F.lit(True).alias("is_loaded")).unionByName(
        waiting.select(*columns, F.lit(False).alias("is_loaded"))
    )
    months = both.groupBy("format", "cutoff", "month").agg(
        F.max("is_loaded").alias("is_loaded"), F.coalesce(F.max(F.col("n_rows") > 0), F.lit(False)).alias("waiting")
    )
    spans = months.groupBy("format", "cutoff").agg(F.sequence(F.min("month"), F.max("month")).alias("span"))
    wanted = spans.select("format", "cutoff", F.explode("span").alias("month"))
    return (
        wanted.join(months, ["format", "cutoff", "month"], "left")
        .where(~F.coalesce("is_loaded", F.lit(False)))
        .select("format", "cutoff", month_to_period("month").alias("period"), F.coalesce("waiting", F.lit(False)).alias("waiting"))
    )


def _row_hash() -> Column:
    """Hash of a usage row; maps count by their entries in any order, and null differs from empty."""
    values = [F.array_sort(F.map_entries(c)) if c in FACETS else F.col(c) for c in USAGE_COLUMNS]
    return F.xxhash64(*values, *(F.col(c).isNull() for c in USAGE_COLUMNS))


def reconcile_usage_table(usage: DataFrame, eligible: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """Per file name, how the table's rows differ from those the intake would load.

    ``eligible`` has the ``source_file`` of every snapshot file of the intake
    and ``intake_rows`` the usage rows they load. Returns (source_file,
    in_table, in_intake, n_table, n_intake, n_missing, n_extra, n_changed): the
    entities on each side, on the intake side only, in the table only, and on
    both with different sets of rows. Repeated loads make no difference.
    """

    def side(rows: DataFrame, in_table: bool) -> DataFrame:
        return rows.select("source_file", "entity", _row_hash().alias("h"), F.lit(in_table).alias("t"), F.lit(not in_table).alias("i"))

    entities = (
        side(usage, True)
        .unionByName(side(intake_rows, False))
        .groupBy("source_file", "entity", "h")
        .agg(F.max("t").alias("t"), F.max("i").alias("i"))
        .groupBy("source_file", "entity")
        .agg(F.max("t").alias("t"), F.max("i").alias("i"), F.min(F.col("t") & F.col("i")).alias("same"))
    )
    # A file without rows still has its line.
    names = eligible.select("source_file").distinct().select(
        "source_file", F.lit(None).cast("string").alias("entity"), F.lit(False).alias("t"), F.lit(False).alias("i"), F.lit(True).alias("same"), F.lit(True).alias("listed")
    )
    t, i = F.col("t"), F.col("i")
    return (
        entities.withColumn("listed", F.lit(False))
        .unionByName(names)
        .groupBy("source_file")
        .agg(
            F.max("t").alias("in_table"),
            F.max("listed").alias("in_intake"),
            F.count_if(t).alias("n_table"),
            F.count_if(i).alias("n_intake"),
            F.count_if(i & ~t).alias("n_missing"),
            F.count_if(t & ~i).alias("n_extra"),
            F.count_if(t & i & ~F.col("same")).alias("n_changed"),
        )
    )

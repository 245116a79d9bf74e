"""Checks of the usage table: repeated loads, name variants, broken links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import fold_name, is_valid_period, normalize_move_key
from usagelens.schema import USAGE_COLUMNS


def usage_table_checks(usage: DataFrame) -> DataFrame:
    """One row per source file: rows, distinct entities, extra (repeated) rows,
    null ratios, null counts, distinct periods and whether every period of
    the file is a YYYY-MM month."""
    return usage.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("entity").alias("n_entities"),
        (F.count(F.lit(1)) - F.count_distinct("entity")).alias("n_extra_rows"),
        F.count_if(F.col("usage_ratio").isNull()).alias("n_null_ratio"),
        F.count_if(F.col("raw_count").isNull()).alias("n_null_count"),
        F.count_distinct("period").alias("n_periods"),
        F.bool_and(is_valid_period("period")).alias("valid_period"),
    )


def drop_double_loads(usage: DataFrame) -> DataFrame:
    """One row per (source_file, entity) with ``n_copies``, the number of rows
    sharing that pair; the other columns come from one of those rows, which
    after a repeated load is their common value.

    ``any_value`` and ``count`` are partial aggregates: a file loaded many
    times never gathers its copies in one task before the shuffle.
    """
    others = [c for c in USAGE_COLUMNS if c not in ("source_file", "entity")]
    agg = usage.groupBy("source_file", "entity").agg(
        F.any_value(F.struct(*others)).alias("_row"), F.count(F.lit(1)).alias("n_copies")
    )
    return agg.select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in USAGE_COLUMNS], "n_copies")


def entity_name_variants(usage: DataFrame) -> DataFrame:
    """(folded, entity, n_rows) for entity names whose folded form (NFC,
    trimmed, case-folded) equals that of another distinct name. Folding
    runs once per distinct name, after the aggregation."""
    names = usage.groupBy("entity").agg(F.count(F.lit(1)).alias("n_rows"))
    folded = names.withColumn("folded", fold_name("entity"))
    w = Window.partitionBy("folded")
    return (
        folded.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") > 1)
        .select("folded", "entity", "n_rows")
    )


def move_key_variants(usage: DataFrame) -> DataFrame:
    """(normalized, move, n_entries) for stored move keys that normalise
    (lower-case, spaces and hyphens removed) to the same key as another."""
    keys = (
        usage.select(F.explode(F.map_keys("moves")).alias("move"))
        .groupBy("move")
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .withColumn("normalized", normalize_move_key("move"))
    )
    w = Window.partitionBy("normalized")
    return (
        keys.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") > 1)
        .select("normalized", "move", "n_entries")
    )


def teammate_reciprocity(usage: DataFrame) -> DataFrame:
    """(source_file, entity, teammate, reason) for broken teammate links within
    a file: 'no_row' when the file has no row of the teammate, 'not_listed'
    when it has rows of the teammate but none lists the entity back.

    Links are grouped once per file and unordered pair, which tells for each
    direction whether it is listed; one join with the names present in each
    file then separates missing rows from missing links back.
    """
    links = usage.select("source_file", F.col("entity").alias("a"), F.explode(F.map_keys("teammates")).alias("b")).where(
        F.col("a") != F.col("b")
    )
    ordered = links.select("source_file", "a", F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"))
    pairs = ordered.groupBy("source_file", "x", "y").agg(
        F.max(F.col("a") == F.col("x")).alias("xy"), F.max(F.col("a") == F.col("y")).alias("yx")
    )
    reciprocated = F.col("xy") & F.col("yx")
    directed = pairs.select(
        "source_file",
        F.inline(
            F.array(
                F.struct(F.col("x").alias("entity"), F.col("y").alias("teammate"), F.col("xy").alias("listed"), reciprocated.alias("back")),
                F.struct(F.col("y").alias("entity"), F.col("x").alias("teammate"), F.col("yx").alias("listed"), reciprocated.alias("back")),
            )
        ),
    ).where("listed")
    present = usage.select("source_file", F.col("entity").alias("teammate")).distinct().withColumn("present", F.lit(True))
    checked = directed.join(present, ["source_file", "teammate"], "left")
    reason = F.when(F.col("present").isNull(), F.lit("no_row")).when(~F.col("back"), F.lit("not_listed"))
    return (
        checked.select("source_file", "entity", "teammate", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )

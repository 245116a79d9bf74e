"""The building blocks of the queries, each runnable on a folder of tables.

These jobs expose one operator at a time over the whole tables: the filters,
map explosions and column functions the rankings are made of, and the steps
of snapshot loading (header, entity explosion, flattening, ratio, period,
lineage). They are useful to inspect what each step produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions import (
    nature_from_spread,
    normalize_move_key,
    period_from_path,
    period_to_date,
    ratio_to_percent,
)
from usagelens.operators import facets, usage
from usagelens.plans import defaults
from usagelens.plans.usage_jobs import DEFAULT_END_PERIOD, DEFAULT_START_PERIOD
from usagelens.schema import BATTLES_FIELD
from usagelens.sources import intake, snapshots
from usagelens.sources.tables import read_landing, read_usage


def _snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.eligible_files(read_landing(spark, tables_dir))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = snapshots.parse_documents(_snapshot_files(spark, tables_dir), with_status=False)
    return parsed.select("source_file", "period", F.posexplode("docs").alias("doc_index", "doc")).where(
        F.col("doc").isNotNull()
    )


def snapshot_battle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, doc_index, battles): each document's header battle count."""
    return _documents(spark, tables_dir).select(
        "source_file",
        F.col("doc_index").cast("int").alias("doc_index"),
        F.col("doc").getField("info").getField(BATTLES_FIELD).alias("battles"),
    )


def snapshot_explode_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, doc_index, entity, stats): one row per entity entry."""
    entries = _documents(spark, tables_dir).select(
        "source_file",
        F.col("doc_index").cast("int").alias("doc_index"),
        F.explode(F.col("doc").getField("data")).alias("entity", "text"),
    )
    return entries.select("source_file", "doc_index", "entity", snapshots.entry_fields(F.col("text")).alias("stats"))


def snapshot_flatten_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded usage rows: entries flattened to the usage-table columns."""
    return snapshots.snapshot_rows(_snapshot_files(spark, tables_dir))


def usage_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, entity, raw_count, usage_ratio) of the loaded rows: raw
    count over the document's own battle count."""
    return snapshot_flatten_stats(spark, tables_dir).select("source_file", "entity", "raw_count", "usage_ratio")


def period_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, period) of every snapshot file."""
    files = _snapshot_files(spark, tables_dir)
    return files.select("source_file", period_from_path("source_file").alias("period"))


def source_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, n_rows): loaded rows per source file."""
    return snapshot_flatten_stats(spark, tables_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def filter_entity(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """Rows of one entity (default: the most used), exact match."""
    u = read_usage(spark, tables_dir)
    return facets.for_entity(u, entity if entity is not None else defaults.most_used_entity(u))


def filter_period_range(
    spark: SparkSession,
    tables_dir: str,
    start_period: str | None = DEFAULT_START_PERIOD,
    end_period: str | None = DEFAULT_END_PERIOD,
) -> DataFrame:
    """Rows whose period lies in a string range, both ends inclusive."""
    return usage.in_period_range(read_usage(spark, tables_dir), start_period, end_period)


def filter_move(spark: SparkSession, tables_dir: str, move: str | None = None) -> DataFrame:
    """(period, entity, weight) of every moves entry whose stored key equals
    the normalised move name (default: the heaviest stored move)."""
    u = read_usage(spark, tables_dir)
    return facets.matching_move(u, move if move is not None else defaults.heaviest_move(u))


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(period, item, weight): one row per items entry."""
    return facets.explode_facet(read_usage(spark, tables_dir), "items", "item")


def explode_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(period, move, weight): one row per moves entry."""
    return facets.explode_facet(read_usage(spark, tables_dir), "moves", "move")


def explode_teammates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(period, teammate, weight): one row per teammates entry."""
    return facets.explode_facet(read_usage(spark, tables_dir), "teammates", "teammate")


def explode_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(spread, weight): one row per spreads entry."""
    return facets.explode_facet(read_usage(spark, tables_dir), "spreads", "spread", keep=())


def normalize_move_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(move, normalized): every distinct stored move key and its normalised form."""
    keys = read_usage(spark, tables_dir).select(F.explode(F.map_keys("moves")).alias("move")).distinct()
    return keys.select("move", normalize_move_key("move").alias("normalized"))


def nature_from_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(spread, nature): every distinct spread key and its nature."""
    keys = read_usage(spark, tables_dir).select(F.explode(F.map_keys("spreads")).alias("spread")).distinct()
    return keys.select("spread", nature_from_spread("spread").alias("nature"))


def ratio_to_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, entity, usage_ratio, usage_pct) of every row."""
    return read_usage(spark, tables_dir).select(
        "source_file", "entity", "usage_ratio", ratio_to_percent("usage_ratio").alias("usage_pct")
    )


def period_to_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(period, period_start): every distinct period and its first day (null
    when malformed)."""
    periods = read_usage(spark, tables_dir).select("period").distinct()
    return periods.select("period", period_to_date("period").alias("period_start"))


_VALID = "regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')"

FILTER_PERIOD_RANGE_SQL = f"""
SELECT * FROM usage_history WHERE period BETWEEN '{DEFAULT_START_PERIOD}' AND '{DEFAULT_END_PERIOD}'
"""
FILTER_ENTITY_SQL = """
SELECT * FROM usage_history WHERE entity = (SELECT entity FROM usage_history GROUP BY entity
                                           ORDER BY sum(raw_count) DESC NULLS LAST, entity LIMIT 1)
"""
EXPLODE_ITEMS_SQL = "SELECT period, e.key AS item, e.value AS weight FROM (SELECT period, unnest(map_entries(items)) AS e FROM usage_history)"
EXPLODE_MOVES_SQL = "SELECT period, e.key AS move, e.value AS weight FROM (SELECT period, unnest(map_entries(moves)) AS e FROM usage_history)"
EXPLODE_TEAMMATES_SQL = (
    "SELECT period, e.key AS teammate, e.value AS weight "
    "FROM (SELECT period, unnest(map_entries(teammates)) AS e FROM usage_history)"
)
EXPLODE_SPREADS_SQL = "SELECT e.key AS spread, e.value AS weight FROM (SELECT unnest(map_entries(spreads)) AS e FROM usage_history)"
NORMALIZE_MOVE_KEY_SQL = """
SELECT move, replace(replace(lower(move), ' ', ''), '-', '') AS normalized
FROM (SELECT DISTINCT unnest(map_keys(moves)) AS move FROM usage_history)
"""
NATURE_FROM_SPREAD_SQL = """
SELECT spread, split_part(spread, ':', 1) AS nature
FROM (SELECT DISTINCT unnest(map_keys(spreads)) AS spread FROM usage_history)
"""
RATIO_TO_PERCENT_SQL = "SELECT source_file, entity, usage_ratio, usage_ratio / 2 * 100 AS usage_pct FROM usage_history"
PERIOD_TO_DATE_SQL = f"""
SELECT period, CASE WHEN {_VALID} THEN CAST(period || '-01' AS DATE) END AS period_start
FROM (SELECT DISTINCT period FROM usage_history)
"""

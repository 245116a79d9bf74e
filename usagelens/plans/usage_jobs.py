"""Jobs over the usage table of a folder of tables.

Each job reads ``usage_history.parquet`` from ``tables_dir`` with its declared
schema and returns a lazy DataFrame. Subject parameters (an entity, a move)
default to the most used one, see :mod:`usagelens.plans.defaults`.

The ``*_SQL`` constants state what the matching job returns, as DuckDB SQL
over the same tables registered as views under their names; the tests
compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagelens.operators import approx, communities, facets, formats, quality, teammates, timeseries, usage
from usagelens.plans import defaults
from usagelens.sources.storage import shared_work_dir
from usagelens.sources.tables import read_table, read_usage
from usagelens.sources.usage_table import named_periods
from usagelens.schema import USAGE_SCHEMA

# The default period range of monthly series and range queries: November
# 2014 to October 2025, the span the usage statistics cover.
DEFAULT_START_PERIOD = "2014-11"
DEFAULT_END_PERIOD = "2025-10"

# DuckDB fragments shared by the expected-result SQL below.
_MOST_USED_ENTITY = (
    "(SELECT entity FROM usage_history GROUP BY entity "
    "ORDER BY sum(raw_count) DESC NULLS LAST, entity LIMIT 1)"
)
_HEAVIEST_MOVE = (
    "(SELECT e.key FROM (SELECT unnest(map_entries(moves)) AS e FROM usage_history) "
    "GROUP BY e.key ORDER BY sum(e.value) DESC NULLS LAST, e.key LIMIT 1)"
)
_VALID = "regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')"


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_usage(spark, tables_dir)


def _entity(u: DataFrame, entity: str | None) -> str:
    return entity if entity is not None else defaults.most_used_entity(u)


def _move(u: DataFrame, move: str | None) -> str:
    return move if move is not None else defaults.heaviest_move(u)


# -- the table itself ---------------------------------------------------------

READ_USAGE_TABLE_SQL = "SELECT * FROM usage_history"


def read_usage_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the usage table with its declared schema."""
    return _usage(spark, tables_dir)


ROWS_PER_PERIOD_SQL = "SELECT period, count(*) AS n_rows FROM usage_history GROUP BY period ORDER BY period"


def rows_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per period, oldest first."""
    return usage.rows_per_period(_usage(spark, tables_dir))


DISTINCT_ENTITY_COUNT_SQL = "SELECT count(DISTINCT entity) AS n_entities FROM usage_history"


def distinct_entity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct entity names."""
    return usage.distinct_entity_count(_usage(spark, tables_dir))


PERIOD_SUMMARY_SQL = """
SELECT period, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
       count(DISTINCT entity) AS n_entities, CAST(sum(raw_count) AS BIGINT) AS total_count,
       avg(usage_ratio) AS mean_ratio
FROM usage_history GROUP BY period ORDER BY period
"""


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows, entities, summed counts and mean ratio per period."""
    return usage.period_summary(_usage(spark, tables_dir))


ENTITY_FIRST_LAST_SEEN_SQL = f"""
SELECT entity, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT CASE WHEN {_VALID} THEN period END) AS n_periods,
       min(CASE WHEN {_VALID} THEN period END) AS first_period,
       max(CASE WHEN {_VALID} THEN period END) AS last_period
FROM usage_history GROUP BY entity
"""


def entity_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each entity was first and last seen, in how many periods and files."""
    return usage.entity_first_last_seen(_usage(spark, tables_dir))


# -- usage rankings -----------------------------------------------------------

MEAN_USAGE_SQL = """
SELECT entity, avg(usage_ratio) AS mean_ratio FROM usage_history
GROUP BY entity ORDER BY mean_ratio DESC NULLS LAST, entity
"""


def mean_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities by unweighted mean usage ratio."""
    return usage.mean_usage(_usage(spark, tables_dir))


MEAN_USAGE_IN_RANGE_SQL = f"""
SELECT entity, avg(usage_ratio) AS mean_ratio FROM usage_history
WHERE period BETWEEN '{DEFAULT_START_PERIOD}' AND '{DEFAULT_END_PERIOD}'
GROUP BY entity ORDER BY mean_ratio DESC NULLS LAST, entity
"""


def mean_usage_in_range(
    spark: SparkSession,
    tables_dir: str,
    start_period: str | None = DEFAULT_START_PERIOD,
    end_period: str | None = DEFAULT_END_PERIOD,
) -> DataFrame:
    """Entities by mean usage ratio within a range of periods."""
    return usage.mean_usage_in_range(_usage(spark, tables_dir), start_period, end_period)


TOTAL_USAGE_SQL = """
SELECT entity, CAST(sum(raw_count) AS BIGINT) AS total_count FROM usage_history
GROUP BY entity ORDER BY total_count DESC NULLS LAST, entity
"""


def total_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities by summed raw count."""
    return usage.total_usage(_usage(spark, tables_dir))


TOTAL_USAGE_IN_RANGE_SQL = f"""
SELECT entity, CAST(sum(raw_count) AS BIGINT) AS total_count FROM usage_history
WHERE period BETWEEN '{DEFAULT_START_PERIOD}' AND '{DEFAULT_END_PERIOD}'
GROUP BY entity ORDER BY total_count DESC NULLS LAST, entity
"""


def total_usage_in_range(
    spark: SparkSession,
    tables_dir: str,
    start_period: str | None = DEFAULT_START_PERIOD,
    end_period: str | None = DEFAULT_END_PERIOD,
) -> DataFrame:
    """Entities by summed raw count within a range of periods."""
    return usage.total_usage_in_range(_usage(spark, tables_dir), start_period, end_period)


TOP_USAGE_PCT_SQL = """
SELECT entity, avg(usage_ratio) / 2 * 100 AS usage_pct FROM usage_history
GROUP BY entity ORDER BY avg(usage_ratio) DESC NULLS LAST, entity LIMIT 20
"""


def top_usage_pct(spark: SparkSession, tables_dir: str, n: int = usage.DEFAULT_TOP_N) -> DataFrame:
    """The n entities with the highest mean usage, as a percentage of teams."""
    return usage.top_usage_pct(_usage(spark, tables_dir), n)


TOP_USAGE_PCT_IN_RANGE_SQL = f"""
SELECT entity, avg(usage_ratio) / 2 * 100 AS usage_pct FROM usage_history
WHERE period BETWEEN '{DEFAULT_START_PERIOD}' AND '{DEFAULT_END_PERIOD}'
GROUP BY entity ORDER BY avg(usage_ratio) DESC NULLS LAST, entity LIMIT 20
"""


def top_usage_pct_in_range(
    spark: SparkSession,
    tables_dir: str,
    start_period: str | None = DEFAULT_START_PERIOD,
    end_period: str | None = DEFAULT_END_PERIOD,
    n: int = usage.DEFAULT_TOP_N,
) -> DataFrame:
    """The n entities with the highest mean usage percentage within a range."""
    return usage.top_usage_pct_in_range(_usage(spark, tables_dir), start_period, end_period, n)


METAGAME_CONCENTRATION_SQL = """
WITH c AS (
  SELECT period, entity, sum(raw_count) AS cnt FROM usage_history
  GROUP BY period, entity HAVING sum(raw_count) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY cnt DESC, entity) AS rk,
         sum(cnt) OVER (PARTITION BY period) AS tot FROM c
)
SELECT period, count(*) AS n_entities, CAST(any_value(tot) AS BIGINT) AS total_count,
       CASE WHEN any_value(tot) = 0 THEN NULL
            ELSE sum(CAST(cnt AS DOUBLE) * cnt) / (CAST(any_value(tot) AS DOUBLE) * any_value(tot)) END AS hhi,
       CASE WHEN any_value(tot) = 0 THEN NULL
            ELSE CAST(sum(CASE WHEN rk <= 10 THEN cnt END) AS DOUBLE) / any_value(tot) END AS top10_share
FROM r GROUP BY period
"""


def metagame_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity count, top-ten share and Herfindahl index per period."""
    return usage.metagame_concentration(_usage(spark, tables_dir))


# -- one entity's facets ------------------------------------------------------


def _facet_sql(facet: str, key: str, limit: int | None = None) -> str:
    tail = f" LIMIT {limit}" if limit is not None else ""
    return f"""
SELECT e.key AS {key}, sum(e.value) AS total_weight
FROM (SELECT unnest(map_entries({facet})) AS e FROM usage_history WHERE entity = {_MOST_USED_ENTITY})
GROUP BY e.key ORDER BY total_weight DESC NULLS LAST, {key}{tail}
"""


TEAMMATE_TOTALS_SQL = _facet_sql("teammates", "teammate")
ITEM_TOTALS_SQL = _facet_sql("items", "item")
MOVE_TOTALS_SQL = _facet_sql("moves", "move")
SPREAD_TOTALS_SQL = _facet_sql("spreads", "spread")
ABILITY_TOTALS_SQL = _facet_sql("abilities", "ability")
TOP_TEAMMATES_SQL = _facet_sql("teammates", "teammate", facets.DEFAULT_TOP_KEYS)
TOP_ITEMS_SQL = _facet_sql("items", "item", facets.DEFAULT_TOP_KEYS)
TOP_MOVES_SQL = _facet_sql("moves", "move", facets.DEFAULT_TOP_KEYS)
NATURE_TOTALS_SQL = f"""
SELECT split_part(e.key, ':', 1) AS nature, sum(e.value) AS total_weight
FROM (SELECT unnest(map_entries(spreads)) AS e FROM usage_history WHERE entity = {_MOST_USED_ENTITY})
GROUP BY nature ORDER BY total_weight DESC NULLS LAST, nature
"""


def teammate_totals(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """One entity's teammates by summed weight."""
    u = _usage(spark, tables_dir)
    return facets.facet_totals(u, _entity(u, entity), "teammates", "teammate")


def item_totals(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """One entity's items by summed weight."""
    u = _usage(spark, tables_dir)
    return facets.facet_totals(u, _entity(u, entity), "items", "item")


def move_totals(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """One entity's moves by summed weight, stored keys as they are."""
    u = _usage(spark, tables_dir)
    return facets.facet_totals(u, _entity(u, entity), "moves", "move")


def spread_totals(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """One entity's full spread strings by summed weight."""
    u = _usage(spark, tables_dir)
    return facets.facet_totals(u, _entity(u, entity), "spreads", "spread")


def ability_totals(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """One entity's abilities by summed weight."""
    u = _usage(spark, tables_dir)
    return facets.facet_totals(u, _entity(u, entity), "abilities", "ability")


def nature_totals(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """One entity's natures, taken from its spread keys, by summed weight."""
    u = _usage(spark, tables_dir)
    return facets.nature_totals(u, _entity(u, entity))


def top_teammates(
    spark: SparkSession, tables_dir: str, entity: str | None = None, n: int = facets.DEFAULT_TOP_KEYS
) -> DataFrame:
    """The n heaviest teammates of one entity."""
    u = _usage(spark, tables_dir)
    return facets.top_facet_keys(u, _entity(u, entity), "teammates", "teammate", n)


def top_items(
    spark: SparkSession, tables_dir: str, entity: str | None = None, n: int = facets.DEFAULT_TOP_KEYS
) -> DataFrame:
    """The n heaviest items of one entity."""
    u = _usage(spark, tables_dir)
    return facets.top_facet_keys(u, _entity(u, entity), "items", "item", n)


def top_moves(
    spark: SparkSession, tables_dir: str, entity: str | None = None, n: int = facets.DEFAULT_TOP_KEYS
) -> DataFrame:
    """The n heaviest moves of one entity."""
    u = _usage(spark, tables_dir)
    return facets.top_facet_keys(u, _entity(u, entity), "moves", "move", n)


ITEM_SHARE_SERIES_SQL = f"""
WITH w AS (
  SELECT period, e.key AS item, sum(e.value) AS weight
  FROM (SELECT period, unnest(map_entries(items)) AS e FROM usage_history
        WHERE entity = {_MOST_USED_ENTITY})
  GROUP BY period, e.key
)
SELECT period, item, weight,
       CASE WHEN sum(weight) OVER (PARTITION BY period) = 0 THEN NULL
            ELSE weight / sum(weight) OVER (PARTITION BY period) END AS share
FROM w ORDER BY period, weight DESC NULLS LAST, item
"""


def item_share_series(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """Month by month, each item's share of one entity's item weight."""
    u = _usage(spark, tables_dir)
    return facets.item_share_series(u, _entity(u, entity))


# -- moves ----------------------------------------------------------------------

MOVE_HISTORY_SQL = f"""
SELECT period, sum(e.value) AS total_weight
FROM (SELECT period, unnest(map_entries(moves)) AS e FROM usage_history)
WHERE e.key = {_HEAVIEST_MOVE}
GROUP BY period ORDER BY period
"""


def move_history(spark: SparkSession, tables_dir: str, move: str | None = None) -> DataFrame:
    """One move's summed weight per period across all entities, oldest first."""
    u = _usage(spark, tables_dir)
    return facets.move_history(u, _move(u, move))


MOVE_HISTORY_SERIES_SQL = f"""
SELECT period,
       CASE WHEN {_VALID} THEN CAST(period || '-01' AS DATE) END AS period_start,
       sum(e.value) AS total_weight
FROM (SELECT period, unnest(map_entries(moves)) AS e FROM usage_history)
WHERE e.key = {_HEAVIEST_MOVE}
GROUP BY period ORDER BY period_start NULLS LAST, period
"""


def move_history_series(spark: SparkSession, tables_dir: str, move: str | None = None) -> DataFrame:
    """One move's summed weight per month on a date axis."""
    u = _usage(spark, tables_dir)
    return timeseries.move_history_series(u, _move(u, move))


MOVE_USERS_SQL = f"""
SELECT entity, sum(e.value) AS total_weight
FROM (SELECT entity, unnest(map_entries(moves)) AS e FROM usage_history)
WHERE e.key = {_HEAVIEST_MOVE}
GROUP BY entity ORDER BY total_weight DESC NULLS LAST, entity
"""


def move_users(spark: SparkSession, tables_dir: str, move: str | None = None) -> DataFrame:
    """Entities by their summed weight of one move."""
    u = _usage(spark, tables_dir)
    return facets.move_users(u, _move(u, move))


ALL_MOVE_HISTORIES_SQL = """
SELECT e.key AS move, period, sum(e.value) AS total_weight, count(DISTINCT entity) AS n_entities
FROM (SELECT period, entity, unnest(map_entries(moves)) AS e FROM usage_history)
GROUP BY e.key, period
"""


def all_move_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed weight and number of users of every move key in every period."""
    return facets.all_move_histories(_usage(spark, tables_dir))


MOVE_KEY_VARIANTS_SQL = """
WITH k AS (
  SELECT e.key AS move, count(*) AS n_entries
  FROM (SELECT unnest(map_entries(moves)) AS e FROM usage_history) GROUP BY e.key
), n AS (SELECT *, replace(replace(lower(move), ' ', ''), '-', '') AS normalized FROM k)
SELECT normalized, move, n_entries FROM n
WHERE normalized IN (SELECT normalized FROM n GROUP BY normalized HAVING count(*) > 1)
"""


def move_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored move keys that normalise to the same key as another."""
    return quality.move_key_variants(_usage(spark, tables_dir))


# -- all entities' facets -------------------------------------------------------

_LONG_ENTRIES = " UNION ALL ".join(
    f"SELECT source_file, period, entity, '{f}' AS facet, unnest(map_entries({f})) AS e FROM usage_history"
    for f in ("abilities", "items", "moves", "teammates", "natures", "spreads")
)

FACET_LONG_VIEW_SQL = f"""
SELECT source_file, period, entity, facet, e.key AS key, e.value AS weight FROM ({_LONG_ENTRIES})
"""

ALL_ENTITY_FACET_TOTALS_SQL = f"""
WITH e AS (
  SELECT entity, facet, e.key AS key, e.value AS weight FROM ({_LONG_ENTRIES})
  UNION ALL
  SELECT entity, 'spread_natures', split_part(e.key, ':', 1), e.value
  FROM (SELECT entity, unnest(map_entries(spreads)) AS e FROM usage_history)
)
SELECT entity, facet, key, sum(weight) AS total_weight, count(*) AS n_entries
FROM e GROUP BY entity, facet, key
"""

TOP_KEYS_PER_ENTITY_FACET_SQL = f"""
WITH t AS (
  SELECT entity, facet, e.key AS key, sum(e.value) AS total_weight FROM ({_LONG_ENTRIES})
  GROUP BY entity, facet, e.key
), r AS (
  SELECT *, row_number() OVER (PARTITION BY entity, facet ORDER BY total_weight DESC NULLS LAST, key) AS rank
  FROM t
)
SELECT entity, facet, CAST(rank AS INTEGER) AS rank, key, total_weight FROM r WHERE rank <= 5
"""


def _write_and_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a result table and return it read back. A partitioned write is
    rebalanced on the partition column first, so adaptive execution sizes
    the files (splitting a large period, merging small ones) instead of
    every task writing a small file into every partition."""
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    found = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    return named_periods(found) if partition_by == "period" else found


def facet_long_view(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every facet map entry as a long row, partitioned by period, and
    return the written table."""
    long_rows = facets.facet_long_view(_usage(spark, tables_dir))
    return _write_and_read(long_rows, output or shared_work_dir(spark, "facet_long_view"), "period")


def all_entity_facet_totals(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the profile table (summed weight of every facet key of every
    entity, partitioned by facet) and return it."""
    totals = facets.all_entity_facet_totals(_usage(spark, tables_dir))
    return _write_and_read(totals, output or shared_work_dir(spark, "entity_facet_totals"), "facet")


def top_keys_per_entity_facet(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n heaviest keys of each facet of every entity."""
    return facets.top_keys_per_entity_facet(_usage(spark, tables_dir), n)


# -- monthly series -------------------------------------------------------------

MONTHLY_USAGE_RANKING_SQL = """
SELECT period, entity, avg(usage_ratio) AS mean_ratio,
       CAST(row_number() OVER (PARTITION BY period ORDER BY avg(usage_ratio) DESC NULLS LAST, entity) AS INTEGER) AS rank
FROM usage_history GROUP BY period, entity
"""

TOP_ENTITIES_PER_PERIOD_SQL = f"""
SELECT period, rank, entity, mean_ratio FROM ({MONTHLY_USAGE_RANKING_SQL}) WHERE rank <= 10
"""

RANK_CHANGE_MONTH_OVER_MONTH_SQL = f"""
WITH r AS ({MONTHLY_USAGE_RANKING_SQL})
SELECT c.period, c.entity, c.rank, p.rank AS prev_rank, p.rank - c.rank AS rank_change
FROM r c LEFT JOIN r p
  ON p.entity = c.entity
 AND p.period = strftime(CAST(c.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE regexp_full_match(c.period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
"""

CUMULATIVE_USAGE_TO_DATE_SQL = f"""
WITH m AS (
  SELECT entity, period, CAST(coalesce(sum(raw_count), 0) AS BIGINT) AS period_count
  FROM usage_history WHERE {_VALID} GROUP BY entity, period
)
SELECT entity, period, period_count,
       CAST(sum(period_count) OVER (PARTITION BY entity ORDER BY period
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_count
FROM m
"""

MOVING_AVERAGE_USAGE_SQL = f"""
WITH m AS (
  SELECT entity, period, avg(usage_ratio) AS period_ratio,
         CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) - 1 AS mi
  FROM usage_history WHERE {_VALID} GROUP BY entity, period
)
SELECT entity, period, period_ratio,
       avg(period_ratio) OVER (PARTITION BY entity ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3
FROM m
"""

NEW_ENTITIES_PER_PERIOD_SQL = f"""
SELECT min(period) AS period, entity FROM usage_history WHERE {_VALID} GROUP BY entity
"""

DROPPED_ENTITIES_PER_PERIOD_SQL = f"""
WITH p AS (SELECT DISTINCT period, entity FROM usage_history WHERE {_VALID}),
     n AS (SELECT strftime(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS period, entity FROM p)
SELECT period, entity FROM n
WHERE period IN (SELECT period FROM p)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.period = n.period AND p.entity = n.entity)
"""

USAGE_PRESENCE_GAPS_SQL = f"""
WITH a AS (
  SELECT entity, min(period) AS first_period, max(period) AS last_period,
         count(DISTINCT period) AS n_present
  FROM usage_history WHERE {_VALID} GROUP BY entity
), s AS (
  SELECT *, CAST((CAST(substr(last_period, 1, 4) AS INTEGER) * 12 + CAST(substr(last_period, 6, 2) AS INTEGER))
          - (CAST(substr(first_period, 1, 4) AS INTEGER) * 12 + CAST(substr(first_period, 6, 2) AS INTEGER)) + 1
          AS BIGINT) AS n_span FROM a
)
SELECT entity, first_period, last_period, n_present, n_span, n_span - n_present AS n_missing FROM s
"""

YEARLY_USAGE_ROLLUP_SQL = f"""
SELECT substr(period, 1, 4) AS year, entity, CAST(sum(raw_count) AS BIGINT) AS total_count, count(*) AS n_rows
FROM usage_history WHERE {_VALID} GROUP BY year, entity
UNION ALL
SELECT substr(period, 1, 4) AS year, NULL AS entity, CAST(sum(raw_count) AS BIGINT), count(*)
FROM usage_history WHERE {_VALID} GROUP BY year
"""

USAGE_SERIES_SQL_TEMPLATE = """
SELECT entity, period,
       CASE WHEN regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN CAST(period || '-01' AS DATE) END AS period_start,
       avg(usage_ratio) / 2 * 100 AS usage_pct
FROM usage_history
WHERE period BETWEEN '{start}' AND '{end}'
  AND entity IN (SELECT entity FROM usage_history GROUP BY entity
                 ORDER BY sum(raw_count) DESC NULLS LAST, entity LIMIT {k})
GROUP BY entity, period ORDER BY entity, period
"""

DEFAULT_SERIES_ENTITIES = 3
USAGE_SERIES_SQL = USAGE_SERIES_SQL_TEMPLATE.format(
    start=DEFAULT_START_PERIOD, end=DEFAULT_END_PERIOD, k=DEFAULT_SERIES_ENTITIES
)


def monthly_usage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities ranked within every period by mean usage ratio."""
    return timeseries.monthly_usage_ranking(_usage(spark, tables_dir))


def top_entities_per_period(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most used entities of every period."""
    return timeseries.top_entities_per_period(_usage(spark, tables_dir), n)


def rank_change_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's rank move against the previous calendar month."""
    return timeseries.rank_change_month_over_month(_usage(spark, tables_dir))


def cumulative_usage_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's monthly raw count and its running total."""
    return timeseries.cumulative_usage_to_date(_usage(spark, tables_dir))


def moving_average_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean ratio smoothed over three calendar months."""
    return timeseries.moving_average_usage(_usage(spark, tables_dir))


def new_entities_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities under the month they first appear."""
    return timeseries.new_entities_per_period(_usage(spark, tables_dir))


def dropped_entities_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities present the month before and absent in a month with data."""
    return timeseries.dropped_entities_per_period(_usage(spark, tables_dir))


def usage_presence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing inside each entity's active span."""
    return timeseries.usage_presence_gaps(_usage(spark, tables_dir))


def yearly_usage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw counts per year and entity, with a subtotal row per year."""
    return timeseries.yearly_usage_rollup(_usage(spark, tables_dir))


def usage_series(
    spark: SparkSession,
    tables_dir: str,
    entities: list[str] | None = None,
    start_period: str | None = DEFAULT_START_PERIOD,
    end_period: str | None = DEFAULT_END_PERIOD,
) -> DataFrame:
    """Monthly mean usage percentage of listed entities (default: the three
    most used) within a range, on a date axis."""
    u = _usage(spark, tables_dir)
    names = entities if entities is not None else defaults.most_used_entities(u, DEFAULT_SERIES_ENTITIES)
    return timeseries.usage_series(u, names, start_period, end_period)


RISING_FALLING_ENTITIES_SQL = f"""
WITH b AS (SELECT max(period) AS pb FROM usage_history WHERE {_VALID}),
     ab AS (SELECT strftime(CAST(pb || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS pa, pb FROM b),
     m AS (
  SELECT entity,
         avg(CASE WHEN period = (SELECT pa FROM ab) THEN usage_ratio END) AS ratio_a,
         avg(CASE WHEN period = (SELECT pb FROM ab) THEN usage_ratio END) AS ratio_b
  FROM usage_history GROUP BY entity
), c AS (SELECT *, ratio_b - ratio_a AS change FROM m WHERE ratio_a IS NOT NULL AND ratio_b IS NOT NULL)
SELECT * FROM (
  SELECT 'rising' AS direction, CAST(row_number() OVER (ORDER BY change DESC, entity) AS INTEGER) AS rank,
         entity, ratio_a, ratio_b, change FROM c WHERE change > 0
  UNION ALL
  SELECT 'falling', CAST(row_number() OVER (ORDER BY change ASC, entity) AS INTEGER),
         entity, ratio_a, ratio_b, change FROM c WHERE change < 0
) WHERE rank <= 10
"""


def rising_falling_entities(
    spark: SparkSession,
    tables_dir: str,
    period_a: str | None = None,
    period_b: str | None = None,
    n: int = 10,
) -> DataFrame:
    """Entities whose mean ratio rose or fell most between two periods
    (default: the latest valid month against the month before it)."""
    u = _usage(spark, tables_dir)
    if period_a is None or period_b is None:
        default_a, default_b = defaults.latest_month_pair(u)
        period_a = period_a if period_a is not None else default_a
        period_b = period_b if period_b is not None else default_b
    return timeseries.rising_falling_entities(u, period_a, period_b, n)


# -- checks of the table ----------------------------------------------------------

USAGE_TABLE_CHECKS_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(DISTINCT entity) AS n_entities,
       count(*) - count(DISTINCT entity) AS n_extra_rows,
       count(*) FILTER (WHERE usage_ratio IS NULL) AS n_null_ratio,
       count(*) FILTER (WHERE raw_count IS NULL) AS n_null_count,
       count(DISTINCT period) AS n_periods,
       bool_and({_VALID}) AS valid_period
FROM usage_history GROUP BY source_file
"""


def usage_table_checks(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the per-file check table and return it."""
    checks = quality.usage_table_checks(_usage(spark, tables_dir))
    return _write_and_read(checks, output or shared_work_dir(spark, "usage_table_checks"))


DROP_DOUBLE_LOADS_COUNTS_SQL = """
SELECT source_file, entity, count(*) AS n_copies FROM usage_history GROUP BY source_file, entity
"""


def drop_double_loads(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the de-duplicated usage table (one row per file and entity, with
    its number of copies), partitioned by period, and return it."""
    deduped = quality.drop_double_loads(_usage(spark, tables_dir))
    path = output or shared_work_dir(spark, "deduplicated_usage")
    deduped.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(path)
    schema = T.StructType(USAGE_SCHEMA.fields + [T.StructField("n_copies", T.LongType())])
    return named_periods(read_table(spark, path, schema).select(*deduped.columns))


ENTITY_NAME_VARIANTS_COUNTS_SQL = "SELECT entity, count(*) AS n_rows FROM usage_history GROUP BY entity"


def entity_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity names that differ only by case, outer white space or Unicode form."""
    return quality.entity_name_variants(_usage(spark, tables_dir))


TEAMMATE_RECIPROCITY_SQL = """
WITH l AS (
  SELECT DISTINCT source_file, entity, t AS teammate
  FROM (SELECT source_file, entity, unnest(map_keys(teammates)) AS t FROM usage_history)
  WHERE t <> entity
), p AS (SELECT DISTINCT source_file, entity FROM usage_history)
SELECT l.source_file, l.entity, l.teammate, 'no_row' AS reason FROM l
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.source_file = l.source_file AND p.entity = l.teammate)
UNION ALL
SELECT l.source_file, l.entity, l.teammate, 'not_listed' FROM l
WHERE EXISTS (SELECT 1 FROM p WHERE p.source_file = l.source_file AND p.entity = l.teammate)
  AND NOT EXISTS (SELECT 1 FROM l b WHERE b.source_file = l.source_file
                  AND b.entity = l.teammate AND b.teammate = l.entity)
"""


def teammate_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teammate links within a file that point nowhere or are not returned."""
    return quality.teammate_reciprocity(_usage(spark, tables_dir))


# -- teammate graph ---------------------------------------------------------------

_WEIGHTS = """
SELECT entity AS src, e.key AS dst, sum(e.value) AS weight
FROM (SELECT entity, unnest(map_entries(teammates)) AS e FROM usage_history)
WHERE e.key <> entity GROUP BY entity, e.key
"""

TEAMMATE_PAIR_TOTALS_SQL = f"""
WITH w AS ({_WEIGHTS})
SELECT least(src, dst) AS entity_a, greatest(src, dst) AS entity_b,
       sum(CASE WHEN src < dst THEN weight END) AS weight_ab,
       sum(CASE WHEN src > dst THEN weight END) AS weight_ba,
       coalesce(sum(CASE WHEN src < dst THEN weight END), 0) + coalesce(sum(CASE WHEN src > dst THEN weight END), 0)
         AS total_weight
FROM w GROUP BY entity_a, entity_b
HAVING sum(CASE WHEN src < dst THEN weight END) IS NOT NULL OR sum(CASE WHEN src > dst THEN weight END) IS NOT NULL
"""

MUTUAL_TOP_TEAMMATES_SQL = f"""
WITH w AS ({_WEIGHTS}),
t AS (
  SELECT src, dst, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) AS rk FROM w WHERE weight IS NOT NULL
  ) WHERE rk = 1
)
SELECT a.src AS entity_a, a.dst AS entity_b, a.weight AS weight_ab, b.weight AS weight_ba
FROM t a JOIN t b ON a.dst = b.src AND b.dst = a.src WHERE a.src < a.dst
"""

TEAMMATE_TRIANGLES_SQL = f"""
WITH w AS ({_WEIGHTS}),
e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM w WHERE weight >= 1.0)
SELECT x.a AS entity_a, x.b AS entity_b, y.b AS entity_c
FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b
"""


def teammate_pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric teammate weights for every pair of entities."""
    return teammates.teammate_pair_totals(_usage(spark, tables_dir))


def mutual_top_teammates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that are each other's top teammate."""
    return teammates.mutual_top_teammates(_usage(spark, tables_dir))


def teammate_graph_components(
    spark: SparkSession, tables_dir: str, min_weight: float = teammates.DEFAULT_MIN_WEIGHT
) -> DataFrame:
    """Connected communities of the teammate graph."""
    return teammates.teammate_graph_components(_usage(spark, tables_dir), min_weight)


def teammate_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of the teammate graph."""
    return teammates.teammate_pagerank(_usage(spark, tables_dir))


def teammate_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of entities that are mostly played with each other."""
    return communities.teammate_communities(_usage(spark, tables_dir))


def teammate_triangles(
    spark: SparkSession, tables_dir: str, min_weight: float = teammates.DEFAULT_MIN_WEIGHT
) -> DataFrame:
    """Trios of entities that are all pairwise teammates."""
    return teammates.teammate_triangles(_usage(spark, tables_dir), min_weight)


# -- approximate aggregates -------------------------------------------------------


def approx_distinct_entities_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct entities per period, within a few percent."""
    return approx.approx_distinct_entities_per_period(_usage(spark, tables_dir))


def approx_usage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the usage ratio per period."""
    return approx.approx_usage_quantiles(_usage(spark, tables_dir))


def approx_move_heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Moves carrying at least ``min_share`` of a period's move weight."""
    return approx.approx_move_heavy_hitters(_usage(spark, tables_dir), min_share)


# -- formats and rating cutoffs -----------------------------------------------------

_FORMAT = "nullif(regexp_extract(source_file, '^(?:[^_]*_)?([^-_]+)-([0-9]+)-', 1), '')"
_CUTOFF = "CAST(nullif(regexp_extract(source_file, '^(?:[^_]*_)?([^-_]+)-([0-9]+)-', 2), '') AS INTEGER)"

FORMAT_USAGE_RANKING_SQL = f"""
SELECT format, CAST(row_number() OVER (PARTITION BY format ORDER BY mean_ratio DESC NULLS LAST, entity) AS INTEGER) AS rank,
       entity, mean_ratio, total_count, n_files
FROM (
  SELECT {_FORMAT} AS format, entity, avg(usage_ratio) AS mean_ratio,
         CAST(sum(raw_count) AS BIGINT) AS total_count, count(DISTINCT source_file) AS n_files
  FROM usage_history WHERE {_FORMAT} IS NOT NULL GROUP BY 1, 2
)
"""

CUTOFF_USAGE_COMPARISON_SQL = f"""
SELECT period, {_FORMAT} AS format, {_CUTOFF} AS cutoff, avg(usage_ratio) AS mean_ratio,
       count(DISTINCT source_file) AS n_files
FROM usage_history
WHERE entity = {_MOST_USED_ENTITY} AND {_FORMAT} IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def format_usage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities ranked within each game format by mean usage ratio."""
    return formats.format_usage_ranking(_usage(spark, tables_dir))


def cutoff_usage_comparison(spark: SparkSession, tables_dir: str, entity: str | None = None) -> DataFrame:
    """One entity's mean usage at each rating cutoff, per format and period."""
    u = _usage(spark, tables_dir)
    return formats.cutoff_usage_comparison(u, _entity(u, entity))


TEAMMATE_SYNERGY_SQL = f"""
WITH w AS ({_WEIGHTS}),
t AS (SELECT entity, sum(raw_count) AS teams FROM usage_history GROUP BY entity),
b AS (SELECT entity AS teammate, avg(usage_ratio) / 2 AS base_share FROM usage_history GROUP BY entity)
SELECT w.src AS entity, w.dst AS teammate, w.weight AS together, CAST(t.teams AS BIGINT) AS teams,
       w.weight / t.teams AS conditional_share, b.base_share, w.weight / t.teams / b.base_share AS lift
FROM w JOIN t ON t.entity = w.src JOIN b ON b.teammate = w.dst
WHERE t.teams > 0 AND b.base_share > 0 AND w.weight IS NOT NULL
"""


def teammate_synergy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teammates chosen with each entity more often than their usage predicts."""
    return teammates.teammate_synergy(_usage(spark, tables_dir))


STAT_INVESTMENT_SQL = """
WITH e AS (
  SELECT entity, unnest(map_entries(spreads)) AS s FROM usage_history
), k AS (
  SELECT entity, s.value AS w,
         CASE WHEN regexp_full_match(s.key, '(?s)[^:]*:[0-9]+(/[0-9]+){5}')
              THEN CAST(string_split(regexp_extract(s.key, '(?s)^[^:]*:(.*)$', 1), '/') AS DOUBLE[]) END AS p
  FROM e WHERE s.value IS NOT NULL
), t AS (
  SELECT entity, coalesce(sum(w) FILTER (WHERE p IS NOT NULL), 0) AS total_weight,
         coalesce(sum(w) FILTER (WHERE p IS NULL), 0) AS unreadable_weight,
         sum(w * p[1]) AS hp, sum(w * p[2]) AS atk, sum(w * p[3]) AS def,
         sum(w * p[4]) AS spa, sum(w * p[5]) AS spd, sum(w * p[6]) AS spe
  FROM k GROUP BY entity
)
SELECT entity, hp / nullif(total_weight, 0), atk / nullif(total_weight, 0), def / nullif(total_weight, 0),
       spa / nullif(total_weight, 0), spd / nullif(total_weight, 0), spe / nullif(total_weight, 0),
       total_weight, unreadable_weight
FROM t
"""


def stat_investment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each entity's builds divide their training points among the six stats."""
    return facets.stat_investment(_usage(spark, tables_dir))


LIKE_FOR_LIKE_USAGE_SQL = r"""
WITH named AS (
  SELECT entity, usage_ratio, regexp_extract(source_file, '(?s)^([0-9]{4}-(?:0[1-9]|1[0-2]))_(.+)-([0-9]+)-([^-]+)\.json$', ['period', 'format', 'cutoff', 'token']) AS name
  FROM usage_history WHERE usage_ratio IS NOT NULL
), rows AS (
  SELECT entity, usage_ratio, name.format AS format, name.cutoff AS cutoff, name.period AS period,
         CAST(name.period[1:4] AS INT) * 12 + CAST(name.period[6:7] AS INT) AS month
  FROM named WHERE name.period <> ''
), months AS (
  SELECT entity, period, month, avg(usage_ratio) AS ratio, count(*) AS n FROM rows GROUP BY ALL
), groups AS (
  SELECT r.entity, r.month, format, cutoff, avg(usage_ratio) AS level, count(*) / any_value(m.n) AS share
  FROM rows r JOIN months m ON r.entity = m.entity AND r.month = m.month GROUP BY ALL
), changes AS (
  SELECT b.entity, b.month, sum((b.level - a.level) * (a.share + b.share) / 2) AS change, count(*) AS n_shared
  FROM groups a JOIN groups b ON a.entity = b.entity AND a.format = b.format AND a.cutoff = b.cutoff AND b.month = a.month + 1
  GROUP BY ALL
)
SELECT b.entity, b.period, a.ratio AS previous_ratio, b.ratio, a.ratio + c.change AS like_for_like_ratio,
       coalesce(c.n_shared, 0) AS n_shared
FROM months a JOIN months b ON a.entity = b.entity AND b.month = a.month + 1
LEFT JOIN changes c ON c.entity = b.entity AND c.month = b.month
"""


def like_for_like_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's monthly usage against the month before, with and without
    changes in the mix of formats and rating cutoffs."""
    return formats.like_for_like_usage(read_usage(spark, tables_dir))

"""Jobs for the report, similarity and model queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import change_points, matchups, models, reports, similarity, size_aware, teams
from usagelens.plans import defaults, ingest_jobs
from usagelens.sources.tables import read_requests, read_usage


def batch_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every request of the folder's report_requests table in one job."""
    return reports.batch_report_requests(read_usage(spark, tables_dir), read_requests(spark, tables_dir))


def entity_profile_report(
    spark: SparkSession, tables_dir: str, entity: str | None = None, n: int = 10
) -> DataFrame:
    """One entity's full profile (default: the most used entity)."""
    usage = read_usage(spark, tables_dir)
    entity = entity if entity is not None else defaults.most_used_entity(usage)
    return reports.entity_profile_report(usage, entity, n)


def entity_move_similarity(spark: SparkSession, tables_dir: str, k: int = similarity.DEFAULT_K) -> DataFrame:
    """For every entity, the k entities with the most similar move usage."""
    return similarity.entity_move_similarity(read_usage(spark, tables_dir), k)


def entity_clusters_by_moves(spark: SparkSession, tables_dir: str, k: int = models.DEFAULT_CLUSTERS) -> DataFrame:
    """Entities grouped into roles by their move-usage profiles."""
    return models.entity_clusters_by_moves(read_usage(spark, tables_dir), k)


def item_recommendations(spark: SparkSession, tables_dir: str, k: int = models.DEFAULT_SUGGESTIONS) -> DataFrame:
    """Items each entity might adopt, learned across all entities."""
    return models.item_recommendations(read_usage(spark, tables_dir), k)


def usage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's forecast mean usage ratio for the month after the table's last."""
    return models.usage_forecast(read_usage(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past month of each entity beside its forecast from the months before it."""
    return models.forecast_backtest(read_usage(spark, tables_dir))


def suggest_teams(spark: SparkSession, tables_dir: str, size: int = teams.TEAM_SIZE) -> DataFrame:
    """A full team around every entity, built from its most frequent partners."""
    return teams.suggest_teams(read_usage(spark, tables_dir), size)


def team_threats(spark: SparkSession, tables_dir: str, n: int = matchups.THREATS) -> DataFrame:
    """The opponents that most endanger each suggested team."""
    members = suggest_teams(spark, tables_dir).select("entity", "member")
    return matchups.team_threats(members, ingest_jobs.counter_matchups(spark, tables_dir), n)


def usage_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The levels of each entity's usage and the months in which it moved to them."""
    return change_points.usage_change_points(read_usage(spark, tables_dir))


def size_aware_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's usage with an interval that allows for the size of its files."""
    return size_aware.size_aware_usage(read_usage(spark, tables_dir))


# What batch_report_requests returns, as DuckDB SQL over the same tables.
_BOUNDS = (
    "(r.start_period IS NULL OR x.period >= r.start_period) "
    "AND (r.end_period IS NULL OR x.period <= r.end_period)"
)
BATCH_REPORT_REQUESTS_SQL = f"""
WITH facet_entries AS (
  SELECT r.request_id, r.report,
         unnest(map_entries(CASE r.report WHEN 'teammates' THEN x.teammates WHEN 'items' THEN x.items
                                          WHEN 'moves' THEN x.moves ELSE x.spreads END)) AS e
  FROM report_requests r JOIN usage_history x ON x.entity = r.subject
  WHERE r.report IN ('teammates', 'items', 'moves', 'spreads', 'natures') AND {_BOUNDS}
), facet AS (
  SELECT request_id, CASE WHEN report = 'natures' THEN split_part(e.key, ':', 1) ELSE e.key END AS label,
         sum(e.value) AS value
  FROM facet_entries GROUP BY request_id, report, label
), moves AS (
  SELECT r.request_id, x.period AS label, sum(x.e.value) AS value
  FROM report_requests r
  JOIN (SELECT period, unnest(map_entries(moves)) AS e FROM usage_history) x
    ON x.e.key = replace(replace(lower(r.subject), ' ', ''), '-', '')
  WHERE r.report = 'move_history' AND {_BOUNDS}
  GROUP BY r.request_id, x.period
), series AS (
  SELECT r.request_id, x.period AS label, avg(x.usage_ratio) / 2 * 100 AS value
  FROM report_requests r JOIN usage_history x ON x.entity = r.subject
  WHERE r.report = 'usage_series' AND {_BOUNDS}
  GROUP BY r.request_id, x.period
), top AS (
  SELECT r.request_id, x.entity AS label, avg(x.usage_ratio) / 2 * 100 AS value
  FROM report_requests r JOIN usage_history x ON {_BOUNDS}
  WHERE r.report = 'top_usage'
  GROUP BY r.request_id, x.entity
), answers AS (
  SELECT * FROM facet UNION ALL SELECT * FROM moves UNION ALL SELECT * FROM series UNION ALL SELECT * FROM top
), ranked AS (
  SELECT a.request_id, a.label, a.value, r.top_n,
         row_number() OVER (
           PARTITION BY a.request_id
           ORDER BY CASE WHEN r.report IN ('move_history', 'usage_series') THEN a.label END ASC NULLS LAST,
                    a.value DESC NULLS LAST, a.label ASC) AS rank
  FROM answers a JOIN report_requests r ON r.request_id = a.request_id
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, label, value FROM ranked
WHERE top_n IS NULL OR rank <= top_n
"""

# What entity_profile_report returns for the default (most used) entity.
ENTITY_PROFILE_REPORT_SQL = """
WITH subject AS (
  SELECT entity FROM usage_history GROUP BY entity ORDER BY sum(raw_count) DESC NULLS LAST, entity LIMIT 1
), rows AS (SELECT * FROM usage_history WHERE entity = (SELECT entity FROM subject)),
head AS (
  SELECT 'mean_ratio' AS section, entity AS label, avg(usage_ratio) AS value FROM rows GROUP BY entity
  UNION ALL
  SELECT 'total_count', entity, CAST(sum(raw_count) AS DOUBLE) FROM rows GROUP BY entity
), entries AS (
  SELECT 'abilities' AS section, e.key AS label, e.value AS value FROM (SELECT unnest(map_entries(abilities)) AS e FROM rows)
  UNION ALL SELECT 'items', e.key, e.value FROM (SELECT unnest(map_entries(items)) AS e FROM rows)
  UNION ALL SELECT 'moves', e.key, e.value FROM (SELECT unnest(map_entries(moves)) AS e FROM rows)
  UNION ALL SELECT 'teammates', e.key, e.value FROM (SELECT unnest(map_entries(teammates)) AS e FROM rows)
  UNION ALL SELECT 'spreads', e.key, e.value FROM (SELECT unnest(map_entries(spreads)) AS e FROM rows)
  UNION ALL SELECT 'natures', split_part(e.key, ':', 1), e.value FROM (SELECT unnest(map_entries(spreads)) AS e FROM rows)
), sections AS (
  SELECT * FROM head
  UNION ALL
  SELECT section, label, sum(value) FROM entries GROUP BY section, label
)
SELECT section, CAST(rank AS INTEGER) AS rank, label, value FROM (
  SELECT *, row_number() OVER (PARTITION BY section ORDER BY value DESC NULLS LAST, label) AS rank FROM sections
) WHERE rank <= 10
"""

"""Multi-section reports: one entity's full profile, and a whole table of
analyst requests answered in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import nature_from_spread, normalize_move_key, ratio_to_percent
from usagelens.operators.facets import for_entity

# Report kinds that rank one entity's facet keys, with the map each reads.
# 'natures' reads the spread keys, cut before the first ':'.
FACET_REPORTS = {
    "teammates": "teammates",
    "items": "items",
    "moves": "moves",
    "spreads": "spreads",
    "natures": "spreads",
}
# Report kinds listed by period rather than ranked by value.
SERIES_REPORTS = ("move_history", "usage_series")
# Requests up to this many rows are broadcast to the usage scan; a larger
# request table is joined with a shuffle instead.
BROADCAST_REQUESTS = 10000

PROFILE_FACETS = ("abilities", "items", "moves", "teammates", "spreads")


def _ranked(sections: DataFrame, part: str, by_label: Column | None = None) -> DataFrame:
    """Add ``rank`` within each ``part`` group: by value descending (nulls
    last, ties by label), or by label when ``by_label`` holds."""
    first = F.when(by_label, F.col("label")) if by_label is not None else F.lit(None).cast("string")
    w = Window.partitionBy(part).orderBy(
        first.asc_nulls_last(), F.col("value").desc_nulls_last(), F.col("label").asc()
    )
    return sections.withColumn("rank", F.row_number().over(w))


def entity_profile_report(usage: DataFrame, entity: str, n: int = 10) -> DataFrame:
    """(section, rank, label, value): one entity's mean ratio, total count and
    its n heaviest keys of every facet ('natures' from its spread keys), in
    one result. An unknown entity gives no rows."""
    rows = for_entity(usage, entity)
    scalars = rows.groupBy("entity").agg(
        F.avg("usage_ratio").alias("mean_ratio"), F.sum("raw_count").cast("double").alias("total_count")
    )
    headline = scalars.select(
        F.inline(
            F.array(
                F.struct(F.lit("mean_ratio").alias("section"), F.col("entity").alias("label"), F.col("mean_ratio").alias("value")),
                F.struct(F.lit("total_count").alias("section"), F.col("entity").alias("label"), F.col("total_count").alias("value")),
            )
        )
    )

    def tagged(section: str, natures: bool = False):
        return lambda e: F.struct(
            F.lit(section).alias("section"),
            (nature_from_spread(e["key"]) if natures else e["key"]).alias("label"),
            e["value"].alias("value"),
        )

    empty = F.array().cast("array<struct<section:string,label:string,value:double>>")
    parts = [F.coalesce(F.transform(F.map_entries(f), tagged(f)), empty) for f in PROFILE_FACETS]
    parts.append(F.coalesce(F.transform(F.map_entries("spreads"), tagged("natures", True)), empty))
    keys = (
        rows.select(F.inline(F.concat(*parts)))
        .groupBy("section", "label")
        .agg(F.sum("value").alias("value"))
    )
    ranked = _ranked(headline.unionByName(keys), "section")
    return ranked.where(F.col("rank") <= n).select(
        "section", F.col("rank").cast("int").alias("rank"), "label", "value"
    )


def _in_bounds() -> Column:
    period = F.col("period")
    return (F.col("start_period").isNull() | (period >= F.col("start_period"))) & (
        F.col("end_period").isNull() | (period <= F.col("end_period"))
    )


def batch_report_requests(usage: DataFrame, requests: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """Answer every request of a request table in one job:
    (request_id, rank, label, value).

    Report kinds: 'top_usage' (entities by mean usage percentage),
    'teammates', 'items', 'moves', 'spreads', 'natures' (the subject's keys by
    summed weight), 'move_history' (the normalised move's summed weight per
    period) and 'usage_series' (the subject's mean usage percentage per
    period). Non-null bounds restrict periods, inclusive; rank <= top_n is
    kept (all when top_n is null).

    Requests join the usage rows on the subject, so only requested entities'
    maps are exploded; the request side is broadcast when it is small enough
    (counted first), otherwise both sides shuffle on the key.
    """
    req = requests.select("request_id", "report", "subject", "start_period", "end_period", "top_n")
    limit = BROADCAST_REQUESTS if broadcast_rows is None else broadcast_rows
    small = req.count() <= limit

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    # Facet rankings of one entity.
    facet_req = req.where(F.col("report").isin(*FACET_REPORTS)).withColumnRenamed("subject", "entity")
    chosen = None
    for kind, column in FACET_REPORTS.items():
        chosen = F.when(F.col("report") == kind, F.col(column)) if chosen is None else chosen.when(
            F.col("report") == kind, F.col(column)
        )
    facet_rows = (
        usage.select("entity", "period", *set(FACET_REPORTS.values()))
        .join(side(facet_req), "entity")
        .where(_in_bounds())
        .select("request_id", "report", F.explode(chosen).alias("key", "weight"))
        .select(
            "request_id",
            F.when(F.col("report") == "natures", nature_from_spread("key")).otherwise(F.col("key")).alias("label"),
            "weight",
        )
        .groupBy("request_id", "label")
        .agg(F.sum("weight").alias("value"))
    )

    # One move's weight per period, across all entities.
    move_req = req.where(F.col("report") == "move_history").select(
        "request_id", "start_period", "end_period", normalize_move_key("subject").alias("move")
    )
    move_rows = (
        usage.select("period", F.explode("moves").alias("move", "weight"))
        .join(side(move_req), "move")
        .where(_in_bounds())
        .groupBy("request_id", F.col("period").alias("label"))
        .agg(F.sum("weight").alias("value"))
    )

    # One entity's mean usage percentage per period.
    series_req = req.where(F.col("report") == "usage_series").withColumnRenamed("subject", "entity")
    series_rows = (
        usage.select("entity", "period", "usage_ratio")
        .join(side(series_req), "entity")
        .where(_in_bounds())
        .groupBy("request_id", F.col("period").alias("label"))
        .agg(ratio_to_percent(F.avg("usage_ratio")).alias("value"))
    )

    # Mean usage percentage of every entity: per-(entity, period) partial sums
    # first, so each request reads one row per entity and month. Requests are
    # matched to the distinct periods inside their bounds (requests x
    # periods, both small), and the monthly sums join on the period itself.
    monthly = usage.groupBy("entity", "period").agg(
        F.sum("usage_ratio").alias("_sum"), F.count("usage_ratio").alias("_n")
    )
    top_req = req.where(F.col("report") == "top_usage").select("request_id", "start_period", "end_period")
    periods = monthly.select("period").distinct()
    request_periods = periods.join(side(top_req), _in_bounds()).select("request_id", "period")
    top_rows = (
        monthly.join(request_periods, "period")
        .groupBy("request_id", F.col("entity").alias("label"))
        .agg(ratio_to_percent(F.try_divide(F.sum("_sum"), F.sum("_n").cast("double"))).alias("value"))
    )

    answers = facet_rows.unionByName(top_rows).unionByName(move_rows).unionByName(series_rows)
    kinds = req.select("request_id", "report", "top_n")
    ranked = _ranked(
        answers.join(side(kinds), "request_id"), "request_id", F.col("report").isin(*SERIES_REPORTS)
    )
    return ranked.where(F.col("top_n").isNull() | (F.col("rank") <= F.col("top_n"))).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "label", "value"
    )

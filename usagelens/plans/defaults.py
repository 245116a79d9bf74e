"""Data-derived defaults for job parameters.

Jobs that rank one entity's keys or follow one move need a subject. Unless the
caller names one, they take the most used: the entity with the greatest
summed raw count, or the stored move key with the greatest summed weight
(ties broken by name). Each default is a single small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import is_valid_period, previous_period


def most_used_entities(usage: DataFrame, k: int) -> list[str]:
    """The k entities with the greatest summed raw count, ties by name."""
    rows = (
        usage.groupBy("entity")
        .agg(F.sum("raw_count").alias("total"))
        .orderBy(F.col("total").desc_nulls_last(), "entity")
        .limit(k)
        .collect()
    )
    return [r["entity"] for r in rows]


def most_used_entity(usage: DataFrame) -> str:
    """The entity with the greatest summed raw count (empty string if none)."""
    found = most_used_entities(usage, 1)
    return found[0] if found else ""


def heaviest_move(usage: DataFrame) -> str:
    """The stored move key with the greatest summed weight (empty if none)."""
    rows = (
        usage.select(F.explode("moves").alias("move", "weight"))
        .groupBy("move")
        .agg(F.sum("weight").alias("total"))
        .orderBy(F.col("total").desc_nulls_last(), "move")
        .limit(1)
        .collect()
    )
    return rows[0]["move"] if rows else ""


def latest_month_pair(usage: DataFrame) -> tuple[str, str]:
    """(month before the latest valid period, latest valid period)."""
    row = (
        usage.where(is_valid_period("period"))
        .agg(F.max("period").alias("b"))
        .select(previous_period("b").alias("a"), "b")
        .first()
    )
    if row is None or row["b"] is None:
        return ("", "")
    return (row["a"], row["b"])

"""Months in which an entity's usage moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators.timeseries import valid_rows

SAME_COST = 1e-9


def segment_starts(values: np.ndarray) -> list[int]:
    """Where the segments of the cheapest cut of a series begin.

    A cut costs the squared distances of all values from their segment's mean,
    and for every segment after the first a penalty: ln(n) times the mean
    squared step between neighbours, so noise alone seldom pays for a segment.
    Costs within SAME_COST of the squared values count as equal; then the fewest
    segments win, then the earliest start of the second, of the third and so on.
    """
    n, largest = len(values), np.abs(values).max()
    if n == 1 or largest == 0 or not np.isfinite(largest):
        return [0]
    x = values / largest
    tolerance = SAME_COST * (x @ x)
    penalty = np.log(n) * np.mean(np.diff(x) ** 2)
    x = x - x.mean()
    sums, squares, place = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)], np.arange(n + 1)
    length = place - place[:, None]
    spread = squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.maximum(length, 1)
    cost = np.where(length > 0, np.maximum(spread, 0), np.inf)  # of a segment from row to column

    least = np.full(n + 1, -penalty)  # of everything from a place on
    for i in reversed(range(n)):
        least[i] = (cost[i, i + 1 :] + penalty + least[i + 1 :]).min()
    rest = [cost[:, n]]  # the same in exactly 1, 2, ... segments, without penalties
    while rest[-1][0] + penalty * (len(rest) - 1) > least[0] + tolerance:
        rest.append((cost + rest[-1]).min(axis=1))

    budget = least[0] + tolerance - penalty * (len(rest) - 1)
    starts, spent = [0], 0.0
    for following in reversed(rest[:-1]):
        total = spent + cost[starts[-1]] + following
        start = int(np.argmax(total <= max(budget, total.min())))
        spent += cost[starts[-1], start]
        starts.append(start)
    return starts


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _starts(series: pd.Series) -> pd.Series:
    return series.map(lambda values: segment_starts(np.asarray(values, float)))


def usage_change_points(usage: DataFrame) -> DataFrame:
    """(entity, segment, start_period, end_period, n_periods, level): the levels
    of each entity's monthly mean usage ratio, in order.

    Rows of malformed periods and without a ratio are passed over, and so are
    months without a value. A task gets one entity's monthly means at a time,
    never its rows.
    """
    monthly = (
        valid_rows(usage).where("usage_ratio IS NOT NULL").groupBy("entity", "period").agg(F.avg("usage_ratio").alias("ratio"))
    )
    series = monthly.groupBy("entity").agg(F.array_sort(F.collect_list(F.struct("period", "ratio"))).alias("months"))
    cut = series.select("entity", "months", _starts("months.ratio").alias("starts"))
    end = F.size("months")
    segments = F.transform(
        "starts", lambda start, i: F.slice("months", start + 1, F.coalesce(F.get("starts", i + 1), end) - start)
    )
    found = cut.select("entity", F.posexplode(segments).alias("segment", "part"))
    n = F.size("part")
    return found.select(
        "entity",
        (F.col("segment") + 1).alias("segment"),
        F.col("part")[0]["period"].alias("start_period"),
        F.element_at("part", -1)["period"].alias("end_period"),
        n.cast("long").alias("n_periods"),
        (F.aggregate("part.ratio", F.lit(0.0), lambda total, ratio: total + ratio) / n).alias("level"),
    )

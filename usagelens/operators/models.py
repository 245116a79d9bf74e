"""Learned views of the usage table: move-based roles, item suggestions and
next-month usage forecasts. Training runs on Spark ML over aggregated
per-entity features; forecasting is a least-squares fit computed with
aggregate functions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import is_valid_period, month_index
from usagelens.sources.storage import ensure_checkpoint_dir

DEFAULT_CLUSTERS = 8
DEFAULT_SUGGESTIONS = 5
FORECAST_WINDOW_MONTHS = 12
TREND_SHARE = 0.25


def _summed(usage: DataFrame, facet: str, key: str) -> DataFrame:
    return (
        usage.select("entity", F.explode(facet).alias(key, "weight"))
        .groupBy("entity", key)
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") > 0)
    )


def _sparse_vector(size: int):
    """Column function from sorted (slot, weight) entries to a vector of ``size`` slots."""
    return F.udf(lambda entries: Vectors.sparse(size, [(e[0], e[1]) for e in entries]), VectorUDT())


def entity_clusters_by_moves(usage: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = 7) -> DataFrame:
    """(entity, cluster, cluster_size, cluster_top_move): entities grouped
    into k roles by k-means on their L2-normalised move-weight profiles.

    Profiles are sparse vectors over the move vocabulary (one slot per
    distinct stored move key), so a profile is as long as the moves it has.
    ``cluster_top_move`` is the heaviest move of the cluster's centre.
    """
    moves = _summed(usage, "moves", "move")
    indexer = StringIndexer(inputCol="move", outputCol="slot", stringOrderType="alphabetAsc").fit(moves)
    vocabulary = list(indexer.labels)
    size = len(vocabulary)
    slots = indexer.transform(moves).withColumn("slot", F.col("slot").cast("int"))
    profiles = slots.groupBy("entity").agg(F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias("m"))
    sparse = profiles.select("entity", _sparse_vector(size)("m").alias("raw"))
    ensure_checkpoint_dir(sparse)
    features = Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(sparse).checkpoint()
    n = features.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    tops = [vocabulary[int(center.argmax())] for center in model.clusterCenters()]
    top_move = F.element_at(F.array(*[F.lit(t) for t in tops]), F.col("cluster") + 1)
    assigned = model.transform(features).select("entity", F.col("cluster").cast("int").alias("cluster"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))  # k rows
    return assigned.join(F.broadcast(sizes), "cluster").select(
        "entity",
        "cluster",
        "cluster_size",
        top_move.alias("cluster_top_move"),
    )


SCORE_SCHEMA = "user int, product int, score double"


def _block_scores(k: int):
    """Score one block of entities against one block of items: factor dot
    products with numpy, items the entity already uses masked out, and the
    k best kept per entity (ties by item index)."""

    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user": [], "product": [], "score": []})
        u = np.vstack(users["features"].to_numpy())
        v = np.vstack(items["features"].to_numpy())
        scores = u @ v.T
        product_ids = items["id"].to_numpy()
        column = {p: j for j, p in enumerate(product_ids)}
        for i, used in enumerate(users["used"]):
            for p in used:
                j = column.get(p)
                if j is not None:
                    scores[i, j] = -np.inf
        out_u, out_p, out_s = [], [], []
        for i, user in enumerate(users["id"].to_numpy()):
            row = scores[i]
            keep = np.isfinite(row)
            order = np.lexsort((product_ids[keep], -row[keep]))[:k]
            out_u.extend([int(user)] * len(order))
            out_p.extend(product_ids[keep][order].tolist())
            out_s.extend(row[keep][order].tolist())
        return pd.DataFrame({"user": out_u, "product": out_p, "score": out_s})

    return score


def item_factor_model(usage: DataFrame, rank: int = 10, seed: int = 7):
    """Train implicit-feedback ALS on every entity's summed item weights
    (log-scaled). Returns the model and the indexed (entity, item, user,
    product, rating) rows it was trained on, checkpointed."""
    weights = _summed(usage, "items", "item")
    ensure_checkpoint_dir(weights)
    ent = StringIndexer(inputCol="entity", outputCol="user", stringOrderType="alphabetAsc").fit(weights)
    itm = StringIndexer(inputCol="item", outputCol="product", stringOrderType="alphabetAsc").fit(weights)
    indexed = (
        itm.transform(ent.transform(weights))
        .select(
            "entity",
            "item",
            F.col("user").cast("int").alias("user"),
            F.col("product").cast("int").alias("product"),
            F.log1p("weight").alias("rating"),
        )
        .checkpoint()
    )
    model = ALS(
        rank=rank,
        maxIter=10,
        regParam=0.1,
        alpha=1.0,
        implicitPrefs=True,
        userCol="user",
        itemCol="product",
        ratingCol="rating",
        seed=seed,
        coldStartStrategy="drop",
    ).fit(indexed)
    return model, indexed


def unused_item_scores(model, indexed: DataFrame, k: int, block_size: int = 1024) -> DataFrame:
    """(user, product, score, rank): for every entity the k best-scored items
    it does not use yet.

    Scoring every item for every entity is a product of the two factor
    matrices; it runs as block-pair tasks (at most ``block_size`` entities by
    ``block_size`` items each, numpy inside the task) that mask the items an
    entity already uses and keep the k best, then a window over at most
    (item blocks x k) candidates per entity picks the final k. No task holds
    all entities or all items, and the exclusion is exact.
    """
    used = indexed.groupBy("user").agg(F.collect_list("product").alias("used"))
    users = model.userFactors.join(used, model.userFactors["id"] == used["user"]).select("id", "features", "used")
    n_users = users.count()
    n_items = model.itemFactors.count()
    user_blocks = max(1, -(-n_users // block_size))
    item_blocks = max(1, -(-n_items // block_size))
    left = users.select(
        (F.col("id") % user_blocks).alias("bu"),
        F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("bi"),
        "id",
        "features",
        "used",
    )
    right = model.itemFactors.select(
        F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("bu"),
        (F.col("id") % item_blocks).alias("bi"),
        "id",
        "features",
    )
    candidates = (
        left.groupBy("bu", "bi").cogroup(right.groupBy("bu", "bi")).applyInPandas(_block_scores(k), SCORE_SCHEMA)
    )
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("product"))
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def item_recommendations(
    usage: DataFrame, k: int = DEFAULT_SUGGESTIONS, rank: int = 10, seed: int = 7, block_size: int = 1024
) -> DataFrame:
    """(entity, rank, item, score): the k items each entity does not use yet
    that implicit-feedback ALS, trained on every entity's summed item
    weights, scores highest (see :func:`unused_item_scores`)."""
    model, indexed = item_factor_model(usage, rank, seed)
    top = unused_item_scores(model, indexed, k, block_size)
    names = indexed.select("user", "entity").distinct()
    products = indexed.select("product", "item").distinct()
    return top.join(names, "user").join(products, "product").select(
        "entity", F.col("rank").cast("int").alias("rank"), "item", "score"
    )


def _monthly_ratios(usage: DataFrame) -> DataFrame:
    """(entity, period, y, x): mean usage ratio of each valid month that has one; x counts months."""
    return (
        usage.where(is_valid_period("period"))
        .groupBy("entity", "period")
        .agg(F.avg("usage_ratio").alias("y"))
        .where(F.col("y").isNotNull())
        .withColumn("x", month_index("period").cast("double"))
    )


def _line_sums() -> dict[str, Column]:
    """The five sums that a least-squares line is made of, as aggregates over months."""
    x, y = F.col("x"), F.col("y")
    return {"n": F.count("y"), "sx": F.sum("x"), "sy": F.sum("y"), "sxx": F.sum(x * x), "sxy": F.sum(x * y)}


def _next_month(x: Column) -> Column:
    """What the months in the sums of :func:`_line_sums` lead one to expect in the month after ``x``."""
    n, sx, sy, sxx, sxy = (F.col(c).cast("double") for c in ("n", "sx", "sy", "sxx", "sxy"))
    spread = n * sxx - sx * sx
    slope = F.when(spread > 1e-12, (n * sxy - sx * sy) / spread).otherwise(F.lit(0.0))
    return F.greatest(F.lit(0.0), sy / n + TREND_SHARE * slope * (x + 1 - sx / n))


def usage_forecast(usage: DataFrame, window_months: int = FORECAST_WINDOW_MONTHS) -> DataFrame:
    """(entity, period, forecast_ratio, n_months, last_ratio): next month's
    mean usage ratio for every entity that has a ratio in a valid month.

    Each entity's monthly means in the ``window_months`` up to its own last
    month are fitted with a least-squares line (slope and intercept from five
    sums, one aggregation). The forecast for the month after the table's last
    period is the mean of these months, moved along TREND_SHARE of the line's
    slope to the month after the entity's last, floored at zero: an entity that
    has been away is expected back at the level it was heading for. Months vary
    too much for the whole slope (see :func:`forecast_backtest`). With one
    month it is that month's mean.
    """
    monthly = _monthly_ratios(usage)
    own_last = monthly.groupBy("entity").agg(F.max("x").alias("own_x"))
    recent = monthly.join(own_last, "entity").where(F.col("x") > F.col("own_x") - window_months)
    fit = recent.groupBy("entity").agg(
        *(total.alias(name) for name, total in _line_sums().items()),
        F.max("own_x").alias("own_x"),
        F.max_by("y", "x").alias("last_ratio"),
    )
    target = F.col("last_x") + 1
    year = F.floor(target / 12).cast("int")
    month = (target - year * 12 + 1).cast("int")
    period = F.format_string("%04d-%02d", year, month)
    last = monthly.agg(F.max("x").alias("last_x"))  # one row
    return fit.join(F.broadcast(last)).select(
        "entity",
        period.alias("period"),
        _next_month(F.col("own_x")).alias("forecast_ratio"),
        F.col("n").alias("n_months"),
        "last_ratio",
    )


def forecast_backtest(usage: DataFrame, window_months: int = FORECAST_WINDOW_MONTHS) -> DataFrame:
    """(entity, period, actual, previous, forecast): every past month as
    :func:`usage_forecast` would have seen it coming.

    One row for each month of an entity but its first. ``actual`` is the mean
    usage ratio of the month, ``previous`` that of the entity's month before,
    and ``forecast`` comes from earlier months alone: sums over a sliding range
    of months give the line at each month, and the next month is measured
    against it. Comparing the errors of ``previous`` and ``forecast`` tells
    whether forecasts are worth more than repeating the last figure.
    """
    months = Window.partitionBy("entity").orderBy("x")
    seen = months.rangeBetween(1 - window_months, 0)
    series = _monthly_ratios(usage).withColumns({name: total.over(seen) for name, total in _line_sums().items()})
    return (
        series.withColumn("expected", _next_month(F.col("x")))
        .select(
            "entity",
            "period",
            F.col("y").alias("actual"),
            F.lag("y").over(months).alias("previous"),
            F.lag("expected").over(months).alias("forecast"),
        )
        .where(F.col("previous").isNotNull())
    )

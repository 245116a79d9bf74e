"""Usage estimates that allow for the size of the files behind them.

A file's ratio strays from the entity's true one for two reasons: few battles
(the relative variance is one over the expected count) and real differences
between files (the same relative variance for all). Files are weighted by both
together, and each entity is drawn a little towards the others, the more the less
is known about it (empirical Bayes on the logarithm of the ratio).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.sources.storage import ensure_checkpoint_dir

# Expected counts well above this one tell most about how files differ.
TELLING_COUNT = 25
# Normal quantile of a two-sided 90 % interval.
INTERVAL = 1.6449


def file_variation(files: DataFrame) -> float:
    """Relative variance of true ratios between files, from (entity, x, expected):
    a file's ratio over its entity's, and the count expected in it.

    The squared distances from each entity's weighted mean are compared with
    those that counting alone would give.
    """
    w, e = (F.col("expected") / (F.col("expected") + TELLING_COUNT)) ** 2, F.col("expected")
    sums = files.groupBy("entity").agg(
        F.sum(w).alias("w"),
        F.sum(w * w).alias("ww"),
        F.sum(w * F.col("x")).alias("wx"),
        F.sum(w * F.col("x") ** 2).alias("wxx"),
        F.sum(w / e).alias("noise"),
        F.sum(w * w / e).alias("own_noise"),
    )
    mean = F.col("wx") / F.col("w")
    spread = (F.col("wxx") - F.col("wx") * mean) / mean**2
    beyond = spread - (F.col("noise") - F.col("own_noise") / F.col("w"))
    total = sums.agg(F.sum(beyond).alias("beyond"), F.sum(F.col("w") - F.col("ww") / F.col("w")).alias("weight")).first()
    return max(total["beyond"] / total["weight"], 0.0) if total["weight"] else 0.0


def size_aware_usage(usage: DataFrame) -> DataFrame:
    """(entity, n_files, pooled_ratio, estimate, low, high).

    ``estimate`` is the usage ratio to expect of an entity in a file, and
    ``low`` to ``high`` a 90 % interval for it. Rows need a positive count and
    ratio, whose quotient is the file's number of battles; rows loaded again
    count once. ``pooled_ratio`` is the summed count over the summed battles.
    """
    rows = (
        usage.where("raw_count > 0 AND usage_ratio > 0")
        .select("source_file", "entity", "raw_count", "usage_ratio")
        .distinct()
        .withColumn("battles", F.col("raw_count") / F.col("usage_ratio"))
    )
    pooled = rows.groupBy("entity").agg(
        F.count_distinct("source_file").alias("n_files"), (F.sum("raw_count") / F.sum("battles")).alias("pooled_ratio")
    )
    pooled = ensure_checkpoint_dir(pooled).checkpoint()
    files = rows.join(pooled, "entity").select(
        "entity",
        "usage_ratio",
        (F.col("usage_ratio") / F.col("pooled_ratio")).alias("x"),
        (F.col("pooled_ratio") * F.col("battles")).alias("expected"),
    )
    known = 1 / (1 / F.col("expected") + file_variation(files))
    entities = (
        files.groupBy("entity")
        .agg(F.sum(known).alias("known"), F.sum(known * F.col("usage_ratio")).alias("weighted"))
        .select("entity", F.log(F.col("weighted") / F.col("known")).alias("y"), F.log1p(1 / F.col("known")).alias("noise"))
        .checkpoint()
    )
    others = entities.agg(F.avg("y").alias("mean"), F.var_pop("y").alias("spread"), F.avg("noise").alias("noise")).first()
    mean, noise = others["mean"] or 0.0, others["noise"] or 0.0
    between = max((others["spread"] or 0.0) - noise, noise)
    trust = between / (between + F.col("noise"))
    centre, reach = mean + trust * (F.col("y") - mean), INTERVAL * F.sqrt(trust * F.col("noise"))
    return entities.join(pooled, "entity").select(
        "entity",
        "n_files",
        "pooled_ratio",
        F.exp(centre).alias("estimate"),
        F.exp(centre - reach).alias("low"),
        F.exp(centre + reach).alias("high"),
    )

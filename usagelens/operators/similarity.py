"""Entity similarity by move usage: exact cosine top-k, computed in blocks.

Each entity's move vector maps stored move keys to weights summed over all
its rows. Comparing every entity with every other is a matrix product; it is
cut into blocks of at most ``block_size`` entities so that no task holds more
than two blocks, whatever the number of entities, and no task gathers all
entities sharing a popular move. Every block pair is one task that multiplies
its two dense blocks with numpy and keeps the k best candidates per entity;
a final window over at most (blocks x k) candidates per entity picks the top
k. Entities with no move in common still compare (similarity 0), so the
ranking is exact, ties broken by name.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.sources.storage import ensure_checkpoint_dir

DEFAULT_K = 5
DEFAULT_BLOCK_SIZE = 512

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("other", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def move_vectors(usage: DataFrame) -> DataFrame:
    """(entity, moves, weights, norm): each entity's summed move weights as
    parallel arrays, for entities whose vector is not all zero."""
    summed = (
        usage.select("entity", F.explode("moves").alias("move", "weight"))
        .groupBy("entity", "move")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight").isNotNull() & (F.col("weight") != 0))
    )
    return (
        summed.groupBy("entity")
        .agg(
            F.sort_array(F.collect_list(F.struct("move", "weight"))).alias("_v"),
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
        )
        .where(F.col("norm") > 0)
        .select("entity", F.col("_v.move").alias("moves"), F.col("_v.weight").alias("weights"), "norm")
    )


def _block_pair_top_k(k: int):
    def top_k(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"entity": [], "other": [], "similarity": []})
        vocab: dict[str, int] = {}
        for moves in pd.concat([left["moves"], right["moves"]]):
            for m in moves:
                vocab.setdefault(m, len(vocab))

        def dense(frame: pd.DataFrame) -> np.ndarray:
            mat = np.zeros((len(frame), len(vocab)))
            for i, (moves, weights, norm) in enumerate(zip(frame["moves"], frame["weights"], frame["norm"])):
                for m, w in zip(moves, weights):
                    mat[i, vocab[m]] = w / norm
            return mat

        sims = dense(left) @ dense(right).T
        left_names = left["entity"].to_numpy()
        right_names = right["entity"].to_numpy()
        out_e, out_o, out_s = [], [], []
        for i, name in enumerate(left_names):
            others = np.flatnonzero(right_names != name)
            row = sims[i, others]
            if len(row) > k:  # everything that ties with the k-th stays until names decide
                keep = row >= np.partition(row, len(row) - k)[len(row) - k]
                others, row = others[keep], row[keep]
            order = np.lexsort((right_names[others].astype(str), -row))[:k]
            out_e.extend([name] * len(order))
            out_o.extend(right_names[others[order]].tolist())
            out_s.extend(row[order].tolist())
        return pd.DataFrame({"entity": out_e, "other": out_o, "similarity": out_s})

    return top_k


def entity_move_similarity(usage: DataFrame, k: int = DEFAULT_K, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(entity, rank, other, similarity): for every entity with a non-zero
    move vector, the k others with the highest cosine similarity."""
    vectors = ensure_checkpoint_dir(move_vectors(usage)).checkpoint()
    n = vectors.count()
    blocks = max(1, math.ceil(n / block_size))
    tagged = vectors.withColumn("block", F.pmod(F.xxhash64("entity"), F.lit(blocks)).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = tagged.select(F.col("block").alias("bi"), every_block.alias("bj"), "entity", "moves", "weights", "norm")
    right = tagged.select(every_block.alias("bi"), F.col("block").alias("bj"), "entity", "moves", "weights", "norm")
    candidates = (
        left.groupBy("bi", "bj")
        .cogroup(right.groupBy("bi", "bj"))
        .applyInPandas(_block_pair_top_k(k), CANDIDATE_SCHEMA)
    )
    w = Window.partitionBy("entity").orderBy(F.col("similarity").desc(), F.col("other").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("entity", F.col("rank").cast("int").alias("rank"), "other", "similarity")
    )

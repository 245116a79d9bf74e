"""Intermediate tables and size-checked joins shared by the corpus jobs."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.sources.storage import qualified, shared_work_dir
from usagelens.sources.tables import table_path

BROADCAST_IDS = 2_000_000
BATCH_BYTES = 8 << 20
_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open ``<tables_dir>/<name>.parquet`` with the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def limit_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to BATCH_BYTES, unless the session has a limit of its
    own: by default they hold 10,000 rows, however long the texts are."""
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, str(BATCH_BYTES))


def _hand_back_memory() -> None:
    """Return freed memory to the system. Spark's Python workers live on after a
    task, and what the allocator holds back would be missing in later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches of limited size and workers that give their memory back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _hand_back_memory()

    limit_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later reads start from files that every executor reaches, so the loss of
    an executor never repeats the work before them.
    """
    spark = df.sparkSession
    limit_batches(spark)
    path = qualified(spark, shared_work_dir(spark, "llm"))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _join_ids(df: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if small else ids, column, how)


def with_ids_in(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``ids`` (a saved table of
    distinct ids). Up to BROADCAST_IDS ids are sent to every executor, so wide
    rows stay where they are; more are joined by a shuffle."""
    return _join_ids(df, ids, column, "left_semi")


def without_ids_in(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is null or doesn't occur in ``ids``; joined like with_ids_in."""
    return _join_ids(df, ids, column, "left_anti")


def joined_by_id(df: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    """``df`` with the columns of ``facts`` (a saved table with one row for each
    id it has), null where it has none; joined like with_ids_in."""
    return _join_ids(df, facts, column, "left")

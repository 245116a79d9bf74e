"""The intake: deliveries of snapshot files.

A delivery is one arrival of a file at the intake folder. The same path can
arrive several times; the folder then holds its latest delivery (greatest
arrival time, then greatest delivery id). Only plain ``*.json`` names directly
in the folder are snapshot files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.sources.storage import open_folder, qualified
from usagelens.sources.tables import spread_narrow_input

DELIVERY_COLUMNS = ("delivery_id", "path", "arrived_at", "size_bytes", "body")


def is_eligible_path(path: Column | str) -> Column:
    """True for a file directly in the intake folder whose name ends in
    ``.json`` (case-sensitive): ``.JSON``, ``.json.tmp`` and subfolders are not
    snapshot files."""
    p = F.col(path) if isinstance(path, str) else path
    return ~p.contains("/") & p.endswith(".json")


# Winning deliveries (one id per path) are broadcast to the scan of the
# bodies up to this many paths; beyond it the bodies are shuffled to them.
BROADCAST_PATHS = 5_000_000


def latest_deliveries(landing: DataFrame, broadcast_paths: int = BROADCAST_PATHS) -> DataFrame:
    """The intake folder as it stands: one row per path, its latest delivery.

    The latest delivery of each path is chosen on the small columns alone
    (``max`` of (arrived_at, delivery_id) is a partial aggregate, so a path
    delivered very many times costs one row per task). The bodies are then
    kept by a semi-join on the winning delivery ids: when the number of paths
    is within ``broadcast_paths`` (counted first) the ids are broadcast and
    no body crosses the network; otherwise both sides shuffle on the id.
    """
    winners = landing.groupBy("path").agg(
        F.max(F.struct("arrived_at", "delivery_id")).getField("delivery_id").alias("delivery_id")
    )
    if winners.count() <= broadcast_paths:
        winners = F.broadcast(winners.select("delivery_id"))
    else:
        winners = winners.select("delivery_id")
    return landing.join(winners, "delivery_id", "left_semi").select(*DELIVERY_COLUMNS)


def eligible_files(landing: DataFrame) -> DataFrame:
    """The snapshot files of the intake folder: latest delivery of each
    eligible path, with ``source_file`` set to the path unchanged. Few large
    splits are spread over the cores before the bodies are parsed."""
    eligible = landing.where(is_eligible_path("path"))
    return spread_narrow_input(latest_deliveries(eligible)).withColumn("source_file", F.col("path"))


def _read_bodies(folder: str):
    """(source_file, size_bytes) batches with each file's whole text added, read inside the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(folder)
        for batch in batches:
            for name, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with filesystem.open_input_file(posixpath.join(root, name)) as file:
                    body = file.read().decode("utf-8", "replace")
                yield pa.RecordBatch.from_pydict(
                    {"source_file": [name], "path": [name], "body": [body], "size_bytes": pa.array([size], pa.int64())}
                )

    return run


def read_intake_folder(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Read a real folder of snapshot files, one row per file with its whole
    text as ``body``; files in subfolders are not read.

    Returns the same (source_file, path, body, size_bytes) shape that
    :func:`eligible_files` gives for the intake table, so both feed the same
    parser. Spark's own file sources pass over names that begin with ``_`` and
    give no row for a zero-byte file; here the folder is listed and tasks read
    the files, so every name that matches ``pattern`` has its row.
    """
    folder = qualified(spark, folder)
    filesystem, root = open_folder(folder)
    listed = [
        (info.base_name, info.size)
        for info in filesystem.get_file_info(fs.FileSelector(root))
        if info.is_file and fnmatchcase(info.base_name, pattern)
    ]
    tasks = max(1, min(len(listed), 4 * spark.sparkContext.defaultParallelism))
    return (
        spark.createDataFrame(listed, "source_file string, size_bytes long")
        .repartition(tasks)
        .mapInArrow(_read_bodies(folder), "source_file string, path string, body string, size_bytes long")
    )

"""Where jobs write: a folder under the cluster's shared checkpoint folder.

Jobs that materialise tables (status tables, profile tables, quarantined
files) and iterative algorithms that cut lineage write below
``spark.checkpoint.dir``, the folder every executor can reach. A session
without that setting uses a folder beside its tables, in the warehouse, which
all executors share too.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or ``_checkpoints``
    in the session's warehouse where that is unset."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        found = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.sparkContext.setCheckpointDir(found)
    return found


def ensure_checkpoint_dir(df: DataFrame) -> DataFrame:
    """Make sure ``df.checkpoint()`` writes into the shared checkpoint folder
    (reliable checkpoints cut lineage: a lost executor is recovered from the
    saved files, not by recomputing everything before them). Returns ``df``."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df


def shared_work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return posixpath.join(checkpoint_dir(spark), "usagelens", *parts, uuid.uuid4().hex)


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a URI on the file system Spark resolves it against: a path
    without a scheme lives on the cluster's default file system
    (``fs.defaultFS``), which is the local one only on a single machine."""
    if "://" in path:
        return path
    default_fs = (spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///").rstrip("/")
    if default_fs.endswith(":"):
        # A scheme without an authority, such as file:///.
        return default_fs + "//" + posixpath.abspath(path)
    return default_fs + posixpath.abspath(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """(file system, path on it) of a qualified folder, for reading and writing files inside tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)

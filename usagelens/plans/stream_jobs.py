"""Streaming jobs over a folder of tables.

The intake table (``landing_files.parquet``) and the usage table
(``usage_history.parquet``) of the folder are read as streams of appended
files; outputs and checkpoints go under the shared checkpoint folder unless
given. Passing the same ``checkpoint`` again resumes where the last run
stopped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from usagelens.sources.storage import shared_work_dir
from usagelens.sources.tables import table_path
from usagelens.streaming import arrivals, current, totals


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file-name pattern) to stream table ``name`` of a folder of
    tables: a table stored as one Parquet file is streamed from the folder
    with its file name as the pattern; a table stored as a folder of part
    files is streamed from that folder."""
    path = table_path(tables_dir, name)
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + posixpath.basename(path))
    return (tables_dir, posixpath.basename(path)) if single else (path, None)


def stream_snapshot_arrivals(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Load every snapshot delivery of the intake stream exactly once."""
    output = output or shared_work_dir(spark, "stream_snapshot_arrivals")
    checkpoint = checkpoint or posixpath.join(output, "_checkpoint")
    folder, pattern = stream_source(spark, tables_dir, "landing_files")
    return arrivals.stream_snapshot_arrivals(
        spark,
        folder,
        posixpath.join(output, "usage"),
        checkpoint,
        status_table=posixpath.join(output, "delivery_status"),
        pattern=pattern,
    )


def stream_late_snapshots(
    spark: SparkSession,
    tables_dir: str,
    lateness_days: int = arrivals.DEFAULT_LATENESS_DAYS,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Load on-time deliveries of the intake stream and set late ones aside."""
    output = output or shared_work_dir(spark, "stream_late_snapshots")
    checkpoint = checkpoint or posixpath.join(output, "_checkpoint")
    folder, pattern = stream_source(spark, tables_dir, "landing_files")
    return arrivals.stream_late_snapshots(
        spark,
        folder,
        posixpath.join(output, "usage"),
        posixpath.join(output, "late"),
        checkpoint,
        lateness_days=lateness_days,
        arrivals_table=posixpath.join(output, "arrivals"),
        pattern=pattern,
    )


def stream_usage_totals(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per-entity raw-count totals kept current over the usage-row stream."""
    output = output or shared_work_dir(spark, "stream_usage_totals")
    checkpoint = checkpoint or posixpath.join(output, "_checkpoint")
    folder, pattern = stream_source(spark, tables_dir, "usage_history")
    return totals.stream_usage_totals(spark, folder, posixpath.join(output, "totals"), checkpoint, pattern=pattern)


def stream_current_table(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep a usage table current over the intake stream: a corrected file
    replaces its earlier delivery."""
    output = output or shared_work_dir(spark, "stream_current_table")
    folder, pattern = stream_source(spark, tables_dir, "landing_files")
    deliveries = arrivals.read_delivery_stream(spark, folder, pattern)
    return current.stream_current_table(
        spark, deliveries, posixpath.join(output, "usage"), checkpoint or posixpath.join(output, "_checkpoint")
    )

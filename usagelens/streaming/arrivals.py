"""Loading snapshot deliveries continuously.

Deliveries arrive as Parquet files of intake rows (delivery_id, path,
arrived_at, size_bytes, body) in a folder. A streaming query reads that folder
with a file source that keeps its progress in a checkpoint folder. Each
micro-batch is parsed once and writes all its outputs into folders of its own,
named for the checkpoint and the batch. After a stop the batch that was under
way runs again and replaces just these folders, so no delivery is loaded twice
and none is skipped.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from usagelens.functions import is_valid_period, month_index, period_from_path
from usagelens.schema import LANDING_SCHEMA, USAGE_SCHEMA
from usagelens.sources import snapshots
from usagelens.sources.intake import is_eligible_path
from usagelens.sources.storage import ensure_checkpoint_dir
from usagelens.sources.usage_table import named_periods

DEFAULT_LATENESS_DAYS = 60
ARRIVAL_COLUMNS = ("delivery_id", "source_file", "period", "arrived_at", "on_time")


def read_delivery_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of intake rows from the Parquet files of ``folder``, optionally
    restricted to names matching ``pattern``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _snapshot_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(is_eligible_path("path")).withColumn("source_file", F.col("path"))


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What has been written at ``path``: nothing yet when no micro-batch has run."""
    try:
        found = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        return named_periods(found) if "period" in schema.fieldNames() else found
    except AnalysisException:
        return spark.createDataFrame([], schema)


def batch_folder(path: str, checkpoint: str, batch_id: int) -> str:
    """Where a micro-batch writes below ``path``; the same folder when it runs again."""
    return posixpath.join(path, f"batch={hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{batch_id:09d}")


def run_available(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Run every micro-batch that is available through ``write``."""
    (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


ARRIVAL_ROW_SCHEMA = T.StructType(USAGE_SCHEMA.fields + [T.StructField("delivery_id", T.LongType())])


def stream_snapshot_arrivals(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    status_table: str | None = None,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load every snapshot delivery on its own, from its own body, as it
    arrives: usage rows plus delivery_id are appended to ``table``
    (partitioned by batch and period) and a per-delivery status to ``status_table``.
    A re-delivery loads again, even with an identical body.

    Runs the available deliveries to completion and returns the rows
    committed to ``table`` so far.
    """
    status_table = status_table or posixpath.join(checkpoint, "delivery_status")

    def load(batch: DataFrame, batch_id: int) -> None:
        files = ensure_checkpoint_dir(snapshots.parse_documents(_snapshot_deliveries(batch), with_status=True))
        parsed = files.checkpoint()
        rows = snapshots.rows_from_documents(parsed, extra=("delivery_id",))
        _write_rows(rows, batch_folder(table, checkpoint, batch_id))
        statuses = parsed.select("delivery_id", "source_file", "status", "n_rows")
        statuses.write.mode("overwrite").parquet(batch_folder(status_table, checkpoint, batch_id))

    run_available(read_delivery_stream(spark, folder, pattern, files_per_batch), posixpath.join(checkpoint, "rows"), load)
    return read_output(spark, table, ARRIVAL_ROW_SCHEMA)


def _write_rows(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(path)


def on_time(period: Column, arrived_at: Column, lateness_days: int) -> Column:
    """True when the period is a valid month and the delivery arrived before
    the first instant (UTC) of the following month plus the lateness."""
    following = month_index(period) + 1
    deadline = F.make_timestamp(
        F.floor(following / 12).cast("int"),
        (following % 12 + 1).cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    ) + F.make_dt_interval(F.lit(lateness_days))
    return is_valid_period(period) & F.coalesce(arrived_at < deadline, F.lit(False))


ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("on_time", T.BooleanType()),
    ]
)


def stream_late_snapshots(
    spark: SparkSession,
    folder: str,
    table: str,
    late_folder: str,
    checkpoint: str,
    lateness_days: int = DEFAULT_LATENESS_DAYS,
    arrivals_table: str | None = None,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify snapshot deliveries by event time as they stream in.

    A delivery is on time when its period is a valid month and it arrived
    before the start of the following month plus ``lateness_days``. On-time
    deliveries are loaded into ``table`` as :func:`stream_snapshot_arrivals`
    does; late ones are written aside unchanged to ``late_folder``. Returns
    (delivery_id, source_file, period, arrived_at, on_time) for every
    snapshot delivery committed so far.
    """
    arrivals_table = arrivals_table or posixpath.join(checkpoint, "arrivals")

    def load(batch: DataFrame, batch_id: int) -> None:
        classified = _snapshot_deliveries(batch).withColumn("period", period_from_path("path")).withColumn(
            "on_time", on_time(F.col("period"), F.col("arrived_at"), lateness_days)
        )
        timely = classified.where("on_time").drop("period", "on_time")
        rows = snapshots.rows_from_documents(
            snapshots.parse_documents(timely, with_status=False), extra=("delivery_id",)
        )
        _write_rows(rows, batch_folder(table, checkpoint, batch_id))
        late = classified.where("NOT on_time").select(*LANDING_SCHEMA.fieldNames())
        late.write.mode("overwrite").parquet(batch_folder(late_folder, checkpoint, batch_id))
        arrived = classified.select(*ARRIVAL_COLUMNS)
        arrived.write.mode("overwrite").parquet(batch_folder(arrivals_table, checkpoint, batch_id))

    run_available(
        read_delivery_stream(spark, folder, pattern, files_per_batch), posixpath.join(checkpoint, "deliveries"), load
    )
    return read_output(spark, arrivals_table, ARRIVAL_SCHEMA)

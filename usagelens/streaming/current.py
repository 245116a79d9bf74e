"""A usage table that follows the latest delivery of every snapshot file.

Beside the usage rows, the table keeps one mark for every file seen: its latest
delivery. Marks and rows of a month lie in the same partition and are replaced
together, so a batch that runs again after a stop ends in the same table, and a
file whose latest delivery loads no rows is still known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.schema import LANDING_SCHEMA, USAGE_SCHEMA
from usagelens.sources import snapshots
from usagelens.sources.intake import eligible_files
from usagelens.sources.storage import ensure_checkpoint_dir
from usagelens.sources.usage_table import replace_partitions
from usagelens.streaming.arrivals import ARRIVAL_ROW_SCHEMA, read_output, run_available

# A mark has an arrival time and no entity; a usage row has no arrival time.
_STORED_SCHEMA = T.StructType([*ARRIVAL_ROW_SCHEMA.fields, T.StructField("arrived_at", T.TimestampType())])
_STORED_COLUMNS = tuple(_STORED_SCHEMA.fieldNames())
# Up to this many months of a batch are named in the filter of the stored table.
NAMED_PERIODS = 1_000


def read_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of intake rows from the real ``*.json`` files directly in ``folder``.

    Every new file comes once. Its modification time counts as its arrival.
    Names that begin with ``_`` or ``.`` are passed over.
    """
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", "*.json")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("delivery_id"),
        F.substring_index("path", "/", -1).alias("path"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("length").alias("size_bytes"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    ).select(*LANDING_SCHEMA.fieldNames())


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """The usage rows of the table, each with the ``delivery_id`` it came from."""
    return read_output(spark, table, _STORED_SCHEMA).where("arrived_at IS NULL").select(*ARRIVAL_ROW_SCHEMA.fieldNames())


def _in_periods_of(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Stored rows of the months that ``files`` belong to; other partitions aren't read."""
    periods = files.select("period").distinct()
    named = [r["period"] for r in periods.limit(NAMED_PERIODS + 1).collect()]
    if len(named) <= NAMED_PERIODS:
        return stored.where(F.col("period").isin(named))
    return stored.join(periods, "period", "left_semi")


def replace_outdated(spark: SparkSession, deliveries: DataFrame, table: str) -> None:
    """Bring the table up to date with some more deliveries, in whatever order they come.

    The latest delivery of each file replaces the rows of earlier ones, unless the
    table has a later one already. Only the months concerned are rewritten.
    """
    parsed = ensure_checkpoint_dir(snapshots.parse_documents(eligible_files(deliveries), with_status=False)).checkpoint()
    stored = _in_periods_of(read_output(spark, table, _STORED_SCHEMA), parsed)
    marks = stored.where("arrived_at IS NOT NULL").select(
        "source_file", F.struct("arrived_at", "delivery_id").alias("stored")
    )
    outdated = (
        parsed.select("source_file", F.struct("arrived_at", "delivery_id").alias("new"))
        .join(marks, "source_file")
        .where("new < stored")
        .select("source_file")
    )
    files = parsed.join(outdated, "source_file", "left_anti")
    kept = _in_periods_of(stored, files).join(files.select("source_file"), "source_file", "left_anti")
    rows = snapshots.rows_from_documents(files, extra=("delivery_id",)).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in USAGE_SCHEMA if f.name not in ("period", "source_file")]
    new_marks = files.select(*nothing, "period", "source_file", "delivery_id", "arrived_at")
    merged = kept.select(*_STORED_COLUMNS).unionByName(rows).unionByName(new_marks)
    replace_partitions(merged.checkpoint(), table, _STORED_COLUMNS)


def stream_current_table(spark: SparkSession, deliveries: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep ``table`` current with a stream of intake rows.

    ``deliveries`` comes from :func:`usagelens.streaming.arrivals.read_delivery_stream`
    or :func:`read_file_stream`. Runs what is available and returns the table;
    the same ``checkpoint`` resumes after the last finished batch. Each batch
    rewrites the months of its files, so larger batches cost less in all.
    """
    run_available(deliveries, checkpoint, lambda batch, _: replace_outdated(spark, batch, table))
    return read_current_table(spark, table)

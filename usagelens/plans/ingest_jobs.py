"""Loading snapshot files from the intake into the usage table.

The intake is the ``landing_files`` table of a folder of tables: one row per
delivery, holding the whole file text. The folder as it stands holds each
path's latest delivery; plain ``*.json`` names are snapshot files. Parsing is
one ``from_json`` per body, so a folder loads as one distributed job, and a
bad file only changes its own status.

Jobs that write take the target paths as arguments; left unset they write
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators import coverage, matchups
from usagelens.schema import USAGE_COLUMNS
from usagelens.sources import intake, snapshots
from usagelens.sources.storage import ensure_checkpoint_dir, open_folder, qualified, shared_work_dir
from usagelens.sources.tables import read_landing, read_usage_table, table_path
from usagelens.sources.usage_table import (
    append_usage_rows,
    loaded_source_files,
    period_values,
    read_loaded_table,
    replace_partitions,
    rows_of_files,
    rows_of_periods,
)
from usagelens.streaming.arrivals import read_output


LOAD_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def _parsed(files: DataFrame) -> DataFrame:
    """Parse once and checkpoint, so rows and statuses share one parse and a
    lost executor never sends the job back to the raw text."""
    return ensure_checkpoint_dir(snapshots.parse_documents(files, with_status=True)).checkpoint()


def _write_statuses(parsed: DataFrame, path: str) -> None:
    parsed.select("source_file", "status", "n_rows").write.mode("append").parquet(path)


def load_snapshot_folder(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    status_table: str | None = None,
) -> DataFrame:
    """Load every snapshot file of the intake folder into the usage table in
    one job and write the per-file status table; returns the loaded rows."""
    run = shared_work_dir(spark, "load_snapshot_folder")
    table = table or posixpath.join(run, "usage")
    status_table = status_table or posixpath.join(run, "status")
    parsed = _parsed(intake.eligible_files(read_landing(spark, tables_dir)))
    rows = snapshots.rows_from_documents(parsed).select(*USAGE_COLUMNS)
    append_usage_rows(rows, table)
    _write_statuses(parsed, status_table)
    return rows


def load_intake_folder(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    status_table: str | None = None,
    pattern: str = "*.json",
) -> DataFrame:
    """Load every ``*.json`` file directly in a real folder into the usage
    table in one job and write the per-file status table; returns the
    loaded rows. A bad file only changes its own status."""
    run = shared_work_dir(spark, "load_intake_folder")
    table = table or posixpath.join(run, "usage")
    status_table = status_table or posixpath.join(run, "status")
    parsed = _parsed(intake.read_intake_folder(spark, folder, pattern))
    rows = snapshots.rows_from_documents(parsed).select(*USAGE_COLUMNS)
    append_usage_rows(rows, table)
    _write_statuses(parsed, status_table)
    return rows


def scan_snapshot_folder(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """(source_file, doc_index, battles, n_entities) for every document of
    the ``*.json`` files directly in a real folder, parsed against the fixed
    snapshot schema."""
    return snapshots.snapshot_documents(intake.read_intake_folder(spark, folder, pattern))


def empty_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, size_bytes, n_rows) of the snapshot files whose body is
    blank: they add no rows (n_rows is 0) and stop nothing else."""
    files = intake.eligible_files(read_landing(spark, tables_dir))
    return files.where(snapshots.is_blank("body")).select(
        "source_file", "size_bytes", F.lit(0).cast("bigint").alias("n_rows")
    )


def _latest_path(landing: DataFrame) -> str:
    row = landing.agg(F.max_by("path", F.struct("arrived_at", "delivery_id")).alias("p")).first()
    return row["p"] if row and row["p"] is not None else ""


def load_snapshot_file(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    table: str | None = None,
    status_table: str | None = None,
) -> DataFrame:
    """Load one named file (default: the most recently delivered path) into
    the usage table and report its status; returns the loaded rows. The path
    need not end in ``.json``; its latest delivery is loaded."""
    landing = read_landing(spark, tables_dir)
    path = path if path is not None else _latest_path(landing)
    run = shared_work_dir(spark, "load_snapshot_file")
    table = table or posixpath.join(run, "usage")
    status_table = status_table or posixpath.join(run, "status")
    files = intake.latest_deliveries(landing.where(F.col("path") == F.lit(path))).withColumn(
        "source_file", F.col("path")
    )
    parsed = _parsed(files)
    rows = snapshots.rows_from_documents(parsed).select(*USAGE_COLUMNS)
    append_usage_rows(rows, table)
    _write_statuses(parsed, status_table)
    return rows


def snapshot_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, status, n_rows) for every snapshot file of the intake."""
    files = intake.eligible_files(read_landing(spark, tables_dir))
    return snapshots.snapshot_status(files)


def scan_snapshot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, doc_index, battles, n_entities) for every document."""
    return snapshots.snapshot_documents(intake.eligible_files(read_landing(spark, tables_dir)))


def snapshot_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_file, field, n_entries, declared): field names used inside
    entity entries, flagging those the fixed schema does not read."""
    return snapshots.snapshot_field_audit(intake.eligible_files(read_landing(spark, tables_dir)))


# What redelivery_report returns, as DuckDB SQL over the intake table
# (arrival times as UTC timestamps without a zone).
REDELIVERY_REPORT_SQL = """
SELECT path, count(*) AS n_deliveries, count(DISTINCT body) AS n_distinct_bodies,
       timezone('UTC', min(arrived_at)) AS first_arrived_at, timezone('UTC', max(arrived_at)) AS last_arrived_at,
       arg_max(delivery_id, (arrived_at, delivery_id)) AS latest_delivery_id
FROM landing_files GROUP BY path HAVING count(*) >= 2
"""


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once: how often, how many distinct bodies,
    first and last arrival, and the delivery that counts (latest arrival,
    then greatest id). Bodies are compared by SHA-256 so only digests are
    shuffled."""
    landing = read_landing(spark, tables_dir)
    return (
        landing.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.count_distinct(F.sha2("body", 256)).alias("n_distinct_bodies"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.max_by("delivery_id", F.struct("arrived_at", "delivery_id")).alias("latest_delivery_id"),
        )
        .where(F.col("n_deliveries") >= 2)
    )


QUARANTINE_STATUSES = snapshots.NOTHING_LOADED


def _write_bodies(folder: str):
    def write_partition(rows) -> None:
        filesystem, root = open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        for row in rows:
            with filesystem.open_output_stream(posixpath.join(root, row["source_file"])) as out:
                out.write((row["body"] or "").encode("utf-8"))

    return write_partition


def quarantine_bad_snapshots(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Set aside the snapshot files that load no rows ('empty', 'corrupt',
    'no_data', 'zero_battles'): each body is written unchanged into the
    quarantine folder under its own file name, in parallel by the tasks that
    hold them. Returns (source_file, status, size_bytes)."""
    folder = qualified(spark, folder or shared_work_dir(spark, "quarantine"))
    files = intake.eligible_files(read_landing(spark, tables_dir))
    parsed = ensure_checkpoint_dir(snapshots.parse_documents(files, with_status=True, keep_body=True))
    bad = (
        parsed.where(F.col("status").isin(*QUARANTINE_STATUSES))
        .select("source_file", "status", "size_bytes", "body")
        .checkpoint()
    )
    bad.foreachPartition(_write_bodies(folder))
    return bad.select("source_file", "status", "size_bytes")


def incremental_snapshot_load(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    state: str | None = None,
) -> DataFrame:
    """Load only the intake files not yet in the usage table at ``table``.

    A file is new when no row of the table carries its path. Because each
    file's rows are committed as one file (see
    :func:`usagelens.sources.usage_table.append_usage_rows`), a rerun after a
    stop at any point finds every file either loaded whole or absent and
    loads exactly the absent ones; a rerun after success loads nothing.

    The files and their statuses are recorded under ``state``, each once: a
    file that is in the table without a record, as after a stop between the
    two writes, is recorded by the next run and not loaded again. A file that
    gave no rows is looked at again only when a new delivery of it arrives.
    Returns the rows appended by this run.
    """
    records = posixpath.join(state or table.rstrip("/") + "_state", "loaded_files")
    known = read_output(spark, records, LOAD_RECORD_SCHEMA)
    loaded = known.where("n_rows > 0").select("source_file").distinct()
    seen = known.select("source_file", "delivery_id").distinct()
    files = (
        intake.eligible_files(read_landing(spark, tables_dir))
        .join(loaded, "source_file", "left_anti")
        .join(seen, ["source_file", "delivery_id"], "left_anti")
    )
    parsed = _parsed(files)
    existing = ensure_checkpoint_dir(loaded_source_files(read_loaded_table(spark, table))).checkpoint()
    new = parsed.join(existing, "source_file", "left_anti")
    rows = snapshots.rows_from_documents(new).select(*USAGE_COLUMNS)
    append_usage_rows(rows, table)
    _record_loads(parsed, records)
    return rows


def _record_loads(parsed: DataFrame, records: str) -> None:
    (
        parsed.select("source_file", "delivery_id", "status", "n_rows")
        .withColumn("load_id", F.lit(uuid.uuid4().hex))
        .withColumn("loaded_at", F.current_timestamp())
        .write.mode("append")
        .parquet(records)
    )


def replace_snapshot_deliveries(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Upsert the intake's snapshot files into the usage table at ``table``.

    A file that loads at least one row replaces every earlier row carrying
    its path; files that load nothing leave the table as it is. Only the
    period partitions holding old or new rows of replaced files are
    rewritten, each with its surviving rows plus the new ones, in one
    dynamic-overwrite job. Running it again yields the same table. Returns
    the whole table after the merge.
    """
    files = intake.eligible_files(read_landing(spark, tables_dir))
    parsed = _parsed(files)
    new_rows = snapshots.rows_from_documents(parsed).select(*USAGE_COLUMNS)
    replacing = parsed.where("n_rows > 0").select("source_file", "period")
    current = read_loaded_table(spark, table)
    touched = ensure_checkpoint_dir(
        period_values(rows_of_files(current, replacing, keep=True)).unionByName(period_values(replacing)).distinct()
    ).checkpoint()
    kept = rows_of_files(rows_of_periods(current, touched), replacing, keep=False)
    replace_partitions(kept.unionByName(new_rows), table)
    return read_loaded_table(spark, table)


def counter_matchups(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Pool the checks-and-counters figures of the intake's snapshot files into
    one table of all matchups, written to ``table``; returns that table."""
    table = table or posixpath.join(shared_work_dir(spark, "counter_matchups"), "matchups")
    files = intake.eligible_files(read_landing(spark, tables_dir))
    found = matchups.counter_matchups(snapshots.opponent_figures(files))
    found.write.parquet(table)
    return spark.read.schema(found.schema).parquet(table)


def missing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of each game format and rating cutoff that the usage table
    lacks, and whether a usable file already waits in the intake."""
    usage = read_usage_table(spark, table_path(tables_dir, "usage_history"))
    return coverage.missing_snapshots(usage, snapshot_load_status(spark, tables_dir))


def reconcile_usage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the usage table with the intake file by file: files not loaded,
    loaded from an outdated delivery or no longer at hand."""
    files = intake.eligible_files(read_landing(spark, tables_dir))
    usage = read_usage_table(spark, table_path(tables_dir, "usage_history"))
    return coverage.reconcile_usage_table(usage, files, snapshots.snapshot_rows(files))

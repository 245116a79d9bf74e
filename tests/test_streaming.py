"""Streaming loads: exactly once across restarts, on-time rule, live totals."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import snapshot_model as model
from tests.conftest import assert_same_rows
from usagelens.schema import LANDING_SCHEMA
from usagelens.sources.tables import read_landing, read_usage
from usagelens.streaming import arrivals, stream_late_snapshots, stream_snapshot_arrivals, stream_usage_totals


def _deliveries_folder(spark, sf001):
    """A folder of delivery files: the intake table split in two."""
    folder = tempfile.mkdtemp(prefix="deliveries-")
    landing = read_landing(spark, sf001)
    first = landing.where(F.col("delivery_id") % 2 == 0)
    first.coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, "batch1"))
    return folder, landing


def test_arrivals_exactly_once_across_restarts(spark, sf001):
    folder, landing = _deliveries_folder(spark, sf001)
    src = posixpath.join(folder, "incoming")
    os.makedirs(src)
    for name in os.listdir(posixpath.join(folder, "batch1")):
        if name.endswith(".parquet"):
            shutil.copy(posixpath.join(folder, "batch1", name), posixpath.join(src, "part1.parquet"))
    out = tempfile.mkdtemp(prefix="arrivals-")
    table, ckpt = posixpath.join(out, "usage"), posixpath.join(out, "ckpt")
    first = stream_snapshot_arrivals(spark, src, table, ckpt).count()
    # Restart with nothing new: nothing is loaded twice.
    assert stream_snapshot_arrivals(spark, src, table, ckpt).count() == first
    # New deliveries arrive: only they are added.
    rest = landing.where(F.col("delivery_id") % 2 == 1)
    tmp = posixpath.join(folder, "batch2")
    rest.coalesce(1).write.mode("overwrite").parquet(tmp)
    for name in os.listdir(tmp):
        if name.endswith(".parquet"):
            shutil.copy(posixpath.join(tmp, name), posixpath.join(src, "part2.parquet"))
    final = stream_snapshot_arrivals(spark, src, table, ckpt)
    expected = [
        (r["delivery_id"], row["entity"], row["raw_count"])
        for r in (x.asDict() for x in landing.collect())
        if "/" not in r["path"] and r["path"].endswith(".json")
        for row in model.load_rows(r["path"], r["body"])
    ]
    actual = [(r["delivery_id"], r["entity"], r["raw_count"]) for r in final.collect()]
    assert_same_rows(actual, expected)


def test_late_deliveries_set_aside(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    body = '{"info":{"number of battles":4},"data":{"X":{"Raw count":2}}}'
    rows = [
        (1, "2024-01_a.json", dt.datetime(2024, 2, 10), 1, body),
        (2, "2024-01_b.json", dt.datetime(2024, 3, 30, 23, 59, 59), 1, body),
        (3, "2024-01_c.json", dt.datetime(2024, 3, 31, 0, 0, 0), 1, body),
        (4, "undated.json", dt.datetime(2024, 1, 1), 1, body),
        (5, "2024-13_x.json", dt.datetime(2024, 1, 1), 1, body),
        (6, "notes.txt", dt.datetime(2024, 1, 1), 1, body),
    ]
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(posixpath.join(folder, "in"))
    out = tempfile.mkdtemp(prefix="late-out-")
    got = stream_late_snapshots(
        spark,
        posixpath.join(folder, "in"),
        posixpath.join(out, "usage"),
        posixpath.join(out, "late"),
        posixpath.join(out, "ckpt"),
        lateness_days=60,
    )
    on_time = {r["delivery_id"]: r["on_time"] for r in got.collect()}
    # 2024-02-01 plus 60 days is 2024-04-01 00:00 UTC.
    assert on_time == {1: True, 2: True, 3: True, 4: False, 5: False}
    late = spark.read.parquet(posixpath.join(out, "late"))
    assert sorted(r["delivery_id"] for r in late.collect()) == [4, 5]
    assert late.where(F.col("body") != body).count() == 0
    loaded = spark.read.parquet(posixpath.join(out, "usage"))
    assert sorted(r["source_file"] for r in loaded.collect()) == ["2024-01_a.json", "2024-01_b.json", "2024-01_c.json"]


def test_late_deadline_edge(spark):
    folder = tempfile.mkdtemp(prefix="late-edge-")
    body = '{"info":{"number of battles":4},"data":{"X":{"Raw count":2}}}'
    rows = [
        (1, "2024-12_a.json", dt.datetime(2025, 3, 1, 23, 59, 59), 1, body),
        (2, "2024-12_b.json", dt.datetime(2025, 3, 2, 0, 0, 0), 1, body),
    ]
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(posixpath.join(folder, "in"))
    out = tempfile.mkdtemp(prefix="late-edge-out-")
    got = stream_late_snapshots(
        spark, posixpath.join(folder, "in"), posixpath.join(out, "u"), posixpath.join(out, "l"), posixpath.join(out, "c")
    )
    # 2025-01-01 plus 60 days is 2025-03-02 00:00 UTC, exclusive.
    assert {r["delivery_id"]: r["on_time"] for r in got.collect()} == {1: True, 2: False}


def test_usage_totals_match_batch(spark, sf001):
    folder = tempfile.mkdtemp(prefix="usage-stream-")
    usage = read_usage(spark, sf001)
    usage.where(F.col("period") < "2020").coalesce(1).write.parquet(posixpath.join(folder, "a"))
    src = posixpath.join(folder, "src")
    os.makedirs(src)
    for name in os.listdir(posixpath.join(folder, "a")):
        if name.endswith(".parquet"):
            shutil.copy(posixpath.join(folder, "a", name), posixpath.join(src, "a.parquet"))
    out = tempfile.mkdtemp(prefix="totals-")
    result, ckpt = posixpath.join(out, "totals"), posixpath.join(out, "ckpt")
    stream_usage_totals(spark, src, result, ckpt)
    usage.where(F.col("period") >= "2020").coalesce(1).write.parquet(posixpath.join(folder, "b"))
    for name in os.listdir(posixpath.join(folder, "b")):
        if name.endswith(".parquet"):
            shutil.copy(posixpath.join(folder, "b", name), posixpath.join(src, "b.parquet"))
    final = stream_usage_totals(spark, src, result, ckpt)
    stream_usage_totals(spark, src, result, ckpt)
    expected = usage.groupBy("entity").agg(F.sum("raw_count"), F.count(F.lit(1))).collect()
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in expected])


def test_stream_jobs_read_tables_stored_as_folders(spark, sf001):
    from usagelens.plans import stream_jobs

    tables = tempfile.mkdtemp(prefix="tables-")
    usage = read_usage(spark, sf001)
    usage.repartition(3).write.parquet(posixpath.join(tables, "usage_history.parquet"))
    read_landing(spark, sf001).repartition(3).write.parquet(posixpath.join(tables, "landing_files.parquet"))
    totals = stream_jobs.stream_usage_totals(spark, tables)
    expected = usage.groupBy("entity").agg(F.sum("raw_count"), F.count(F.lit(1))).collect()
    assert_same_rows([tuple(r) for r in totals.collect()], [tuple(r) for r in expected])
    single = stream_jobs.stream_snapshot_arrivals(spark, sf001).count()
    assert stream_jobs.stream_snapshot_arrivals(spark, tables).count() == single


def test_stream_with_nothing_arrived(spark):
    folder = tempfile.mkdtemp(prefix="empty-stream-")
    out = tempfile.mkdtemp(prefix="empty-out-")
    got = stream_usage_totals(spark, folder, posixpath.join(out, "t"), posixpath.join(out, "c"))
    assert got.count() == 0 and got.columns == ["entity", "total_count", "n_rows"]


def test_a_batch_that_stopped_half_way_is_loaded_once(spark, sf001, monkeypatch):
    folder, _ = _deliveries_folder(spark, sf001)
    source = posixpath.join(folder, "batch1")
    out = tempfile.mkdtemp(prefix="stopped-")
    table, ckpt, statuses = (posixpath.join(out, name) for name in ("usage", "ckpt", "status"))
    whole = arrivals.batch_folder

    def stops_at_statuses(path, checkpoint, batch_id):
        if path == statuses:
            raise RuntimeError("stopped")
        return whole(path, checkpoint, batch_id)

    monkeypatch.setattr(arrivals, "batch_folder", stops_at_statuses)
    with pytest.raises(Exception, match="stopped"):
        stream_snapshot_arrivals(spark, source, table, ckpt, statuses)
    assert spark.read.parquet(table).count() > 0
    monkeypatch.setattr(arrivals, "batch_folder", whole)
    found = stream_snapshot_arrivals(spark, source, table, ckpt, statuses)
    once = stream_snapshot_arrivals(spark, source, posixpath.join(out, "other"), posixpath.join(out, "other-ckpt"))
    assert found.count() == once.count() > 0
    loaded = spark.read.parquet(statuses)
    assert loaded.count() == loaded.select("delivery_id").distinct().count() > 0

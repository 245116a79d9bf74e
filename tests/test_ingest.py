"""Snapshot loading checked against the plain-Python model, on the real
intake tables and on made-up bodies covering every status."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import snapshot_model as model
from tests.conftest import assert_matches_sql, assert_same_rows, data_root
from usagelens.plans import ingest_jobs
from usagelens.schema import LANDING_SCHEMA, USAGE_COLUMNS
from usagelens.sources import intake, snapshots
from usagelens.sources.tables import read_landing, read_usage, read_usage_table
from usagelens.sources.usage_table import append_usage_rows

FACET_COLUMNS = ("abilities", "items", "moves", "teammates", "natures", "spreads")


def _as_pairs(m):
    return None if m is None else sorted((k, v) for k, v in m)


def _spark_row(r) -> tuple:
    d = r.asDict()
    return tuple(
        sorted(d[c].items()) if c in FACET_COLUMNS and d[c] is not None else d[c] for c in USAGE_COLUMNS
    )


def _model_row(r: dict) -> tuple:
    return tuple(_as_pairs(r[c]) if c in FACET_COLUMNS else r[c] for c in USAGE_COLUMNS)


def _landing_rows(spark, tables_dir):
    return [r.asDict() for r in read_landing(spark, tables_dir).collect()]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_rows_match_model(spark, tables):
    files = intake.eligible_files(read_landing(spark, tables))
    actual = [_spark_row(r) for r in snapshots.snapshot_rows(files).collect()]
    latest = model.latest_eligible(_landing_rows(spark, tables))
    expected = [_model_row(r) for p, d in latest.items() for r in model.load_rows(p, d["body"])]
    # Maps compare as sorted pairs; a map with repeated keys keeps them all.
    assert_same_rows(actual, expected)


def test_status_matches_model(spark, tables):
    files = intake.eligible_files(read_landing(spark, tables))
    actual = [tuple(r) for r in snapshots.snapshot_status(files).collect()]
    latest = model.latest_eligible(_landing_rows(spark, tables))
    expected = [(p, *model.status(p, d["body"])) for p, d in latest.items()]
    assert_same_rows(actual, expected)


def test_documents_match_model(spark, tables):
    files = intake.eligible_files(read_landing(spark, tables))
    actual = [tuple(r) for r in snapshots.snapshot_documents(files).collect()]
    latest = model.latest_eligible(_landing_rows(spark, tables))
    expected = [row for p, d in latest.items() for row in model.documents(p, d["body"])]
    assert_same_rows(actual, expected)


def test_field_audit_matches_model(spark, tables):
    files = intake.eligible_files(read_landing(spark, tables))
    actual = [tuple(r) for r in snapshots.snapshot_field_audit(files).collect()]
    latest = model.latest_eligible(_landing_rows(spark, tables))
    expected = [
        (p, field, n, field in model.DECLARED)
        for p, d in latest.items()
        for field, n in model.field_counts(p, d["body"]).items()
    ]
    assert_same_rows(actual, expected)


# Made-up snapshot bodies, one per loading outcome.
ODD_BODIES = [
    ("2024-01_a.json", '{"info":{"number of battles":100},"data":{"Alpha":{"Raw count":80,"Usage":0.5,'
     '"Items":{"orb":50,"band":30},"Spreads":{"Bold:8/0/4":50,"Odd":1}},"Beta":{"Raw count":40},'
     '"Gamma":{"Raw count":10,"usage":0.25}}}', "ok"),
    ("2024-04_empty.json", "", "empty"),
    ("2024-04_blank.json", "  \n ", "empty"),
    ("2024-04_cut.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2', "corrupt"),
    ("2024-04_nodata.json", '{"info":{"number of battles":5},"data":{}}', "no_data"),
    ("2024-04_nulldata.json", '{"info":{"number of battles":5},"data":null}', "no_data"),
    ("2024-04_zero.json", '{"info":{"number of battles":0},"data":{"X":{"Raw count":2}}}', "zero_battles"),
    ("2024-04_type.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2,"Items":{"orb":"n/a"}}}}', "partial"),
    ("2024-04_frac.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2.5},"Y":{"Raw count":1}}}', "partial"),
    ("2024-04_nohdr.json", '{"data":{"X":{"Raw count":2}}}', "no_header"),
    ("undated.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2}}}', "bad_period"),
    ("2024-04-01_day.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2}}}', "bad_period"),
    ("2024-04_big.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":3000000000}}}', "ok"),
    ("2024-04_a b+c.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2}}}', "ok"),
    ("2024-04_dup.json", '{"info":{"number of battles":4},"data":{"X":{"Raw count":2},"X":{"Raw count":3}}}', "ok"),
    ("2024-04_two.json", '[{"info":{"number of battles":5},"data":{"X":{"Raw count":2}}},'
     '{"info":{"number of battles":10},"data":{"Y":{"Raw count":3}}}]', "ok"),
    ("2024-04_mixed.json", '[{"info":{"number of battles":0},"data":{"X":{"Raw count":2}}},'
     '{"info":{"number of battles":10},"data":{"Y":{"Raw count":3}}}]', "zero_battles"),
    ("2024-04_pretty.json", '{\n "info": {\n  "number of battles": 8\n },\n "data": {\n  "X": {"Raw count": 2,\n   "Moves": {"quickjab": 1.5}}\n }\n}\n', "ok"),
    ("2024-04_trailing.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2}}} trailing', "corrupt"),
    ("2024-04_sidebyside.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2}}}{"data":{}}', "corrupt"),
    ("2024-04_nan.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2,"Usage":NaN}}}', "corrupt"),
    ("2024-04_scalar.json", '42', "no_data"),
    ("2024-04_holes.json", '[1,{"info":{"number of battles":5},"data":{"X":{"Raw count":2}}},null]', "ok"),
    ("2024-04_negative.json", '{"info":{"number of battles":5},"data":{"X":{"Raw count":2,'
     '"Moves":{"":4,"quickjab":0,"side":-1}}}}', "ok"),
]


@pytest.fixture(scope="module")
def odd_files(spark):
    return spark.createDataFrame([(p, b) for p, b, _ in ODD_BODIES], "source_file string, body string")


def test_odd_bodies_status(spark, odd_files):
    got = {r["source_file"]: (r["status"], r["n_rows"]) for r in snapshots.snapshot_status(odd_files).collect()}
    assert {status for status, _ in got.values()} == set(snapshots.STATUS_ORDER)
    for path, body, expected in ODD_BODIES:
        assert got[path][0] == expected, path
        assert got[path] == model.status(path, body), path


def test_odd_bodies_rows(spark, odd_files):
    actual = [_spark_row(r) for r in snapshots.snapshot_rows(odd_files).collect()]
    expected = [_model_row(r) for p, b, _ in ODD_BODIES for r in model.load_rows(p, b)]
    assert_same_rows(actual, expected)
    by_file = {}
    for r in snapshots.snapshot_rows(odd_files).collect():
        by_file.setdefault(r["source_file"], []).append(r)
    assert sorted(r["raw_count"] for r in by_file["2024-04_dup.json"]) == [2, 3]
    assert by_file["2024-04_big.json"][0]["raw_count"] == 3000000000
    assert by_file["2024-04_type.json"][0]["items"] is None
    assert by_file["2024-04_nohdr.json"][0]["usage_ratio"] is None
    assert by_file["undated.json"][0]["period"] == "undated.json"
    two = sorted((r["entity"], r["usage_ratio"]) for r in by_file["2024-04_two.json"])
    assert two == [("X", 0.4), ("Y", 0.3)]
    alpha = [r for r in by_file["2024-01_a.json"] if r["entity"] == "Alpha"][0]
    assert alpha["usage_ratio"] == pytest.approx(0.8)
    gamma = [r for r in by_file["2024-01_a.json"] if r["entity"] == "Gamma"][0]
    assert gamma["usage_reported"] is None


def _landing_frame(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_latest_delivery_and_eligibility(spark):
    t0 = dt.datetime(2024, 2, 1, 0, 0, 0)
    later = dt.datetime(2024, 2, 3, 0, 0, 0)
    rows = [
        (1, "2024-01_a.json", t0, 1, "old"),
        (2, "2024-01_a.json", later, 1, "new"),
        (3, "2024-01_a.json", later, 1, "newest-same-instant"),
        (4, "2024-01_b.JSON", t0, 1, "x"),
        (5, "sub/2024-01_c.json", t0, 1, "x"),
        (6, "2024-01_d.json.tmp", t0, 1, "x"),
        (7, "_2024-01_e.json", t0, 1, "x"),
    ]
    files = intake.eligible_files(_landing_frame(spark, rows)).collect()
    got = {r["source_file"]: (r["delivery_id"], r["body"]) for r in files}
    assert got == {"2024-01_a.json": (3, "newest-same-instant"), "_2024-01_e.json": (7, "x")}


def test_redelivery_report(spark, sf001):
    assert_matches_sql(ingest_jobs.redelivery_report(spark, sf001), sf001, ingest_jobs.REDELIVERY_REPORT_SQL)


def test_load_folder_writes_table_and_status(spark, sf001):
    run = tempfile.mkdtemp(prefix="load-")
    table, status = posixpath.join(run, "usage"), posixpath.join(run, "status")
    rows = ingest_jobs.load_snapshot_folder(spark, sf001, table, status)
    loaded = read_usage_table(spark, table)
    assert_same_rows([_spark_row(r) for r in loaded.collect()], [_spark_row(r) for r in rows.collect()])
    statuses = spark.read.parquet(status)
    per_file = loaded.groupBy("source_file").count()
    mismatch = statuses.join(per_file, "source_file", "left").where(
        F.coalesce(F.col("count"), F.lit(0)) != F.col("n_rows")
    )
    assert mismatch.count() == 0
    # Loading again appends the same rows a second time.
    ingest_jobs.load_snapshot_folder(spark, sf001, table, status)
    assert read_usage_table(spark, table).count() == 2 * rows.count()


def test_load_one_file(spark, sf001):
    landing = read_landing(spark, sf001)
    path = landing.where(F.col("size_bytes") > 100).orderBy("path").first()["path"]
    run = tempfile.mkdtemp(prefix="one-")
    rows = ingest_jobs.load_snapshot_file(spark, sf001, path, posixpath.join(run, "t"), posixpath.join(run, "s"))
    latest = model.latest_eligible(_landing_rows(spark, sf001))
    expected = [_model_row(r) for r in model.load_rows(path, latest[path]["body"])]
    assert_same_rows([_spark_row(r) for r in rows.collect()], expected)
    unknown = ingest_jobs.load_snapshot_file(spark, sf001, "no-such-file.json", posixpath.join(run, "t2"))
    assert unknown.count() == 0


def test_quarantine_keeps_bodies(spark, sf001):
    folder = tempfile.mkdtemp(prefix="quarantine-")
    listed = ingest_jobs.quarantine_bad_snapshots(spark, sf001, folder).collect()
    latest = model.latest_eligible(_landing_rows(spark, sf001))
    expected = {
        p for p, d in latest.items() if model.status(p, d["body"])[0] in ("empty", "corrupt", "no_data", "zero_battles")
    }
    assert {r["source_file"] for r in listed} == expected
    for r in listed:
        with open(os.path.join(folder, r["source_file"]), encoding="utf-8") as fh:
            assert fh.read() == latest[r["source_file"]]["body"]


def _writable_copy(spark, tables_dir) -> str:
    table = posixpath.join(tempfile.mkdtemp(prefix="table-"), "usage")
    append_usage_rows(read_usage(spark, tables_dir), table)
    return table


def test_incremental_load_is_exactly_once(spark, sf001):
    table = _writable_copy(spark, sf001)
    before = read_usage_table(spark, table).count()
    known = {r["source_file"] for r in read_usage_table(spark, table).select("source_file").distinct().collect()}
    latest = model.latest_eligible(_landing_rows(spark, sf001))
    new_rows = [_model_row(r) for p, d in latest.items() if p not in known for r in model.load_rows(p, d["body"])]
    first = ingest_jobs.incremental_snapshot_load(spark, sf001, table)
    assert_same_rows([_spark_row(r) for r in first.collect()], new_rows)
    assert read_usage_table(spark, table).count() == before + len(new_rows)
    second = ingest_jobs.incremental_snapshot_load(spark, sf001, table)
    assert second.count() == 0
    assert read_usage_table(spark, table).count() == before + len(new_rows)


def test_incremental_load_resumes_after_a_stop(spark, sf001):
    table = _writable_copy(spark, sf001)
    before = read_usage_table(spark, table).count()
    files = intake.eligible_files(read_landing(spark, sf001))
    known = read_usage_table(spark, table).select("source_file").distinct()
    new_files = files.join(known, "source_file", "left_anti")
    # A stop part-way: only some of the new files made it into the table.
    some = new_files.orderBy("source_file").limit(3)
    append_usage_rows(snapshots.snapshot_rows(some), table)
    ingest_jobs.incremental_snapshot_load(spark, sf001, table)
    total = read_usage_table(spark, table)
    expected_new = snapshots.snapshot_rows(new_files).count()
    assert total.count() == before + expected_new
    dup = total.groupBy(*[c for c in USAGE_COLUMNS if c not in FACET_COLUMNS]).count().where("count > 1")
    base_dups = read_usage(spark, sf001).groupBy(*[c for c in USAGE_COLUMNS if c not in FACET_COLUMNS]).count().where("count > 1")
    assert dup.count() == base_dups.count()


def test_replace_is_idempotent(spark, sf001):
    table = _writable_copy(spark, sf001)
    history = [_spark_row(r) for r in read_usage(spark, sf001).collect()]
    latest = model.latest_eligible(_landing_rows(spark, sf001))
    loaded = {p: [_model_row(r) for r in model.load_rows(p, d["body"])] for p, d in latest.items()}
    replacing = {p for p, rows in loaded.items() if rows}
    expected = [r for r in history if r[-1] not in replacing] + [r for p in replacing for r in loaded[p]]
    once = [_spark_row(r) for r in ingest_jobs.replace_snapshot_deliveries(spark, sf001, table).collect()]
    assert_same_rows(once, expected)
    twice = [_spark_row(r) for r in ingest_jobs.replace_snapshot_deliveries(spark, sf001, table).collect()]
    assert_same_rows(twice, expected)


def test_read_real_folder(spark):
    folder = tempfile.mkdtemp(prefix="intake-")
    bodies = {p: b for p, b, _ in ODD_BODIES}
    bodies["_first.json"] = '{"info": {"number of battles": 4}, "data": {"X": {"Raw count": 2}}}'
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a snapshot")
    files = intake.read_intake_folder(spark, folder)
    assert {r["source_file"] for r in files.select("source_file").collect()} == set(bodies)
    actual = [_spark_row(r) for r in snapshots.snapshot_rows(files).collect()]
    expected = [_model_row(r) for p, b in bodies.items() for r in model.load_rows(p, b)]
    assert_same_rows(actual, expected)
    statuses = {r["source_file"]: r["status"] for r in snapshots.snapshot_status(files).collect()}
    assert statuses == {p: model.status(p, b)[0] for p, b in bodies.items()}
    assert statuses["2024-04_empty.json"] == "empty"


def test_replacing_a_file_keeps_the_others_of_an_empty_period(spark):
    # Names that begin with "_" have the empty period, which Parquet folders store as null.
    def landing(count: int, names: list[str]) -> str:
        body = f'{{"info": {{"number of battles": 10}}, "data": {{"X": {{"Raw count": {count}}}}}}}'
        rows = [(i, name, dt.datetime(2024, 1, 1), len(body), body) for i, name in enumerate(names)]
        folder = tempfile.mkdtemp(prefix="underscore-")
        spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(posixpath.join(folder, "landing_files.parquet"))
        return folder

    table = posixpath.join(tempfile.mkdtemp(prefix="table-"), "usage")
    ingest_jobs.load_snapshot_folder(spark, landing(1, ["_a.json", "_b.json"]), table)
    for _ in range(2):
        merged = ingest_jobs.replace_snapshot_deliveries(spark, landing(5, ["_a.json"]), table)
        found = sorted((r["source_file"], r["raw_count"], r["period"]) for r in merged.collect())
        assert found == [("_a.json", 5, ""), ("_b.json", 1, "")]


def test_loads_are_recorded_once_after_a_stop(spark, sf001):
    table = _writable_copy(spark, sf001)
    state = posixpath.join(tempfile.mkdtemp(prefix="state-"), "s")
    files = intake.eligible_files(read_landing(spark, sf001))
    known = read_usage_table(spark, table).select("source_file").distinct()
    # A stop after the append and before the record.
    append_usage_rows(snapshots.snapshot_rows(files.join(known, "source_file", "left_anti")), table)
    before = read_usage_table(spark, table).count()
    for _ in range(2):
        assert ingest_jobs.incremental_snapshot_load(spark, sf001, table, state).count() == 0
    assert read_usage_table(spark, table).count() == before
    recorded = [r["source_file"] for r in spark.read.parquet(posixpath.join(state, "loaded_files")).collect()]
    assert sorted(recorded) == sorted(r["source_file"] for r in files.select("source_file").collect())

"""Snapshot bodies that are nearly right (made up for the test), with hand-written results."""

from __future__ import annotations

import pytest

from usagelens.sources import snapshots

HEAD = '{"info": {"number of battles": 10}, "data": '
CASES = {
    # name: (body, status, [(entity, raw_count, usage_reported)], n_entities)
    "2024-01_value.json": (HEAD + '{"X": 5, "Y": {"Raw count": 2}}}', "partial", [("X", None, None), ("Y", 2, None)], 2),
    "2024-01_quotes.json": ("{'info': {'number of battles': 10}, 'data': {'X': {'Raw count': 1}}}", "corrupt", [], None),
    "2024-01_tab.json": (HEAD + '{"X\ty": {"Raw count": 1}}}', "corrupt", [], None),
    "2024-01_nan.json": (HEAD + '{"X": {"Raw count": 1, "Usage": "NaN"}}}', "partial", [("X", 1, None)], 1),
    "2024-01_inf.json": (HEAD + '{"X": {"Raw count": 1, "Usage": "Infinity"}}}', "partial", [("X", 1, None)], 1),
    "2024-01_null.json": (HEAD + "null}", "no_data", [], 0),
    "2024-01_twice.json": (HEAD + '{"X": {"Raw count": 1}, "X": {"Raw count": 3}}}', "ok", [("X", 1, None), ("X", 3, None)], 2),
    "2024-01\n_line.json": (HEAD + '{"X": {"Raw count": 1}}}', "bad_period", [("X", 1, None)], 1),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_nearly_right_bodies(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        files = spark.createDataFrame([(name, case[0]) for name, case in CASES.items()], "source_file string, body string")
        rows = snapshots.snapshot_rows(files).collect()
        statuses = {r["source_file"]: (r["status"], r["n_rows"]) for r in snapshots.snapshot_status(files).collect()}
        documents = {r["source_file"]: r["n_entities"] for r in snapshots.snapshot_documents(files).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    for name, (_, status, expected, n_entities) in CASES.items():
        own = [(r["entity"], r["raw_count"], r["usage_reported"]) for r in rows if r["source_file"] == name]
        assert (sorted(own, key=str), statuses[name], documents.get(name)) == (sorted(expected, key=str), (status, len(expected)), n_entities), name

"""Missing months and file-by-file reconciliation, against plain Python over the same tables."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from usagelens.operators import coverage
from usagelens.plans import ingest_jobs
from usagelens.schema import USAGE_SCHEMA
from usagelens.sources.tables import read_usage

NAME = re.compile(r"(\d{4})-(0[1-9]|1[0-2])_(.+)-([0-9]+)-([^-]+)\.json", re.S | re.A)


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_missing_months(spark, sf):
    tables = os.path.join(data_root(), sf)
    loaded = {r[0] for r in read_usage(spark, tables).select("source_file").distinct().collect()}
    status = {r["source_file"]: r["n_rows"] for r in ingest_jobs.snapshot_load_status(spark, tables).collect()}
    months: dict[tuple, dict[int, list]] = {}
    for name in loaded | status.keys():
        if m := NAME.fullmatch(name):
            month = int(m[1]) * 12 + int(m[2]) - 1
            seen = months.setdefault((m[3], m[4]), {}).setdefault(month, [False, False])
            seen[0] |= name in loaded
            seen[1] |= status.get(name, 0) > 0
    expected = {
        (fmt, cutoff, f"{m // 12:04d}-{m % 12 + 1:02d}", own.get(m, [False, False])[1])
        for (fmt, cutoff), own in months.items()
        for m in range(min(own), max(own) + 1)
        if not own.get(m, [False])[0]
    }
    found = [tuple(r) for r in ingest_jobs.missing_snapshots(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_reconciliation(spark, sf001):
    def usage(rows):
        empty = dict.fromkeys(USAGE_SCHEMA.fieldNames())
        return spark.createDataFrame([tuple({**empty, "period": "2024-01", **r}.values()) for r in rows], USAGE_SCHEMA)

    table = usage(
        [{"entity": "A", "source_file": "f", "raw_count": 1, "items": {"x": 1.0, "y": 2.0}}] * 2
        + [{"entity": "B", "source_file": "f", "items": None}, {"entity": "C", "source_file": "f"}, {"entity": "A", "source_file": "gone"}]
    )
    waiting = usage(
        [
            {"entity": "A", "source_file": "f", "raw_count": 1, "items": {"y": 2.0, "x": 1.0}},
            {"entity": "B", "source_file": "f", "items": {}},
            {"entity": "D", "source_file": "f"},
        ]
    )
    eligible = spark.createDataFrame([("f",), ("blank",)], "source_file string")
    found = {r[0]: tuple(r)[1:] for r in coverage.reconcile_usage_table(table, eligible, waiting).collect()}
    assert found == {"f": (True, True, 3, 3, 1, 1, 1), "gone": (True, False, 1, 0, 0, 1, 0), "blank": (False, True, 0, 0, 0, 0, 0)}

    whole = ingest_jobs.reconcile_usage_table(spark, sf001)
    names = read_usage(spark, sf001).select("source_file").distinct()
    assert whole.where("in_table").count() == names.count()
    assert whole.where(F.col("n_changed") > F.least("n_table", "n_intake")).count() == 0

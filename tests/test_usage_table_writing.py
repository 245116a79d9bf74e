"""How loaded rows are spread over the files of the usage table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from usagelens.schema import USAGE_SCHEMA
from usagelens.sources import usage_table
from usagelens.sources.usage_table import (
    SNAPSHOTS_PER_FILE,
    append_usage_rows,
    read_loaded_table,
    rows_of_files,
    rows_of_periods,
)


def test_each_snapshot_stays_whole(spark):
    names = [("2024-01", f"2024-01_{i}.json") for i in range(20 * SNAPSHOTS_PER_FILE)] + [("2024-02", "2024-02_a.json"), ("", "_x.json")]
    pairs = spark.createDataFrame(names, "period string, source_file string").withColumn("entity", F.explode(F.array(F.lit("A"), F.lit("B"))))
    rows = pairs.select(*(f.name if f.name in pairs.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in USAGE_SCHEMA))
    table = os.path.join(tempfile.mkdtemp(prefix="writing-"), "usage")
    append_usage_rows(rows, table)
    stored = read_loaded_table(spark, table)
    assert stored.count() == 2 * len(names)
    written = stored.select("source_file", F.input_file_name().alias("file")).distinct()
    assert written.count() == len(names)  # each snapshot file lies whole in one file
    periods = {r["period"] for r in stored.select("period").distinct().collect()}
    assert periods == {"2024-01", "2024-02", ""}


def test_wide_rows_stay_in_place_to_find_those_of_some_files(spark, monkeypatch):
    rows = spark.createDataFrame([(f"e{i}", f"2024-0{i % 3}", f"f{i % 5}") for i in range(30)], "entity string, period string, source_file string")
    usage = rows.select(*(f.name if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in USAGE_SCHEMA))
    files = spark.createDataFrame([("f1", "2024-01"), ("f3", "2024-02")], "source_file string, period string")

    def found() -> list:
        return [rows_of_files(usage, files, keep=True), rows_of_files(usage, files, keep=False), rows_of_periods(usage, files)]

    def entities(df) -> list[str]:
        return sorted(r["entity"] for r in df.collect())

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = found()
        assert not any("hashpartitioning" in df._jdf.queryExecution().executedPlan().toString() for df in sent)
        monkeypatch.setattr(usage_table, "BROADCAST_VALUES", 1)
        shuffled = found()
        assert all("hashpartitioning" in df._jdf.queryExecution().executedPlan().toString() for df in shuffled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expected = [
        sorted(f"e{i}" for i in range(30) if i % 5 in (1, 3)),
        sorted(f"e{i}" for i in range(30) if i % 5 not in (1, 3)),
        sorted(f"e{i}" for i in range(30) if i % 3 in (1, 2)),
    ]
    assert [entities(df) for df in sent] == [entities(df) for df in shuffled] == expected

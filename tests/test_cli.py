"""The command line runs jobs by name."""

from __future__ import annotations

import tempfile

from usagelens.__main__ import main
from usagelens.plans import catalog


def test_catalog_lists_the_jobs():
    names = catalog.jobs()
    for name in ("mean_usage", "item_totals", "load_snapshot_folder", "batch_report_requests",
                 "stream_usage_totals", "explode_items", "read_usage_table"):
        assert name in names


def test_run_a_job_with_parameters(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="cli-") + "/items"
    assert main(["item_totals", sf001, "--param", "entity=Glimmerfang", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["item", "total_weight"] and written.count() > 0
    assert main(["top_usage_pct", sf001, "--param", "n=3", "--show", "3"]) == 0
    assert "usage_pct" in capsys.readouterr().out

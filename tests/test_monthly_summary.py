"""The stored monthly summary equals one made from scratch, also after a stop."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from usagelens.plans import ingest_jobs, table_jobs
from usagelens.sources import usage_table
from usagelens.sources.tables import read_usage_table


def from_scratch(spark, table: str) -> list[tuple]:
    usage_table.read_loaded_table(spark, table).createOrReplaceTempView("loaded")
    query = """SELECT period, entity, count(*), sum(raw_count), avg(usage_ratio) FROM loaded GROUP BY period, entity"""
    return [tuple(r) for r in spark.sql(query).collect()]


def new_table(spark, tables: str, path) -> str:
    usage_table.copy_usage_rows(read_usage_table(spark, f"{tables}/usage_history.parquet"), str(path))
    return str(path)


def test_refresh(spark, sf0001, tmp_path):
    table = new_table(spark, sf0001, tmp_path / "usage")
    before = {tuple(r) for r in usage_table.read_loaded_table(spark, table).select("period", "source_file").distinct().collect()}
    rows = [tuple(r) for r in table_jobs.refresh_monthly_usage(spark, sf0001, table).collect()]
    assert_same_rows([r[:5] for r in rows], from_scratch(spark, table))
    after = {tuple(r) for r in usage_table.read_loaded_table(spark, table).select("period", "source_file").distinct().collect()}
    assert after > before
    assert {r[0] for r in rows if r[5]} == {period for period, _ in after - before}

    again = [tuple(r) for r in table_jobs.refresh_monthly_usage(spark, sf0001, table).collect()]
    assert not any(r[5] for r in again)
    assert_same_rows([r[:5] for r in again], [r[:5] for r in rows])


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_at", ["first summary", "load", "record", "summary", "half of the summary"])
def test_stop_and_run_again(spark, sf0001, tmp_path, monkeypatch, stop_at):
    def stop(*args):
        raise Stopped

    whole = new_table(spark, sf0001, tmp_path / "whole")
    table_jobs.refresh_monthly_usage(spark, sf0001, whole)
    table = new_table(spark, sf0001, tmp_path / "stopped")
    write = table_jobs.summarise_months
    written = []

    def write_some(usage, periods, path):
        written.append(path)
        if stop_at == "first summary" or len(written) == 2:
            if stop_at == "half of the summary":
                write(usage, periods[::2], path)
            raise Stopped
        write(usage, periods, path)

    with monkeypatch.context() as patched:
        if stop_at in ("load", "record"):
            patched.setattr(ingest_jobs, "append_usage_rows" if stop_at == "load" else "_record_loads", stop)
        else:
            patched.setattr(table_jobs, "summarise_months", write_some)
        with pytest.raises(Stopped):
            table_jobs.refresh_monthly_usage(spark, sf0001, table)
    found = [tuple(r)[:5] for r in table_jobs.refresh_monthly_usage(spark, sf0001, table).collect()]
    assert_same_rows(found, from_scratch(spark, whole))
    assert_same_rows(from_scratch(spark, table), from_scratch(spark, whole))

"""Physical plans: filters and column pruning reach the Parquet scan, top-n
is a single top-k step, and no Python runs in the hot path of the rankings."""

from __future__ import annotations

from usagelens.operators import facets, timeseries, usage
from usagelens.sources.tables import read_usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_entity_filter_is_pushed_to_the_scan(spark, sf001):
    df = facets.facet_totals(read_usage(spark, sf001), "Glimmerfang", "items", "item")
    plan = _plan(df)
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(entity,Glimmerfang)" in pushed.split("]")[0]


def test_facet_query_reads_only_its_map(spark, sf001):
    df = facets.facet_totals(read_usage(spark, sf001), "Glimmerfang", "items", "item")
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    schema = scan[scan.index("ReadSchema"):]
    assert "items" in schema and "moves" not in schema and "teammates" not in schema


def test_top_n_is_a_top_k(spark, sf001):
    df = usage.top_usage_pct(read_usage(spark, sf001), 20)
    assert "TakeOrderedAndProject" in _plan(df)


def test_period_range_is_pushed(spark, sf001):
    df = usage.mean_usage_in_range(read_usage(spark, sf001), "2016-01", "2017-12")
    plan = _plan(df)
    assert "GreaterThanOrEqual(period,2016-01)" in plan and "LessThanOrEqual(period,2017-12)" in plan


def test_series_scans_once_for_all_names(spark, sf001):
    df = timeseries.usage_series(read_usage(spark, sf001), ["Glimmerfang", "Tarpho", "Bako"])
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    pushed = plan[plan.index("PushedFilters"):]
    assert "In(entit" in pushed


def test_rankings_stay_in_the_jvm(spark, sf001):
    for df in (
        usage.mean_usage(read_usage(spark, sf001)),
        facets.move_history(read_usage(spark, sf001), "Gale Kick"),
        timeseries.monthly_usage_ranking(read_usage(spark, sf001)),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_bodies_are_not_shuffled_to_find_latest_deliveries(spark, sf001):
    from usagelens.sources import intake
    from usagelens.sources.tables import read_landing

    plan = _plan(intake.eligible_files(read_landing(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The only exchange carries the small columns, never the bodies.
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "body" not in line


def test_usage_filters_prune_partitions_of_written_tables(spark, sf001, tmp_path):
    from usagelens.sources.tables import read_usage_table
    from usagelens.sources.usage_table import append_usage_rows

    table = str(tmp_path / "usage")
    append_usage_rows(read_usage(spark, sf001).where("period like '2016%'"), table)
    df = usage.mean_usage_in_range(read_usage_table(spark, table), "2016-03", "2016-04")
    plan = _plan(df)
    filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "(period#" in filters and ">= 2016-03" in filters and "<= 2016-04" in filters

"""Request and profile reports against their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_matches_sql, data_root
from usagelens.operators import reports
from usagelens.plans import model_jobs as M
from usagelens.sources.tables import read_requests, read_usage


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_batch_report_requests(spark, sf):
    tables = os.path.join(data_root(), sf)
    assert_matches_sql(M.batch_report_requests(spark, tables), tables, M.BATCH_REPORT_REQUESTS_SQL)


def test_batch_report_requests_without_broadcast(spark, sf001):
    df = reports.batch_report_requests(read_usage(spark, sf001), read_requests(spark, sf001), broadcast_rows=0)
    assert_matches_sql(df, sf001, M.BATCH_REPORT_REQUESTS_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_entity_profile_report(spark, sf):
    tables = os.path.join(data_root(), sf)
    assert_matches_sql(M.entity_profile_report(spark, tables), tables, M.ENTITY_PROFILE_REPORT_SQL)


def test_unknown_entity_profile_is_empty(spark, sf001):
    assert M.entity_profile_report(spark, sf001, entity="no such entity").count() == 0

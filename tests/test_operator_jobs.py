"""The single-operator jobs against expected-result SQL and the loading model."""

from __future__ import annotations

import pytest

from tests import snapshot_model as model
from tests.conftest import assert_matches_sql, assert_same_rows
from usagelens.plans import ingest_jobs
from usagelens.plans import operator_jobs as O
from usagelens.sources.tables import read_landing

CASES = [
    (O.filter_entity, O.FILTER_ENTITY_SQL),
    (O.filter_period_range, O.FILTER_PERIOD_RANGE_SQL),
    (O.explode_items, O.EXPLODE_ITEMS_SQL),
    (O.explode_moves, O.EXPLODE_MOVES_SQL),
    (O.explode_teammates, O.EXPLODE_TEAMMATES_SQL),
    (O.explode_spreads, O.EXPLODE_SPREADS_SQL),
    (O.normalize_move_key_job, O.NORMALIZE_MOVE_KEY_SQL),
    (O.nature_from_spread_job, O.NATURE_FROM_SPREAD_SQL),
    (O.ratio_to_percent_job, O.RATIO_TO_PERCENT_SQL),
    (O.period_to_date_job, O.PERIOD_TO_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operator_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def _latest(spark, tables_dir):
    return model.latest_eligible([r.asDict() for r in read_landing(spark, tables_dir).collect()])


def test_battle_counts_and_entities(spark, sf001):
    latest = _latest(spark, sf001)
    docs = [row for p, d in latest.items() for row in model.documents(p, d["body"])]
    battles = [tuple(r) for r in O.snapshot_battle_count(spark, sf001).collect()]
    assert_same_rows(battles, [(p, i, b) for p, i, b, _ in docs])
    per_doc = {}
    for r in O.snapshot_explode_entities(spark, sf001).collect():
        per_doc[(r["source_file"], r["doc_index"])] = per_doc.get((r["source_file"], r["doc_index"]), 0) + 1
    assert {k: v for k, v in per_doc.items()} == {(p, i): n for p, i, _, n in docs if n}


def test_lineage_and_periods(spark, sf001):
    latest = _latest(spark, sf001)
    lineage = {r["source_file"]: r["n_rows"] for r in O.source_lineage(spark, sf001).collect()}
    expected = {p: len(model.load_rows(p, d["body"])) for p, d in latest.items()}
    assert lineage == {p: n for p, n in expected.items() if n}
    periods = {r["source_file"]: r["period"] for r in O.period_from_filename(spark, sf001).collect()}
    assert periods == {p: model.period_of(p) for p in latest}


def test_empty_files_add_nothing(spark, sf001):
    latest = _latest(spark, sf001)
    got = {r["source_file"]: r["n_rows"] for r in ingest_jobs.empty_snapshot_files(spark, sf001).collect()}
    assert got == {p: 0 for p, d in latest.items() if not d["body"].strip()}

"""Similarity, approximate aggregates and models: brute force, exact counts
and held-out checks on rows the tests build."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_root, duck
from usagelens.operators import approx, models, similarity
from usagelens.plans import model_jobs as M
from usagelens.plans import usage_jobs as J
from usagelens.schema import USAGE_SCHEMA
from usagelens.sources.tables import read_usage

MOVE_VECTORS_SQL = """
SELECT entity, e.key AS move, sum(e.value) AS weight
FROM (SELECT entity, unnest(map_entries(moves)) AS e FROM usage_history) GROUP BY entity, e.key
"""


@pytest.mark.parametrize("sf,block_size", [("sf0.01", 64), ("sf0.01", 4096), ("odd", 100)])
def test_move_similarity_matches_brute_force(spark, sf, block_size):
    tables = os.path.join(data_root(), sf)
    vectors = defaultdict(dict)
    for entity, move, weight in duck(tables).execute(MOVE_VECTORS_SQL).fetchall():
        if weight is not None and weight != 0:
            vectors[entity][move] = weight
    names = sorted(e for e, v in vectors.items() if math.sqrt(sum(w * w for w in v.values())) > 0)
    vocab = sorted({m for e in names for m in vectors[e]})
    col = {m: i for i, m in enumerate(vocab)}
    mat = np.zeros((len(names), len(vocab)))
    for i, e in enumerate(names):
        for m, w in vectors[e].items():
            mat[i, col[m]] = w
    mat /= np.linalg.norm(mat, axis=1)[:, None]
    sims = mat @ mat.T
    k = 5
    got = similarity.entity_move_similarity(read_usage(spark, tables), k=k, block_size=block_size).collect()
    by_entity = defaultdict(list)
    for r in got:
        by_entity[r["entity"]].append((r["rank"], r["other"], r["similarity"]))
    assert set(by_entity) == set(names)
    for i, e in enumerate(names):
        ranked = sorted(((-sims[i, j], names[j]) for j in range(len(names)) if j != i))[:k]
        rows = sorted(by_entity[e])
        assert [r[0] for r in rows] == list(range(1, len(ranked) + 1))
        for (rank, other, value), (neg, name) in zip(rows, ranked):
            assert value == pytest.approx(-neg, abs=1e-9)
            if other != name:
                # Only an exact tie may swap names.
                assert value == pytest.approx(sims[i, names.index(name)], abs=1e-9)


EXACT_DISTINCT_SQL = "SELECT period, count(DISTINCT entity) FROM usage_history GROUP BY period"
RATIOS_SQL = "SELECT period, usage_ratio FROM usage_history WHERE usage_ratio IS NOT NULL"
MOVE_WEIGHTS_SQL = """
SELECT period, e.key, sum(e.value) FROM (SELECT period, unnest(map_entries(moves)) AS e FROM usage_history)
GROUP BY period, e.key
"""


def test_approx_distinct_within_bound(spark, sf001):
    exact = dict(duck(sf001).execute(EXACT_DISTINCT_SQL).fetchall())
    got = {r["period"]: r["n_entities_est"] for r in J.approx_distinct_entities_per_period(spark, sf001).collect()}
    assert set(got) == set(exact)
    for period, n in exact.items():
        assert abs(got[period] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf001):
    values = defaultdict(list)
    for period, ratio in duck(sf001).execute(RATIOS_SQL).fetchall():
        values[period].append(ratio)
    got = {r["period"]: r for r in J.approx_usage_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for period, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[period]
        assert row["n_values"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = row[name]
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert first - slack <= target <= last + slack


def test_heavy_hitters(spark, sf001):
    weights = defaultdict(dict)
    for period, move, w in duck(sf001).execute(MOVE_WEIGHTS_SQL).fetchall():
        weights[period][move] = w
    got = {(r["period"], r["move"]): r["est_weight"] for r in J.approx_move_heavy_hitters(spark, sf001).collect()}
    for period, moves in weights.items():
        total = sum(w for w in moves.values() if w is not None)
        for move, w in moves.items():
            share = w / total if total else None
            if share is not None and share >= 0.01:
                assert got[(period, move)] == pytest.approx(w, rel=0.01)
            if share is not None and share < 0.005:
                assert (period, move) not in got


def _usage_rows(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(USAGE_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in USAGE_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, USAGE_SCHEMA)


def test_clusters_separate_disjoint_roles(spark):
    # Made-up entities: two roles with disjoint move sets.
    rows = []
    for i in range(6):
        rows.append({"entity": f"attacker{i}", "moves": {"strike": 10.0 + i, "slash": 5.0}, "period": "2024-01", "source_file": "f"})
        rows.append({"entity": f"support{i}", "moves": {"heal": 8.0, "guard": 4.0 + i}, "period": "2024-01", "source_file": "f"})
    got = models.entity_clusters_by_moves(_usage_rows(spark, rows), k=2).collect()
    cluster = {r["entity"]: r["cluster"] for r in got}
    attackers = {cluster[f"attacker{i}"] for i in range(6)}
    supports = {cluster[f"support{i}"] for i in range(6)}
    assert len(attackers) == 1 and len(supports) == 1 and attackers != supports
    tops = {r["cluster_top_move"] for r in got if r["entity"].startswith("attacker")}
    assert tops == {"strike"}


def test_recommendations_recover_a_held_out_item(spark):
    # Made-up item weights: every entity of a group carries the same three
    # items except one, whose third item is held out.
    rows = []
    for i in range(8):
        items = {"orb": 30.0, "band": 20.0, "berry": 10.0} if i else {"orb": 30.0, "band": 20.0}
        rows.append({"entity": f"e{i}", "items": items, "period": "2024-01", "source_file": "f"})
        rows.append({"entity": f"g{i}", "items": {"scarf": 30.0, "plate": 20.0}, "period": "2024-01", "source_file": "f"})
    got = models.item_recommendations(_usage_rows(spark, rows), k=1).collect()
    top = {r["entity"]: r["item"] for r in got if r["rank"] == 1}
    assert top["e0"] == "berry"
    used = {("e0", "orb"), ("e0", "band")}
    assert not any((r["entity"], r["item"]) in used for r in got)


def test_forecast_matches_least_squares(spark, sf001):
    usage = read_usage(spark, sf001)
    got = {r["entity"]: r for r in M.usage_forecast(spark, sf001).collect()}
    monthly = duck(sf001).execute(
        """SELECT entity, period, avg(usage_ratio) FROM usage_history
           WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY entity, period
           HAVING avg(usage_ratio) IS NOT NULL"""
    ).fetchall()

    def idx(p):
        return int(p[:4]) * 12 + int(p[5:7]) - 1

    last = max(idx(p) for _, p, _ in monthly)
    series = defaultdict(list)
    own_last = {}
    for e, p, _ in monthly:
        own_last[e] = max(own_last.get(e, 0), idx(p))
    for e, p, y in monthly:
        if idx(p) > own_last[e] - 12:
            series[e].append((idx(p), y))
    assert set(got) == set(series)
    for e, pts in series.items():
        xs = np.array([x for x, _ in pts], dtype=float)
        ys = np.array([y for _, y in pts])
        if len(pts) > 1 and np.ptp(xs) > 0:
            slope, intercept = np.polyfit(xs, ys, 1)
            trend = slope * (own_last[e] + 1) + intercept - ys.mean()
            expected = max(0.0, ys.mean() + models.TREND_SHARE * trend)
        else:
            expected = max(0.0, ys.mean())
        assert got[e]["forecast_ratio"] == pytest.approx(expected, rel=1e-6, abs=1e-9)
        assert got[e]["n_months"] == len(pts)
    nxt = last + 1
    assert {r["period"] for r in got.values()} == {f"{nxt // 12:04d}-{nxt % 12 + 1:02d}"}
    assert usage.count() > 0


def test_forecast_follows_a_trend(spark):
    # Made-up linear trend: the forecast goes part of the way from the mean to the next month.
    rows = [
        {"entity": "riser", "usage_ratio": 0.1 + 0.01 * m, "period": f"2024-{m + 1:02d}", "source_file": "f"}
        for m in range(11)
    ]
    got = models.usage_forecast(_usage_rows(spark, rows)).collect()
    assert got[0]["period"] == "2024-12"
    assert got[0]["forecast_ratio"] == pytest.approx(0.15 + models.TREND_SHARE * 0.06)


def test_approx_operators_on_odd_rows(spark):
    rows = [
        {"entity": "A", "usage_ratio": None, "period": "2024-01", "source_file": "f", "moves": {"": 1.0}},
        {"entity": "A", "usage_ratio": 0.5, "period": "2024-01", "source_file": "f", "moves": None},
        {"entity": "a", "usage_ratio": 0.5, "period": "2024-01", "source_file": "f", "moves": {"x": -1.0}},
    ]
    usage = _usage_rows(spark, rows)
    distinct = approx.approx_distinct_entities_per_period(usage).collect()
    assert distinct[0]["n_entities_est"] == 2.0
    q = approx.approx_usage_quantiles(usage).collect()
    assert q[0]["n_values"] == 2 and q[0]["p50"] == 0.5


@pytest.mark.parametrize("block_size", [16, 1024])
def test_unused_item_scores_match_brute_force(spark, sf001, block_size):
    model, indexed = models.item_factor_model(read_usage(spark, sf001))
    got = models.unused_item_scores(model, indexed, k=3, block_size=block_size).collect()
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    used = defaultdict(set)
    for r in indexed.select("user", "product").collect():
        used[r["user"]].add(r["product"])
    by_user = defaultdict(list)
    for r in got:
        by_user[r["user"]].append((r["rank"], r["product"], r["score"]))
    assert set(by_user) == set(used)
    for user, rows in by_user.items():
        scored = sorted((-float(users[user] @ items[p]), p) for p in items if p not in used[user])[:3]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(scored) + 1))
        for (_, product, score), (neg, expected) in zip(rows, scored):
            assert score == pytest.approx(-neg, rel=1e-5, abs=1e-6)
            assert product not in used[user]


def test_backtest_equals_forecasts_of_the_past(spark, sf001):
    """Each month's forecast is what usage_forecast gives where the table ends before it."""
    usage = read_usage(spark, sf001).select("entity", "period", "usage_ratio").checkpoint()
    rows = [r for r in models.forecast_backtest(usage).collect()]
    for month in ("2017-03", "2021-11", "2025-10"):
        known = {r["entity"]: r for r in models.usage_forecast(usage.where(usage.period < month)).collect()}
        tested = [r for r in rows if r["period"] == month]
        assert tested
        for r in tested:
            assert r["forecast"] == pytest.approx(known[r["entity"]]["forecast_ratio"], abs=1e-9)
            assert r["previous"] == pytest.approx(known[r["entity"]]["last_ratio"])
    assert len(rows) > 1000
    assert sum(abs(r["forecast"] - r["actual"]) for r in rows) <= sum(abs(r["previous"] - r["actual"]) for r in rows)

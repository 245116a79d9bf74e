"""Teammate-graph algorithms against plain-Python versions of the same
definitions, on weights computed independently with DuckDB."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

import os

from tests.conftest import data_root, duck
from usagelens.operators import teammates
from usagelens.plans import usage_jobs as J

WEIGHTS_SQL = """
SELECT entity AS src, e.key AS dst, sum(e.value) AS weight
FROM (SELECT entity, unnest(map_entries(teammates)) AS e FROM usage_history)
WHERE e.key <> entity GROUP BY entity, e.key
"""
NODES_SQL = """
SELECT entity FROM usage_history
UNION SELECT unnest(map_keys(teammates)) FROM usage_history
"""


def _graph(tables_dir):
    con = duck(tables_dir)
    weights = con.execute(WEIGHTS_SQL).fetchall()
    nodes = sorted({r[0] for r in con.execute(NODES_SQL).fetchall()})
    return nodes, weights


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_components_match_union_find(spark, tables):
    nodes, weights = _graph(tables)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, w in weights:
        if w is not None and w >= 1.0:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {r["entity"]: r["component"] for r in J.teammate_graph_components(spark, tables).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A path a0 - a1 - ... - a39 needs label propagation to cross it.
    names = [f"a{i:02d}" for i in range(40)]
    pairs = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in names + ["zz"]], "node string")
    got = {r["entity"]: r["component"] for r in teammates.connected_components(nodes, pairs).collect()}
    assert got == {**{n: "a00" for n in names}, "zz": "zz"}


def test_pagerank_matches_power_iteration(spark, tables):
    nodes, weights = _graph(tables)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros((n, n))
    for a, b, w in weights:
        if w is not None and w > 0:
            out[index[a], index[b]] += w
    totals = out.sum(axis=1)
    dangling = totals == 0
    trans = np.divide(out, totals[:, None], out=np.zeros_like(out), where=~dangling[:, None])
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = 0.15 / n + 0.85 * (pr @ trans + pr[dangling].sum() / n)
        if np.abs(new - pr).max() < 1e-15:
            pr = new
            break
        pr = new
    got = {r["entity"]: r["pagerank"] for r in J.teammate_pagerank(spark, tables).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for name, value in got.items():
        assert value == pytest.approx(pr[index[name]], rel=1e-5)

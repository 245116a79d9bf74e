"""Teammate communities against the definition of modularity, computed with numpy."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

from tests.conftest import duck
from usagelens.operators.communities import communities, teammate_communities
from usagelens.sources.tables import read_usage

PAIRS_SQL = """
SELECT least(entity, e.key) AS a, greatest(entity, e.key) AS b, sum(e.value) AS weight
FROM (SELECT entity, unnest(map_entries(teammates)) AS e FROM usage_history)
WHERE e.key <> entity GROUP BY ALL HAVING sum(e.value) > 0
"""


def _matrix(pairs):
    names = sorted({n for p in pairs for n in p[:2]})
    index = {n: i for i, n in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for a, b, w in pairs:
        links[index[a], index[b]] = links[index[b], index[a]] = w
    return names, links


def _modularity(links, labels):
    member = (labels[:, None] == np.unique(labels)).astype(float)
    share = links.sum(axis=1) @ member / links.sum()
    return np.trace(member.T @ links @ member) / links.sum() - (share**2).sum()


def _check_optimal(links, labels):
    """No single move or merger helps, and every community is connected."""
    _, labels = np.unique(labels, return_inverse=True)
    n, twice, degree = len(links), links.sum(), links.sum(axis=1)
    member = np.eye(labels.max() + 2)[labels]  # the last column is an empty community
    toward, total = links @ member, degree @ member
    own = toward[np.arange(n), labels][:, None]
    gain = 2 * (toward - own) / twice - 2 * degree[:, None] * (total - (total[labels] - degree)[:, None]) / twice**2
    gain[np.arange(n), labels] = 0
    assert gain.max() < 1e-6
    between = member.T @ toward
    merged = 2 * between / twice - 2 * np.outer(total, total) / twice**2
    np.fill_diagonal(merged, 0)
    assert merged.max() < 1e-6
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        reached, edge = {rows[0]}, [rows[0]]
        while edge:
            near = [r for r in rows if r not in reached and links[edge[-1], r] > 0]
            edge.pop()
            reached.update(near)
            edge.extend(near)
        assert len(reached) == len(rows)


def test_no_change_improves_the_communities(spark, sf0001):
    tables = sf0001
    names, links = _matrix(duck(tables).execute(PAIRS_SQL).fetchall())
    rows = teammate_communities(read_usage(spark, tables)).collect()
    found = {r["entity"]: r["community"] for r in rows}
    members = defaultdict(list)
    for entity, community in found.items():
        members[community].append(entity)
    assert len(rows) == len(found)
    assert all(community == min(group, key=str.encode) for community, group in members.items())
    assert all(r["size"] == len(members[r["community"]]) for r in rows)
    assert all(r["size"] == 1 for r in rows if r["entity"] not in set(names))
    _check_optimal(links, np.array([found[n] for n in names]))


def test_planted_groups_are_found(spark):
    rng = np.random.default_rng(3)
    names = [f"n{i:02d}" for i in range(36)]
    pairs = [
        (a, b, float(rng.uniform(5, 9) if int(a[1:]) % 4 == int(b[1:]) % 4 else rng.uniform(0.1, 1)))
        for a, b in combinations(names, 2)
    ]
    found = communities(spark.createDataFrame(pairs, "a string, b string, weight double")).collect()
    assert {r["node"]: r["community"] for r in found} == {n: f"n{int(n[1:]) % 4:02d}" for n in names}


def _partitions(n):
    """Every partition of n things, as lists of labels."""
    found = [[0]]
    for _ in range(n - 1):
        found = [p + [k] for p in found for k in range(max(p) + 2)]
    return found


def test_small_graph_reaches_the_best_partition(spark):
    pairs = [("a", "b", 3.0), ("b", "c", 2.0), ("a", "c", 1.0), ("c", "d", 0.5), ("d", "e", 4.0), ("e", "f", 2.0), ("f", "g", 2.5)]
    names, links = _matrix(pairs)
    best = max(_modularity(links, np.array(p)) for p in _partitions(len(names)))
    found = {r["node"]: r["community"] for r in communities(spark.createDataFrame(pairs, "a string, b string, weight double")).collect()}
    assert _modularity(links, np.array([found[n] for n in names])) > best - 0.02


def test_no_links(spark):
    assert communities(spark.createDataFrame([], "a string, b string, weight double")).collect() == []

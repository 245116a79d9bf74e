"""Usage levels against a search over every cut of short series."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from usagelens.operators.change_points import segment_starts, usage_change_points


def expected(values: list[float]) -> list[int]:
    x, n = np.array(values, float), len(values)
    penalty = np.log(n) * np.mean(np.diff(x) ** 2) if n > 1 else 0.0
    costs = {}
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            parts = [x[a:b] for a, b in zip(edges, edges[1:])]
            costs[(0, *cuts)] = sum(((p - p.mean()) ** 2).sum() for p in parts) + k * penalty
    least = min(costs.values()) + 1e-9 * (x**2).sum()
    return list(min((c for c, cost in costs.items() if cost <= least), key=lambda c: (len(c), c)))


def test_every_cut_of_short_series():
    rng = np.random.default_rng(5)
    series = [[1.0], [0.0, 0.0], [2.0, 2.0, 2.0], [0, 0, 1, 1, 0, 0], [1, 2, 1, 2, 1, 2], [0, 0, 0, 5, 5, 5, 9, 9, 9]]
    series += [rng.normal(rng.integers(0, 2, n).cumsum() * 4, 0.5).tolist() for n in rng.integers(2, 11, 60)]
    series += [rng.integers(0, 3, n).tolist() for n in rng.integers(2, 10, 60)]
    for values in series:
        assert segment_starts(np.array(values, float)) == expected(values), values
        assert segment_starts(np.array(values, float) * 3e-7) == expected(values), values


def test_levels_of_an_entity(spark):
    months = [f"2020-{m:02}" for m in range(1, 13)]
    rows = [("A", p, 0.1 if m < 6 else 0.5) for m, p in enumerate(months)]
    rows += [("A", "2020-13", 9.0), ("A", "2020-03", None), ("A", "2020-01", 0.1), ("B", "2020-05", 1.0), ("none", "2020-05", None)]
    usage = spark.createDataFrame(rows, "entity string, period string, usage_ratio double")
    found = [tuple(r) for r in usage_change_points(usage).orderBy("entity", "segment").collect()]
    assert found == [
        ("A", 1, "2020-01", "2020-06", 6, pytest.approx(0.1)),
        ("A", 2, "2020-07", "2020-12", 6, pytest.approx(0.5)),
        ("B", 1, "2020-05", "2020-05", 1, 1.0),
    ]
    assert usage_change_points(usage.limit(0)).collect() == []

"""Intervals hold the true usage as often as they say, on tables with known ratios."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from usagelens.operators.size_aware import size_aware_usage


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_known_ratios(spark, seed):
    rng = np.random.default_rng(seed)
    n = 1500
    true = rng.uniform(0.2, 1, n)
    entity = np.repeat(np.arange(n), rng.integers(2, 51, n) if seed > 1 else rng.integers(2, 6, n))
    size = np.exp(rng.uniform(np.log(30), np.log(30_000), len(entity))).astype(int)
    own = true[entity] * np.maximum(1 + 0.2 * rng.normal(size=len(entity)), 0.01)
    count = rng.poisson(own * size)
    table = pd.DataFrame(
        {"entity": entity.astype(str), "source_file": np.arange(len(entity)).astype(str), "raw_count": count, "usage_ratio": count / size}
    )
    found = size_aware_usage(spark.createDataFrame(table)).toPandas()
    known = true[found.entity.astype(int)]
    mean = table.groupby("entity").usage_ratio.mean()[found.entity].to_numpy()
    assert (found.low <= found.estimate).all() and (found.estimate <= found.high).all()
    assert 0.85 <= ((found.low <= known) & (known <= found.high)).mean() <= 0.95

    def error(values):
        return ((values - known) ** 2).mean()

    assert error(found.estimate) < min(error(found.pooled_ratio), error(mean))


def test_odd_rows(spark):
    rows = [("a", "A", 10, 0.5), ("a", "A", 10, 0.5), ("b", "A", 30, 0.3), ("c", "A", None, 0.5), ("c", "B", 0, 0.0), ("c", "C", 5, 0.1)]
    usage = spark.createDataFrame(rows, "source_file string, entity string, raw_count long, usage_ratio double")
    found = {r["entity"]: r for r in size_aware_usage(usage).collect()}
    assert found.keys() == {"A", "C"}
    assert found["A"]["n_files"] == 2 and found["A"]["pooled_ratio"] == pytest.approx(40 / 120)
    assert all(0 <= r["low"] <= r["estimate"] <= r["high"] for r in found.values())
    (alone,) = size_aware_usage(usage.where("entity = 'C'")).collect()
    assert alone["low"] < 0.1 < alone["high"]
    assert size_aware_usage(usage.limit(0)).collect() == []

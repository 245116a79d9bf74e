"""Suggested teams against a plain search for each entity."""

from __future__ import annotations

from collections import defaultdict

import pytest

from usagelens.operators.teams import suggest_teams
from usagelens.sources.tables import read_usage_table


def expected(rows: list[tuple], size: int) -> dict[tuple, tuple]:
    weights = defaultdict(lambda: defaultdict(float))
    for entity, teammates in rows:
        for name, weight in (teammates or {}).items():
            if name != entity and weight is not None:
                weights[entity][name] += weight
    share = {}
    for entity, own in weights.items():
        total = sum(w for w in own.values() if w > 0)
        share[entity] = {name: w / total for name, w in own.items() if w > 0}
    teams = {}
    for entity in {e for e, _ in rows}:
        team, fits = [entity], defaultdict(float)
        teams[entity, 1] = (entity, None)
        while len(team) < size:
            for name, part in share.get(team[-1], {}).items():
                fits[name] += part
            free = {name: fit for name, fit in fits.items() if name not in team}
            if not free:
                break
            best = max(free.values())
            name = min((n for n, fit in free.items() if fit >= best - 1e-9), key=str.encode)
            team.append(name)
            teams[entity, len(team)] = (name, free[name])
    return teams


def found(usage, size: int) -> dict[tuple, tuple]:
    return {(r["entity"], r["slot"]): (r["member"], r["fit"]) for r in suggest_teams(usage, size).collect()}


def assert_same(got, want) -> None:
    assert got.keys() == want.keys()
    for slot, (member, fit) in want.items():
        assert got[slot] == (member, pytest.approx(fit)), slot


@pytest.mark.parametrize("copies", [1, 2])
def test_all_teams(spark, sf001, copies):
    """Loading every file once more changes nothing."""
    usage = read_usage_table(spark, f"{sf001}/usage_history.parquet").select("entity", "teammates")
    rows = [tuple(r) for r in usage.collect()]
    loaded = usage if copies == 1 else usage.union(usage)
    assert_same(found(loaded, 6), expected(rows, 6))


def test_ties_and_short_teams(spark):
    rows = [
        ("A", {"A": 9.0, "C": 1.0, "B": 1.0, "Z": -1.0, "Y": 0.0}),
        ("B", {"D": 1.0, "A": None}),
        ("B", None),
        ("alone", {}),
        ("C", {"é": 0.5, "d": 0.5}),
    ]
    usage = spark.createDataFrame(rows, "entity string, teammates map<string,double>")
    for size in (1, 2, 4):
        assert_same(found(usage, size), expected(rows, size))

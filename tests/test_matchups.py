"""Pooled matchups against a plain reading of the same files."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from tests.conftest import data_root
from usagelens.operators.matchups import counter_matchups, team_threats
from usagelens.plans import ingest_jobs
from usagelens.sources.intake import eligible_files
from usagelens.sources.snapshots import opponent_figures
from usagelens.sources.tables import read_landing


def is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


class Pairs(list):
    """A JSON object with its keys in order, repeated ones too."""


def last(pairs, name):
    return dict(pairs).get(name) if isinstance(pairs, Pairs) else None


def expected(bodies: list[str]) -> dict[tuple, list]:
    pooled = defaultdict(lambda: [0, 0.0, 0.0])
    for body in bodies:
        try:
            content = json.loads(body, object_pairs_hook=Pairs)
        except ValueError:
            continue
        for document in [content] if isinstance(content, Pairs) else content if isinstance(content, list) else []:
            battles = last(last(document, "info"), "number of battles")
            entries = last(document, "data")
            if (battles == 0 and is_number(battles)) or not isinstance(entries, Pairs):
                continue
            for entity, entry in entries:
                field = last(entry, "Checks and Counters")
                for opponent, value in field if isinstance(field, Pairs) else []:
                    if type(value) is list and len(value) > 1 and is_number(value[0]) and is_number(value[1]):
                        total = pooled[entity, opponent]
                        total[0] += 1
                        total[1] += value[0]
                        total[2] += value[0] * value[1]
    return pooled


def assert_same(rows, want) -> None:
    got = {(r["entity"], r["opponent"]): r for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, (n, encounters, won) in want.items():
        rate = won / encounters if encounters else None
        row = got[key]
        assert (row["n_lists"], row["encounters"], row["rate"]) == (n, pytest.approx(encounters), pytest.approx(rate))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_all_matchups(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    bodies = [r["body"] for r in eligible_files(read_landing(spark, tables)).select("body").collect()]
    found = ingest_jobs.counter_matchups(spark, tables, str(tmp_path / "matchups"))
    assert_same(found.collect(), expected(bodies))


def test_mixed_values(spark):
    field = """{"a": [1, 2], "b": "[1, 2]", "c": [3, "x"], "d": 5, "a": [7, 0.5, "z"], "e": ["1", 2], "f": [1e3, 0.25, [1]],
      "g": null, "h": {"q": 1}, "i": [null, 2], "j": [1], "k": [0, 1], "l": [true, 1], "": [2, 0.5, {"r": 1}]}"""
    repeated = '{"a": [1, 1], "bad": {"q": 1, "q": 2}}'
    entries = f'"X": {{"Checks and Counters": {field}}}, "X": {{"Checks and Counters": {repeated}}}, "Y": {{"checks and counters": {field}}}'
    entries += ', "Z": {"Checks and Counters": [1, 2]}, "Z": {"Checks and Counters": null}, "Z": {}, "Z": 3'
    bodies = [f'{{"info": {{"number of battles": {n}}}, "data": {{{entries}}}}}' for n in (5, 0)] + ["", "{", "[]"]
    files = spark.createDataFrame([(f"2020-01_{i}.json", b) for i, b in enumerate(bodies)], "source_file string, body string")
    assert_same(counter_matchups(opponent_figures(files)).collect(), expected(bodies))


def test_threats_to_teams(spark):
    teams = spark.createDataFrame([("A", "A"), ("A", "B"), ("A", "C"), ("C", "C"), ("D", "D")], "entity string, member string")
    rates = [("A", "X", 0.5), ("B", "X", 0.5), ("A", "Y", 0.9), ("C", "Z", 0.9), ("C", "A", 0.2), ("B", "W", -1.0), ("D", "V", None)]
    matchups = spark.createDataFrame(rates, "entity string, opponent string, rate double")
    found = [tuple(r) for r in team_threats(teams, matchups, 3).orderBy("entity", "rank").collect()]
    assert found == [
        ("A", 1, "X", pytest.approx(1 / 3), 2),
        ("A", 2, "Y", pytest.approx(0.3), 1),
        ("A", 3, "Z", pytest.approx(0.3), 1),
        ("C", 1, "Z", 0.9, 1),
        ("C", 2, "A", 0.2, 1),
    ]

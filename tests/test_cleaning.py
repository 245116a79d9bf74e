"""The clean usage table against the same steps in plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.conftest import _close, _norm, data_root
from usagelens.operators import cleaning
from usagelens.plans import table_jobs
from usagelens.schema import FACETS, USAGE_COLUMNS, USAGE_SCHEMA
from usagelens.sources.tables import read_usage_table


def add(total, value):
    return total if value is None else value if total is None else total + value


def expected(rows: list[dict]) -> dict[tuple, dict]:
    def frozen(row):
        return tuple(None if v is None else tuple(sorted(v.items())) if isinstance(v, dict) else v for v in row.values())

    kept = [r for r in {frozen(r): r for r in rows}.values() if r["raw_count"] is not None]

    def tidy(name):
        return unicodedata.normalize("NFC", name).strip()

    forms = defaultdict(Counter)
    for r in kept:
        forms[tidy(r["entity"]).casefold()][tidy(r["entity"])] += 1
    best = {fold: min(c, key=lambda n: (-c[n], n.encode())) for fold, c in forms.items()}

    def clean(name):
        return best.get(tidy(name).casefold(), tidy(name))

    key_of = {"teammates": clean, "moves": lambda k: k.lower().replace(" ", "").replace("-", "")}
    out = {}
    for r in kept:
        merged = out.setdefault((r["source_file"], r["period"], clean(r["entity"])), {f: {} for f in FACETS})
        for figure in ("raw_count", "usage_reported", "usage_ratio"):
            merged[figure] = add(merged.get(figure), r[figure])
        for facet in FACETS:
            for k, weight in (r[facet] or {}).items():
                k = key_of.get(facet, str)(k)
                merged[facet][k] = add(merged[facet].get(k), weight)
    return out


def as_dicts(df) -> list[dict]:
    return [r.asDict() for r in df.select(*USAGE_COLUMNS).collect()]


def assert_clean(found: list[dict], rows: list[dict]) -> None:
    want = expected(rows)
    got = {(r["source_file"], r["period"], r["entity"]): r for r in found}
    assert len(found) == len(got) and got.keys() == want.keys()
    for key, row in want.items():
        for column, value in row.items():
            assert _close(_norm(got[key][column]), _norm(value)), (key, column)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_clean_table(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    usage = read_usage_table(spark, f"{tables}/usage_history.parquet")
    removed = str(tmp_path / "removed")
    found = table_jobs.clean_usage_table(spark, tables, str(tmp_path / "clean"), removed)
    rows = as_dicts(usage)
    assert_clean(as_dicts(found), rows)
    assert any(name.startswith("period=") for name in os.listdir(tmp_path / "clean"))
    nulls = {str(r) for r in rows if r["raw_count"] is None}
    assert {str(r) for r in as_dicts(read_usage_table(spark, removed))} == nulls


def test_cleaning_again_and_loading_again_change_nothing(spark, sf0001):
    usage = read_usage_table(spark, f"{sf0001}/usage_history.parquet").where("raw_count IS NOT NULL")
    once = cleaning.merged_rows(cleaning.without_repeats(usage)).checkpoint()
    for again in (once, usage.union(usage)):
        found = cleaning.merged_rows(cleaning.without_repeats(again))
        assert_clean(as_dicts(found), as_dicts(usage))


def test_odd_names(spark):
    def row(entity, count, **other):
        return {c: None for c in USAGE_COLUMNS} | {"entity": entity, "raw_count": count, "period": "", "source_file": "f"} | other

    rows = [
        row("Straße", 1, moves={"Iron Roar": 1.0, "ironroar": 2.0, "iron-roar": None}),
        row("STRASSE ", 2, teammates={"élan": 1.0, "ÉLAN": 2.0, " nobody ": -1.0, "NOBODY": 0.0}),
        row("Élan", 3, usage_ratio=0.5),
        row("Élan", 3, usage_ratio=0.5),
        row("Élan", None),
        row("", 4, items={}),
        row("   ", 5, items={"": None}),
    ]
    usage = spark.createDataFrame([tuple(r.values()) for r in rows], USAGE_SCHEMA)
    kept = cleaning.without_repeats(usage).where("raw_count IS NOT NULL")
    assert_clean(as_dicts(cleaning.merged_rows(kept)), rows)


def test_rows_with_nothing_to_sum_stay_whole(spark, monkeypatch):
    def row(entity, **other):
        return {c: None for c in USAGE_COLUMNS} | {"entity": entity, "raw_count": 1, "period": "2024-01", "source_file": "f"} | other

    alone = [row(f"E{i}", moves={"Iron Roar": 1.0}, teammates={"SHARED": 2.0}) for i in range(20)]
    together = [
        row("Shared", items={"a": 1.0}),
        row("SHARED", items={"a": 2.0}),
        row("Equal Keys", moves={"Iron Roar": 1.0, "ironroar": 2.0}),
        row("Renamed Teammate", teammates={"shared": 1.0, "SHARED": 2.0}),
    ]
    usage = spark.createDataFrame([tuple(r.values()) for r in alone + together], USAGE_SCHEMA)
    summed = []
    monkeypatch.setattr(cleaning, "_summed_rows", lambda named, *rest, was=cleaning._summed_rows: summed.append(named) or was(named, *rest))
    for most in (cleaning.BROADCAST_MARKS, 1):
        monkeypatch.setattr(cleaning, "BROADCAST_MARKS", most)
        assert_clean(as_dicts(cleaning.merged_rows(cleaning.without_repeats(usage))), alone + together)
        assert summed.pop().count() == len(together)

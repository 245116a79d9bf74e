"""Golden cases: four hand-sized snapshot files (made up for the test) loaded
through the real-folder path, and every ranking, breakdown and series checked
against values worked out by hand; plus invariants between queries."""

from __future__ import annotations

import json
import os
import posixpath
import tempfile
from datetime import date

import pytest

from usagelens.operators import facets, timeseries, usage
from usagelens.plans import ingest_jobs
from usagelens.sources.tables import read_usage_table

SNAPSHOTS = {
    "2024-01_a.json": {
        "info": {"number of battles": 100, "undeclared": True},
        "data": {
            "Alpha": {
                "Raw count": 80, "Usage": 0.5,
                "Abilities": {"guard": 80},
                "Items": {"orb": 50, "band": 30},
                "Moves": {"quickjab": 60.5, "sidestep": 20, "": 4},
                "Teammates": {"Beta": 40, "Gamma": 10},
                "Nature": {"Calm": 999},
                "Spreads": {"Bold:8/0/4": 50, "Bold:4/0/8": 10, "Shy:0/8/4": 20},
            },
            "Beta": {"Raw count": 40, "Items": {}, "Moves": {"quickjab": 10}, "Teammates": {"Alpha": 40}},
            "Gamma": {"Raw count": 10, "usage": 0.25, "Teammates": {"Alpha": 10}},
        },
    },
    "2024-01_b.json": {
        "info": {"number of battles": 10},
        "data": {"Alpha": {"Raw count": 15, "Items": {"band": 20}, "Moves": {"sidestep": 5}}},
    },
    "2024-02_a.json": {
        "info": {"number of battles": 200},
        "data": {
            "Alpha": {
                "Raw count": 50, "Items": {"berry": 7.5}, "Moves": {"quickjab": 30},
                "Teammates": {"Beta": 5}, "Spreads": {"Shy:0/8/4": 25, "Odd": 1},
            },
            "Beta": {"Raw count": 160, "Moves": {"kingsguard": 8}, "Teammates": {"Alpha": 5}},
        },
    },
    "2024-03_a.json": {"data": {"Delta": {"Raw count": 7}}},
}


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, doc in SNAPSHOTS.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(doc, fh, indent=1)
    table = posixpath.join(tempfile.mkdtemp(prefix="golden-table-"), "usage")
    ingest_jobs.load_intake_folder(spark, folder, table, posixpath.join(folder + "-status"))
    return read_usage_table(spark, table)


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx(values):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in values]


def test_loaded_values(golden):
    gamma = golden.where("entity = 'Gamma'").first()
    assert gamma["usage_reported"] is None
    alpha = sorted(r["usage_ratio"] for r in golden.where("entity = 'Alpha'").collect())
    assert alpha == pytest.approx([0.25, 0.8, 1.5])


def test_counts(golden):
    assert rows(usage.rows_per_period(golden)) == [("2024-01", 4), ("2024-02", 2), ("2024-03", 1)]
    assert rows(usage.distinct_entity_count(golden)) == [(4,)]


def test_usage_rankings(golden):
    assert rows(usage.mean_usage(golden)) == approx([("Alpha", 0.85), ("Beta", 0.6), ("Gamma", 0.1), ("Delta", None)])
    assert rows(usage.mean_usage_in_range(golden, "2024-02", "2024-03")) == approx(
        [("Beta", 0.8), ("Alpha", 0.25), ("Delta", None)]
    )
    assert rows(usage.total_usage(golden)) == [("Beta", 200), ("Alpha", 145), ("Gamma", 10), ("Delta", 7)]
    assert rows(usage.total_usage_in_range(golden, "2024-01", "2024-01")) == [("Alpha", 95), ("Beta", 40), ("Gamma", 10)]


def test_facet_breakdowns(golden):
    assert rows(facets.facet_totals(golden, "Alpha", "teammates", "teammate")) == [("Beta", 45.0), ("Gamma", 10.0)]
    assert rows(facets.facet_totals(golden, "Alpha", "items", "item")) == [("band", 50.0), ("orb", 50.0), ("berry", 7.5)]
    assert rows(facets.facet_totals(golden, "Beta", "items", "item")) == []
    assert rows(facets.facet_totals(golden, "alpha", "items", "item")) == []
    assert rows(facets.facet_totals(golden, "Alpha", "moves", "move")) == [("quickjab", 90.5), ("sidestep", 25.0), ("", 4.0)]
    assert rows(facets.nature_totals(golden, "Alpha")) == [("Bold", 60.0), ("Shy", 45.0), ("Odd", 1.0)]
    assert rows(facets.facet_totals(golden, "Alpha", "spreads", "spread")) == [
        ("Bold:8/0/4", 50.0), ("Shy:0/8/4", 45.0), ("Bold:4/0/8", 10.0), ("Odd", 1.0)
    ]


def test_move_histories(golden):
    assert rows(facets.move_history(golden, "Quick Jab")) == [("2024-01", 70.5), ("2024-02", 30.0)]
    assert rows(facets.move_history(golden, "Side-Step")) == [("2024-01", 25.0)]
    assert rows(facets.move_history(golden, "King's Guard")) == []


def test_top_n_and_series(golden):
    assert rows(usage.top_usage_pct(golden, 2)) == approx([("Alpha", 42.5), ("Beta", 30.0)])
    assert rows(usage.top_usage_pct_in_range(golden, "2024-02", "2024-03", 1)) == approx([("Beta", 40.0)])
    assert rows(facets.top_facet_keys(golden, "Alpha", "teammates", "teammate", 1)) == [("Beta", 45.0)]
    assert rows(facets.top_facet_keys(golden, "Alpha", "items", "item", 1)) == [("band", 50.0)]
    assert rows(facets.top_facet_keys(golden, "Alpha", "moves", "move", 2)) == [("quickjab", 90.5), ("sidestep", 25.0)]
    assert rows(timeseries.move_history_series(golden, "Quick Jab")) == [
        ("2024-01", date(2024, 1, 1), 70.5), ("2024-02", date(2024, 2, 1), 30.0)
    ]
    assert rows(timeseries.usage_series(golden, ["Alpha", "Beta"])) == approx(
        [
            ("Alpha", "2024-01", date(2024, 1, 1), 57.5),
            ("Alpha", "2024-02", date(2024, 2, 1), 12.5),
            ("Beta", "2024-01", date(2024, 1, 1), 20.0),
            ("Beta", "2024-02", date(2024, 2, 1), 40.0),
        ]
    )


def test_invariants(spark, golden):
    natures = sum(v for _, v in rows(facets.nature_totals(golden, "Alpha")))
    spreads = sum(v for _, v in rows(facets.facet_totals(golden, "Alpha", "spreads", "spread")))
    assert natures == pytest.approx(spreads)
    assert rows(usage.mean_usage_in_range(golden, None, None)) == rows(usage.mean_usage(golden))
    assert rows(usage.total_usage_in_range(golden, "0000", "9999")) == rows(usage.total_usage(golden))
    full = rows(facets.facet_totals(golden, "Alpha", "moves", "move"))
    for n in range(1, len(full) + 1):
        assert rows(facets.top_facet_keys(golden, "Alpha", "moves", "move", n)) == full[:n]
    twice = golden.unionByName(golden)
    assert rows(usage.total_usage(twice)) == [(e, 2 * t) for e, t in rows(usage.total_usage(golden))]
    assert rows(usage.distinct_entity_count(twice)) == rows(usage.distinct_entity_count(golden))
    assert rows(usage.mean_usage(twice)) == approx(rows(usage.mean_usage(golden)))


def test_teammate_synergy(golden):
    from usagelens.operators.teammates import teammate_synergy

    got = {(r["entity"], r["teammate"]): r for r in teammate_synergy(golden).collect()}
    # Alpha lists Beta with 40 + 5 = 45 over 145 teams; Beta's mean ratio is
    # 0.6, so 30% of all teams carry it and the lift is (45 / 145) / 0.3.
    ab = got[("Alpha", "Beta")]
    assert ab["together"] == 45.0 and ab["teams"] == 145
    assert ab["base_share"] == pytest.approx(0.3)
    assert ab["lift"] == pytest.approx((45 / 145) / 0.3)
    # Gamma's base share is 0.1 / 2 = 0.05 of all teams.
    assert got[("Alpha", "Gamma")]["lift"] == pytest.approx((10 / 145) / 0.05)

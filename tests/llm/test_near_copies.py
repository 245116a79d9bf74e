"""Near-copy groups against a comparison of all pairs."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.conftest import words
from usagelens.llm import near_copies
from usagelens.llm.near_copies import near_copy_groups, one_of_each_group, size_bands


def expected_groups(rows: list[tuple], size: int = 5) -> dict:
    """{id: (set size, least id reachable)} by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets[doc_id] = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def found_groups(df) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def edited_families(seed: int) -> list[tuple]:
    """Made-up texts: families whose members differ in a few words, with shared sentences and very short texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = " ".join(rng.choices(vocabulary, k=12))
    rows = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 7, 9, 14, 30, 80, 200]))
        for _ in range(rng.choice([1, 2, 12, 45])):
            own = list(base)
            for _ in range(rng.randrange(0, 1 + len(own) // 15)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            text = " ".join(own)
            rows.append((len(rows), text.upper() if rng.random() < 0.1 else f"{shared}\n{text}" if rng.random() < 0.2 else text))
    return rows


@pytest.mark.parametrize("seed, together", [(1, 2_000), (2, 3)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, seed, together):
    monkeypatch.setattr(near_copies, "COMPARED_TOGETHER", together)  # 3: groups are compared in parts
    rows = edited_families(seed) + [(10_001, None), (10_002, ""), (10_003, " \n\t"), (10_004, "x " * 30_000), (10_005, "X " * 40_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_groups(near_copy_groups(df)) == expected_groups(rows)


def test_every_short_pair_is_found(spark):
    """Made-up texts of 14 to 80 shingles, each with a copy that has a word more or another word."""
    rng = random.Random(5)
    rows = []
    for pair in range(1_500):
        size = (14, 46, 80)[pair % 3]
        base = [f"p{pair}w{rng.randrange(10**6)}" for _ in range(size + 4)]
        edited = [*base, "more"]
        if size > 14:
            edited = list(base)
            edited[rng.randrange(len(base))] = "other"
        rows += [(2 * pair, " ".join(base)), (2 * pair + 1, " ".join(edited))]
    found = found_groups(near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [i for i, (_, component) in found.items() if component != i - i % 2] == []


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(5, text, "a"), (5, text, "a"), (3, text, None), (None, text, "b"), (9, None, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in near_copy_groups(df).collect())
    assert found == [(0, 3, 0), (3, 3, 3), (5, 3, 3), (5, 3, 3), (9, 0, 9)]
    kept = one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 9]
    assert near_copy_groups(df.limit(0)).collect() == []


def test_bands_cover_every_similar_pair_of_sizes():
    bands = size_bands(5_000)
    for small in [1, 4, 5, 9, 40, 333, 3_000]:
        band = next(b for b in bands if b.low < small <= b.high)
        large = int(small / Fraction(4, 5))
        assert large <= band.reach
        assert (small + large) / 9 < band.differences + 1 < band.blocks

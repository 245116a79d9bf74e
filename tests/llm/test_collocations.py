"""Collocations against a count of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from usagelens.llm import collocations as C

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, kept):
    counts = defaultdict(Counter)
    total = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            total[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        longer = {p: a for p, a in f.items() if len(p) == 3 and a >= 10}
        inside = {part for p, a in longer.items() for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        best = []
        for p, a in f.items():
            if len(p) > 1 and a >= 10 and p not in inside:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:kept], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def found(docs, **options):
    return sorted(tuple(r) for r in C.collocations(docs, **options).collect())


@pytest.mark.parametrize("kept, first", [(2000, None), (50, 60)])
def test_all_documents(documents, kept, first):
    """However few pairs the first scan grows, the result stays the same."""
    rows = [tuple(r) for r in documents.select("lang", "text").collect()]
    assert found(documents, kept=kept, first=first) == expected(rows, kept)


def test_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(C, "SCAN_PAIRS", 3)  # several scans for one step
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["New", "new", "york", "a\tb", "c, d", "é", "x!", " "], k=30)) for _ in range(60)]
    rows = [(rng.choice(["en", "de", None, "und"]), text, 1) for text in texts]
    rows += [("en", None, 1), (None, "", 1), ("empty", " .,\n", 1), ("one", "tick " * 20_000, 1), ("one", "tick " * 9, 1)]
    docs = spark.createDataFrame(rows, "lang string, text string, n int")
    assert found(docs, first=2) == expected([r[:2] for r in rows], 2000)
    assert found(docs.limit(0)) == []


def test_counts_beyond_64_bits(spark):
    row = spark.range(1).selectExpr("3000000000000 AS a", "3000000000001 AS l", "4000000000000 AS r")
    assert row.select(C._score("a", "l", "r")).first()[0] == 10**6 * 3_000_000_000_000**2 // (3_000_000_000_001 * 4 * 10**12)

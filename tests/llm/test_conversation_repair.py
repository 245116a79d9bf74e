"""Repaired conversations against a search through all edits. All chats are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from usagelens.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string"
DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def expected(turns: list[tuple]) -> tuple:
    """What repair_report says of ordered (turn, role, text) rows."""
    faults, seen = [], set()
    for _, role, text in turns:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, before: str, inserted: int) -> tuple:
        role = DUE[before]
        ways = [(0, "", ())] if i == len(turns) and before in ("", "a") else []

        def add(cost, letter, line, *rest):
            after = best(*rest)
            ways.append((cost + after[0], letter + after[1], line + after[2]))

        if inserted < 2:
            add(2, "I", (f"{role}:",), i, role[0], inserted + 1)
        if i < len(turns):
            _, own, text = turns[i]
            add(3, "D", (), i + 1, before, 0)
            if faults[i] in ("", "truncated"):
                extra = faults[i] == "truncated"
                add(2 + extra, "R", (f"{role}:{text}",), i + 1, role[0], 0)
                if own[:1] == role[0] or (own[:1], before) == ("s", ""):
                    add(extra, "K", (f"{own}:{text}",), i + 1, own[0], 0)
        return min(ways, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(pair not in ("su", "ua", "au") for pair in pairs)
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def random_chats(seed: int, sizes: list[int]) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    chats = {}
    for i, size in enumerate(sizes):
        numbers = sorted(rng.sample(range(2 * size + 1), size))
        roles = ["user", "assistant", "user", "assistant", "system", "tool", "User", ""]
        texts = ["Hi.", "Yes!", "and then", " \t", "", "Why? ", f"Turn {rng.random()}."]
        chats[i] = [(n, rng.choice(roles), rng.choice(texts)) for n in numbers]
        if size > 3:
            chats[i][0] = (None, *chats[i][0][1:])
    return chats


def report(spark, chats):
    rows = [(i, *turn) for i, own in chats.items() for turn in own]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    return {r[0]: tuple(r)[1:] for r in R.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}


@pytest.mark.parametrize("piece, step", [(4096, 1 << 16), (3, 5)])
def test_random_chats(spark, monkeypatch, piece, step):
    """Also with conversations cut into small pieces and walked through in short steps."""
    monkeypatch.setattr(R, "PIECE_TURNS", piece)
    monkeypatch.setattr(R, "STEP_TURNS", step)
    chats = random_chats(11, [0, 1, 2, 3, 4, 5, 6, 7, 8] * 12 + [40, 90])
    found = report(spark, chats)
    assert found == {i: expected(turns) for i, turns in chats.items()}


def test_turns_and_edits(spark):
    rows = [
        (1, 0, "user", "Hello."),
        (1, 1, "user", "Hello."),
        (1, 2, None, None),
        (1, 3, "assistant", "Good day"),
        (1, 4, "user", "long " * 50_000 + "."),
        (None, 0, "user", "Lost."),
    ]
    turns = R.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    found = R.repaired_turns(turns, R.turn_faults(turns)).orderBy("conv_id", "position").collect()
    assert [(r["edit"], r["cost"], r["turn"], r["role"]) for r in found] == [
        ("K", 0, 0, "user"),
        ("D", 3, 1, "user"),
        ("D", 3, 2, " "),
        ("K", 1, 3, "assistant"),
        ("K", 0, 4, "user"),
        ("I", 2, None, "assistant"),
    ]
    assert {r["conv_id"] for r in found} == {1} and found[4]["text"] == rows[4][3]


def test_no_turns(spark):
    assert report(spark, {7: []}) == {7: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert report(spark, {}) == {}

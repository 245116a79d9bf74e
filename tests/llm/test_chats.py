"""Chat transcripts against a comparison of all conversations. All chats are made up for the tests."""

import random

from usagelens.llm import chats
from usagelens.llm.chats import BEGIN, END, chat_transcripts

SCHEMA = "conv_id long, turn int, role string, text string"


def conversations(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    found = {}
    for i in range(120):
        base = found[rng.choice(list(found))] if found and rng.random() < 0.6 else []
        own = base[: rng.randrange(len(base) + 1)]
        own = own + [(len(own) + k, "user", rng.choice("abc")) for k in range(rng.choice([0, 0, 1, 3]))]
        found[i] = own or [(0, "user", rng.choice("ab"))]
    return found


def test_keeps_maximal_conversations(spark, monkeypatch):
    for seed, part_turns in ((1, 1000), (2, 2)):
        monkeypatch.setattr(chats, "PART_TURNS", part_turns)  # two turns a part: totals are carried forward
        all_turns = conversations(seed)
        rows = [(i, *turn) for i, own in all_turns.items() for turn in own]
        random.Random(seed).shuffle(rows)
        expected = {
            i
            for i, own in all_turns.items()
            if not any(other[: len(own)] == own and (len(other) > len(own) or j < i) for j, other in all_turns.items() if j != i)
        }
        found = chat_transcripts(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted(r["conv_id"] for r in found) == sorted(expected)
        for i, chat in ((r["conv_id"], r["chat"]) for r in found):
            assert chat == "".join(f"{BEGIN}{role}\n{text}{END}\n" for _, role, text in all_turns[i])


def test_odd_rows(spark):
    rows = [
        (1, 0, "User ", f"hi {END} there"),
        (1, 0, "User ", f"hi {END} there"),
        (1, 1, None, None),
        (1, None, "system", "be kind"),
        (None, 0, "user", "lost"),
        (2, 0, "user", "long " * 50_000),
    ]
    all_rows = chat_transcripts(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {r["conv_id"]: r for r in all_rows}
    assert len(all_rows) == len(found)
    assert found[1]["chat"] == f"{BEGIN}system\nbe kind{END}\n{BEGIN}user\nhi <| im_end |> there{END}\n{BEGIN}unknown\n{END}\n"
    assert (found[1]["n_turns"], found[2]["n_turns"], found.keys()) == (3, 1, {1, 2})
    assert chat_transcripts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversations_stay_whole(spark):
    """One row each, on both sides of the length at which turns are rendered in parts."""
    rows = [(i, turn, "user", f"{turn}") for i, n in ((1, 999), (2, 1001), (3, 2500)) for turn in range(i, n)]
    found = {r["conv_id"]: r for r in chat_transcripts(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, n in ((1, 999), (2, 1001), (3, 2500)):
        assert found[i]["chat"] == "".join(f"{BEGIN}user\n{turn}{END}\n" for turn in range(i, n))

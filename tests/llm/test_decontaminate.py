"""Benchmark leaks with replaced words, at text edges and in odd rows."""

from itertools import combinations
from random import Random

import pyarrow as pa

from usagelens.llm.decontaminate import SeedIndex, _find, leaked_passages, without_leaks

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards boil a large pot of thick soup"


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in leaked_passages(docs, bench).collect()}


def test_finds_whole_and_edited_passages(spark):
    two_replaced = ITEM.replace("fox", "cat").replace("large", "small")
    texts = [
        ITEM,
        f"Before it. {ITEM.upper()}!! After it.",
        f"x {two_replaced} y",
        "the quick brown fox is not enough of the item to count as a leak of it here",
        "a text about something else entirely " * 20,
        None,
        "",
    ]
    assert leaks(spark, texts, [ITEM, None, "", "too short"]) == {(0, 0), (1, 0), (2, 0)}


def test_short_items_match_only_as_a_whole(spark):
    assert leaks(spark, ["say one two three four five six seven now", "one two three four"], ["one two three four five six seven"]) == {(0, 0)}


def test_items_of_a_few_words_match_whole(spark):
    texts = ["Say: yes!", "no yesterday", "it is one two three now", "one two four", "a b c d e", "a b x d e", ITEM]
    items = ["yes", "one two three", "a b c d e", ITEM]
    assert leaks(spark, texts, items) == {(0, 0), (2, 1), (4, 2), (6, 3)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(r["doc_id"] for r in without_leaks(docs, bench).collect()) == [0, 1, 2, 3, 4, 5]


def aligned_agreement(own: list[str], words: list[str]) -> bool:
    """Whether some stretch of the item agrees well enough with the text, by trying every place."""
    length = min(12, len(own))
    needed = length if length < 6 else 0.8 * length
    return any(
        sum(x == y for x, y in zip(own[i : i + length], words[j : j + length])) >= needed
        for i in range(len(own) - length + 1)
        for j in range(len(words) - length + 1)
    )


def test_all_pairs_of_random_texts(spark):
    """Few different words, so that chance agreements of every degree occur."""
    rng = Random(3)
    items = [" ".join(rng.choices("abcdef", k=rng.randint(1, 20))) for _ in range(60)]
    texts = [" ".join(rng.choices("abcdef", k=rng.randint(0, 30))) for _ in range(60)]
    for text in list(items):
        own = text.split()
        own[rng.randrange(len(own))] = "z"
        texts.append(" ".join(["x", *own, "y"]))
    expected = {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if aligned_agreement(item.split(), text.split())
    }
    assert leaks(spark, texts, items) == expected


def test_finds_every_choice_of_replaced_words():
    for length, replaced in [(6, 1), (7, 1), (8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (15, 2)]:
        item = [f"w{i}" for i in range(length)]
        index = SeedIndex.of([" ".join(item)])
        for places in combinations(range(length), replaced):
            text = " ".join(["before", *("other" if i in places else w for i, w in enumerate(item)), "after"])
            batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc", "text"])
            (found,) = _find(index, pa.array([7]))(iter([batch]))
            assert found.column("same").to_pylist() == [length - replaced], (length, places)


def test_passages_do_not_reach_over_text_borders(spark):
    half = ITEM.split()
    assert leaks(spark, [" ".join(half[:9]), " ".join(half[9:])], [ITEM]) == set()


def test_empty_tables_and_kept_columns(spark):
    docs = spark.createDataFrame([(1, ITEM, "x"), (2, "fine text", None), (None, "no id", "z")], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    kept = without_leaks(docs, bench)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert {r["text"] for r in kept.collect()} == {"fine text", "no id"}
    assert leaked_passages(docs, bench.limit(0)).collect() == []
    assert leaked_passages(docs.limit(0), bench).collect() == []

"""Packed sequences: a round trip of all token ids, and the order along the curve."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import words
from usagelens.llm.jobs import tokenizer_json
from usagelens.llm.packing import curve_places, hilbert_key, pack_documents, power_cuts


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_touch(dimensions, bits):
    grid = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_key(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_power_cuts():
    assert [list(power_cuts(n)) for n in (1, 8, 13)] == [[0], [0], [0, 8, 12]]


def check_sequences(pieces, texts: dict, size: int, tokenizer) -> None:
    """Every id stands in exactly one piece, every sequence is gapless and full or a power of two."""
    pieces = pieces.sort_values(["doc_id", "start"])
    assert set(pieces.doc_id) == set(texts)
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<i4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own.length.sum()
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert total == size or (total < size and total & (total - 1) == 0)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, documents, file):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_str(tokenizer_json(name=file))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    texts = {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}
    check_sequences(pack_documents(documents, tokenizer_json(name=file)).toPandas(), texts, 2048, tokenizer)


def test_odd_rows(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json())
    texts = {1: None, 2: "", 3: " \n\t", 4: "Don't  stop now, ÉTÉ \U0001f600", 5: "long word " * 30_000, 6: "x" * 100_000}
    rows = [(i, text, 0, "a") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, owner string")
    check_sequences(pack_documents(docs, tokenizer_json(), 256).toPandas(), texts, 256, tokenizer)
    twice = pack_documents(docs.union(docs), tokenizer_json()).groupBy("doc_id").sum("length").collect()
    once = pack_documents(docs, tokenizer_json()).groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] for r in twice} == {r[0]: 2 * r[1] for r in once}
    assert pack_documents(docs.limit(0), tokenizer_json()).collect() == []


def test_similar_documents_are_close(documents):
    """A text without every 20th word lies close to the whole one; two texts are two thirds of the list apart on average."""
    texts = [t for (t,) in documents.select("text").collect() if len(words(t)) > 200][:200]
    fewer = [" ".join(w for i, w in enumerate(words(t)) if i % 20) for t in texts]
    places = [np.asarray(curve_places(pa.array(some))) for some in (texts, fewer)]
    order = np.argsort(np.concatenate(places)).argsort()
    apart = np.abs(order[: len(texts)] - order[len(texts) :])
    assert np.mean(apart) < len(texts) / 5

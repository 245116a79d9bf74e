"""Chunked encoding against the tokenizer itself, on the whole text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from usagelens.llm.bpe import ChunkEncoder, chunk_cuts, encode_texts

ODD = ["", " ", "a<|endoftext|>b c", " x \t\x1c y", "é İSTANBUL ΣΑΣ", "ab" * 3000, "x'll'd 12 3a", "\x00 a\r\nb \x01", "한국어 각", "中文" * 500, "don 't"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), encoding="utf-8") as file:
        return ChunkEncoder(file.read())


def check(encoder, texts):
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text[:80]
        assert encoder.decode(ids) == encoder.tokenizer.decode(expected, skip_special_tokens=False)


def test_documents_and_odd_texts(encoder, documents):
    texts = [r["text"] for r in documents.select("text").limit(150).collect()]
    check(encoder, texts + ODD + [texts[0] + texts[1]] * 2)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=300), max_size=4))
def test_any_text(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        check(ChunkEncoder(file.read()), texts)


def test_cuts_depend_on_the_text_around_them():
    shared = np.random.default_rng(1).integers(97, 123, 20_000).astype(np.uint8).tobytes()
    own = set((chunk_cuts(b"some other beginning " + shared) - 21).tolist())
    assert set(chunk_cuts(shared).tolist()) <= own and len(own) > 10


def test_rows(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    rows = spark.createDataFrame([(1, None, "x"), (None, "a b", "y"), (1, "a b", "x")], "doc_id long, text string, ids string")
    found = encode_texts(rows, tokenizer)
    assert found.columns == ["doc_id", "ids", "decoded"]
    assert [(r["doc_id"], len(r["ids"])) for r in found.collect()] == [(1, 0), (None, 2), (1, 2)]
    assert encode_texts(rows.limit(0), tokenizer).collect() == []

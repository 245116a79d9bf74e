"""Token ids of whole Arrow text columns, encoding each distinct word once.

A tokenizer that drops white space never builds a token across it, so the ids
of a text are those of its words in a row. Arrow finds the distinct words of
many texts at once, the tokenizer sees only new ones, and numpy puts the ids
together. Tokenizers that keep white space get every text as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from usagelens.llm.words import slices

STEP_BYTES = 4 << 20
REMEMBERED_WORDS = 2_000_000


def load_tokenizer(tokenizer_json: str):
    """A tokenizer of the tokenizers library that leaves texts whole. It works in
    one thread: Spark already gives each core a task, and threads take memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes texts with one tokenizer; remembers up to REMEMBERED_WORDS words."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        whole, a, space, b = self._ids(["a\n b", "a", " ", "b"])
        self.drops_space = not len(space) and np.array_equal(whole, np.concatenate([a, b]))
        self._forget()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Number of each distinct word among the remembered ones, after encoding the new ones."""
        if len(self.words) + len(words) > REMEMBERED_WORDS:
            self._forget()
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        numbers = found.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new):
            numbers[np.asarray(found.is_null())] = len(self.words) + np.arange(len(new))
            ids = self._ids(new.to_pylist())
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, *ids])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids]))
        return numbers

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
        """(rows, ids, lengths) for a few rows at a time: their ids in a row,
        ``end_id`` after each text, and how many ids each text has with it."""
        for part in slices(texts, STEP_BYTES):
            if self.drops_space:
                words = part.words().dictionary_encode()
                number = self._numbers(words.dictionary)[np.asarray(words.indices)]
                begins, n = self.ends[number], self.ends[number + 1] - self.ends[number]
                before = np.cumsum(n) - n
                total = int(n.sum())
                ids = self.ids[np.repeat(begins - before, n) + np.arange(total)]
                ends = np.append(before, total)[part.first[1:]]
            else:
                found = self._ids([text or "" for text in texts.slice(part.rows.start, len(part.rows)).to_pylist()])
                ids, ends = np.concatenate(found), np.cumsum([len(i) for i in found])
            yield part.rows, np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it, with its words, from task to task."""
    return WordEncoder(tokenizer_json)

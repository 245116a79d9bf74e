"""Byte-pair encoding and decoding of documents, with reuse of shared chunks.

A rolling hash over the text chooses the cuts between chunks, so a passage that
many documents share falls into the same chunks wherever it stands. A task
encodes a chunk once and reuses its ids. A cut may go through a word, which
would change the ids around it: the stretch across each join is therefore
widened to white space on both sides and encoded anew. A tokenizer that drops
white space never builds a token across it, so from there on the ids agree
exactly with those of the whole text. Within chunks, repeated words are encoded
once too. Tokenizers that keep white space get every text as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import map_batches
from usagelens.llm.word_ids import load_tokenizer

CHUNK_BYTES = 512
HASHED_BYTES = 16
REMEMBERED_WORDS = 200_000
REMEMBERED_CHUNK_CHARS = 4_000_000
STEP_CHARS = 500_000

MARK = "\x01"
RUN_WORDS = 500

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_cuts(text: bytes, average: int = CHUNK_BYTES) -> np.ndarray:
    """Byte positions at which the text before them decides a cut: about one
    in ``average``, never inside a character."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= HASHED_BYTES:
        return np.zeros(0, np.int64)
    # Doubling windows: after four steps each entry hashes 16 bytes.
    rolling, width = data.astype(np.uint64) * _MULTIPLIER, 1
    while width < HASHED_BYTES:
        rolling = (rolling[:-width] * _MULTIPLIER) ^ (rolling[width:] >> np.uint64(7)) ^ rolling[width:]
        width *= 2
    cuts = np.flatnonzero((rolling >> np.uint64(40)) % np.uint64(average) == 0) + HASHED_BYTES
    cuts = cuts[cuts < len(data)]
    return cuts[(data[cuts] & 0xC0) != 0x80]


class ChunkEncoder:
    """Encodes and decodes texts with one tokenizer file; remembers chunks and words within bounds."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.plain = self.tokenizer.decoder is None
        self.names: list[str] = []
        whole, *apart = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a\n b", "a", " ", "b"))
        self.drops_space = not apart[1] and whole == apart[0] + apart[2]
        mark = self.tokenizer.encode(f"a {MARK} a", add_special_tokens=False).ids
        self.mark = mark[1] if len(mark) == 3 else None
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.chunk_chars = 0

    def _parts(self, text: str) -> list[str]:
        """The text as chunks that begin and end at white space and the joins between them."""
        raw = text.replace("\n", " ").encode("utf-8", "surrogatepass")
        cuts = [0, *chunk_cuts(raw).tolist(), len(raw)]
        parts, join = [], ""
        for a, b in zip(cuts, cuts[1:]):
            head, space, rest = raw[a:b].decode("utf-8", "surrogatepass").partition(" ")
            join += head
            if space:
                body, _, tail = rest.rpartition(" ")
                parts += (join, body)
                join = tail
        parts.append(join)
        return parts

    def _learn(self, words: list[str]) -> None:
        """Encode words in long runs, set apart by a mark with an id of its own."""
        apart = [w for w in words if self.mark is None or MARK in w]
        joined = [w for w in words if self.mark is not None and MARK not in w]
        for found, word in zip(self.tokenizer.encode_batch_fast(apart, add_special_tokens=False), apart):
            self.words[word] = np.array(found.ids, np.int32).tobytes()
        groups = [joined[i : i + RUN_WORDS] for i in range(0, len(joined), RUN_WORDS)]
        runs = self.tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)
        for group, run in zip(groups, runs):
            ids = np.array(run.ids, np.int32)
            raw, marks = ids.tobytes(), (np.flatnonzero(ids == self.mark) * 4).tolist()
            for word, a, b in zip(group, [-4, *marks], [*marks, len(raw)]):
                self.words[word] = raw[a + 4 : b]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as the tokenizer gives them without special tokens added."""
        if not self.drops_space:
            return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        split = [self._parts(text) for text in texts]
        new = {part for parts in split for part in parts if part not in self.chunks}
        unknown = {word for part in new for word in part.split(" ")}
        if len(self.words) + len(unknown) > REMEMBERED_WORDS:
            self.words = {w: self.words[w] for w in unknown if w in self.words}
        self._learn([word for word in unknown if word not in self.words])
        ids = {part: b"".join(map(self.words.__getitem__, part.split(" "))) for part in new}
        out = [
            np.frombuffer(b"".join([ids[p] if p in ids else self.chunks[p] for p in parts]), np.int32)
            for parts in split
        ]
        for part, found in ids.items():
            if len(part) > 64:
                self.chunk_chars += len(part)
                self.chunks[part] = found
        if self.chunk_chars > REMEMBERED_CHUNK_CHARS:
            self.chunks, self.chunk_chars = {}, 0
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        if self.plain:  # a tokenizer without a decoder sets spaces between its tokens
            if not self.names:
                by_id = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
                self.names = [by_id.get(i, "") for i in range(max(by_id) + 1)]
            return " ".join(map(self.names.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def _encoded(tokenizer_json: str, decode: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_json)
        for batch in batches:
            lengths = np.cumsum(np.asarray(batch.column("chars")))
            at = 0
            while at < len(batch):
                limit = (lengths[at - 1] if at else 0) + STEP_CHARS
                to = max(at + 1, int(np.searchsorted(lengths, limit, "right")))
                part = batch.slice(at, to - at)
                ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
                decoded = pa.array([encoder.decode(i) if decode else None for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.ListArray.from_arrays(pa.array(ends), values), decoded],
                    ["row", "ids", "decoded"],
                )
                at = to

    return run


def encode_texts(docs: DataFrame, tokenizer_json: str, text_column: str = "text", decode: bool = True) -> DataFrame:
    """The columns of ``docs`` but the text, with ``ids`` (token ids of the
    whole text) and, unless ``decode`` is off, ``decoded`` (the text of these ids).

    ``tokenizer_json`` is the content of a tokenizer file of the tokenizers
    library; its truncation and padding are not applied. Null counts as an
    empty text, which has no ids and decodes to an empty text. Columns of
    ``docs`` named ``ids`` or ``decoded`` are replaced.
    """
    rest = [c for c in docs.columns if c not in (text_column, "ids", "decoded")]
    row = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest))) if rest else F.struct(F.lit(0).alias("c0"))
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    packed = docs.select(row.alias("row"), text.alias("text"), F.length(text).cast("long").alias("chars"))
    kind = packed.schema["row"].dataType.simpleString()
    found = map_batches(packed, _encoded(tokenizer_json, decode), f"row {kind}, ids array<int>, decoded string")
    return found.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(rest)), "ids", *(["decoded"] if decode else []))

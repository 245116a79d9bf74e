"""Benchmark passages inside documents, found by spaced seeds.

A seed is a fixed mask over a run of words that ignores some positions, so a
replaced word does no harm where the mask doesn't look. The masks of a stretch
cover every choice of words that may differ in it. The seed hashes of all
benchmark items are looked up at every word of every document. Around each hit
the item is laid over the document without gaps, and it counts as leaked if
nearly all words agree over a long enough stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import map_batches, saved, without_ids_in
from usagelens.llm.words import Slice, mix, slices

OVERLAP_WORDS = 12
AGREEMENT = 0.8
# Shorter items must agree in every word, and they don't condemn a document: everyday phrases hold them too.
TELLING_WORDS = 6
MASK_BLOCKS = 4
BLOCK_CHARS = 5_000_000

_PLACE = np.random.default_rng(11).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[ord(c) for c in ".,;:!?\"'()[]{}#$%&*|<>"]] = True


def _plain_hashes(part: Slice) -> np.ndarray:
    """Word hashes that ignore case (also of Latin letters with accents) and punctuation at either end."""
    data = part.data.copy()
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data[capital] += 0x20
    starts, ends = part.starts.copy(), part.ends.copy()
    for _ in range(3):
        ends -= (ends - starts > 1) & _PUNCTUATION[data[ends - 1]]
        starts += (ends - starts > 1) & _PUNCTUATION[data[starts]]
    return Slice(part.rows, data, part.offsets, starts, ends, part.first).word_hashes()


def words_to_agree(length: int) -> int:
    """How many words of a stretch have to agree."""
    return length if length < TELLING_WORDS else next(n for n in range(length) if n >= AGREEMENT * length)


def stretch_masks(length: int) -> list[tuple[str, int]]:
    """(mask, its place in the stretch) of the masks that find a stretch of ``length`` words.

    The stretch is cut into MASK_BLOCKS blocks. As many words as may differ lie
    in as many blocks at most, and one mask uses just the others.
    """
    may_differ = length - words_to_agree(length)
    cuts = [i * length // MASK_BLOCKS for i in range(MASK_BLOCKS + 1)]
    masks = []
    for used in combinations(range(MASK_BLOCKS), MASK_BLOCKS - may_differ):
        mask = "".join("01"[i in used] * (cuts[i + 1] - cuts[i]) for i in range(MASK_BLOCKS))
        masks.append((mask.strip("0"), mask.index("1")))
    return masks


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask, for every position at which it fits."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, len(mask), np.uint64)
    for j, used in enumerate(mask):
        if used == "1":
            total += words[j : j + n] * _PLACE[j]
    return mix(total)


@dataclass
class SeedIndex:
    """The words of some benchmark items and, for each mask, where its hashes occur."""

    words: list[np.ndarray]
    seeds: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]  # sorted hash, item, position

    @classmethod
    def of(cls, texts: list[str | None]) -> SeedIndex:
        words = [np.zeros(0, np.uint64)] * len(texts)
        for part in slices(pa.array(texts, pa.large_string())):
            hashes = _plain_hashes(part)
            for i, row in enumerate(part.rows):
                words[row] = hashes[part.first[i] : part.first[i + 1]]
        masks = {n: stretch_masks(n) for n in range(1, OVERLAP_WORDS + 1)}
        entries: dict[str, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for item, w in enumerate(words):
            length = min(OVERLAP_WORDS, len(w))
            for mask, place in masks.get(length, ()):
                at = np.arange(place, place + len(w) - length + 1, dtype=np.int32)
                entries.setdefault(mask, []).append((_seed_hashes(w, mask)[at], np.full(len(at), item, np.int32), at))
        seeds = {}
        for mask, found in entries.items():
            hashes, item, at = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(hashes, kind="stable")
            seeds[mask] = hashes[order], item[order], at[order]
        return cls(words, seeds)

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, position in the item, position in ``words``) of every seed hit."""
        found = [(np.zeros(0, int),) * 3]
        for mask, (known, item, at) in self.seeds.items():
            hashes = _seed_hashes(words, mask)
            likely = np.zeros(1 << 20, bool)
            likely[(known >> np.uint64(44)).astype(np.int64)] = True
            where = np.flatnonzero(likely[(hashes >> np.uint64(44)).astype(np.int64)])
            low = np.searchsorted(known, hashes[where], "left")
            count = np.searchsorted(known, hashes[where], "right") - low
            entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found.append((item[entry], at[entry], np.repeat(where, count)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def overlap(self, item: int, words: np.ndarray, begin: int) -> tuple[int, int]:
        """(words that agree, words compared) of the best stretch of the item laid over ``words`` at ``begin``."""
        own = self.words[item]
        a, b = max(0, -begin), min(len(own), len(words) - begin)
        same = own[a:b] == words[begin + a : begin + b]
        length = min(OVERLAP_WORDS, len(own))
        if len(same) < length:
            return 0, length
        sums = np.r_[0, np.cumsum(same)]
        if (sums[length:] - sums[:-length]).max() < words_to_agree(length):
            return 0, length
        return int(same.sum()), len(same)


def _find(index: SeedIndex, ids: pa.Array) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], tuple[int, int, int]] = {}
            for part in slices(batch.column(1)):
                words = _plain_hashes(part)
                items, places, where = index.hits(words)
                rows = np.searchsorted(part.first, where, "right") - 1
                begins = where - places - part.first[rows]
                for i, item, begin in set(zip(rows.tolist(), items.tolist(), begins.tolist())):
                    same, of = index.overlap(item, words[part.first[i] : part.first[i + 1]], begin)
                    key = (part.rows[i], item)
                    if same > found.get(key, (0,))[0]:
                        found[key] = same, of, max(0, begin)
            rows = [row for row, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    ids.take(pa.array([item for _, item in found], pa.int64())),
                    *(pa.array([v[k] for v in found.values()], pa.int64()) for k in range(3)),
                ],
                ["doc", "item", "same", "compared", "word"],
            )

    return run


def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row for each document and the benchmark item that it holds:
    both ids, ``words_same`` of ``words_compared``, and ``first_word``, the
    word of the document at which the item begins.

    An item counts as held if at least AGREEMENT of OVERLAP_WORDS aligned
    words in a row agree (of all its words, if it is shorter). Items of fewer
    than TELLING_WORDS words are held if all of them agree; ``words_compared``
    tells them apart from more telling ones. Null and empty texts hold nothing
    and are held by none. Repeated rows are reported each time. The benchmark is taken in blocks of
    about BLOCK_CHARS characters, each sent to every executor and looked up in
    all documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text IS NOT NULL")
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kinds = [texts.schema["doc"].dataType.simpleString(), items.schema["item"].dataType.simpleString()]
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = SeedIndex.of(rows.column("text").to_pylist())
        found = map_batches(
            texts,
            _find(index, rows.column("item").combine_chunks()),
            f"doc {kinds[0]}, item {kinds[1]}, same long, compared long, word long",
        )
        out = found if out is None else out.unionByName(found)
    return out.select(
        F.col("doc").alias(id_column),
        F.col("item").alias(item_column if item_column != id_column else f"benchmark_{item_column}"),
        F.col("same").alias("words_same"),
        F.col("compared").alias("words_compared"),
        F.col("word").alias("first_word"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of at least TELLING_WORDS words."""
    telling = F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")) >= TELLING_WORDS
    leaked = leaked_passages(docs, benchmark.where(telling), id_column=id_column)
    return without_ids_in(docs, saved(leaked.select(id_column).distinct()), id_column)

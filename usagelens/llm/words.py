"""Words, word hashes and shingles of whole Arrow text columns, in numpy.

A word is a run of characters other than space and U+0009 to U+000D. Texts are
handled in slices of a quarter of a megabyte, so memory is bounded by the slice or by
the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20240611)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        step = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        step[0] = 1
        known = np.multiply.accumulate(step)
        if n <= SLICE_BYTES + 1:
            _powers[base] = known
    return known[:n]


@dataclass
class Slice:
    """Some consecutive rows of a text column.

    ``rows`` are their positions in the batch, ``data`` their UTF-8 bytes and
    ``starts`` and ``ends`` the byte range of each word. The words of row i of
    the slice are number ``first[i]`` to ``first[i + 1]``.
    """

    rows: range
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def words(self, data: np.ndarray | None = None) -> pa.Array:
        """Each word as a string; ``data`` may stand in for the slice's bytes, such as lower-cased ones."""
        if not len(self.starts):
            return pa.array([], pa.string())
        # Words and the gaps between them follow each other in the same bytes: every second one is a word.
        edges = np.stack([self.starts, self.ends], axis=1).ravel().astype(np.int32)
        data = np.ascontiguousarray(self.data if data is None else data)
        both = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
        return both.take(pa.array(np.arange(0, len(edges) - 1, 2)))

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same for A-Z and a-z."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, base + SLICE_BYTES, "right")))
            part = self.data[base : self.ends[to - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE[part] * _power(_BASE, len(part)), out=sums[1:])
            begin = self.starts[at:to] - base
            out[at:to] = (sums[self.ends[at:to] - base] - sums[begin]) * _power(_BASE_INVERSE, int(begin[-1]) + 1)[begin]
            at = to
        return mix(out)


def separators(*codes: int) -> np.ndarray:
    """A table of the ASCII codes that stand between words."""
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


SPACE = separators(0x20, *range(0x09, 0x0E))


def slices(texts: pa.Array, limit: int = SLICE_BYTES, apart: np.ndarray = SPACE) -> Iterator[Slice]:
    """The rows of a string column, in slices of about ``limit`` bytes; null
    counts as empty. Words end at the codes of ``apart``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        part, own = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        inside = np.zeros(len(part) + 2, bool)
        np.logical_not(apart[part], out=inside[1:-1])
        edge = own[(own > 0) & (own < len(part))]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        begins[edge] |= inside[edge + 1]
        stops[edge - 1] |= inside[edge]
        starts = np.flatnonzero(begins)
        yield Slice(range(at, to), part, own, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, own))
        at = to


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; entry i belongs to the run that starts at word i."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        total += words[j : len(words) - size + 1 + j] * _PLACE[j]
    return mix(total)


def short_shingle(words: np.ndarray) -> np.uint64:
    """Hash of a text shorter than a shingle, as one sequence."""
    return mix(np.array([(words * _PLACE[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))]))[0]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every row; a text with fewer
    than ``size`` words is one shingle, a text without words has none."""
    for part in slices(texts):
        words = part.word_hashes()
        runs = shingles(words, size)
        for i, row in enumerate(part.rows):
            a, b = part.first[i], part.first[i + 1]
            if b - a >= size:
                yield row, np.unique(runs[a : b - size + 1])
            elif b > a:
                yield row, np.array([short_shingle(words[a:b])])
            else:
                yield row, np.zeros(0, np.uint64)

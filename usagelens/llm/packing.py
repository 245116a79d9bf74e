"""Packing of documents into training sequences along a space-filling curve.

The words of a document are hashed into a vector, which a fixed random
projection brings down to four coordinates; their place on a Hilbert curve
orders the documents, so that similar ones follow each other. Spark sorts the
texts by that place over the whole cluster. Each task then encodes its stretch
of the curve and cuts it into sequences of equal length; what remains at the
end of a stretch is cut into powers of two. No sequence needs padding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import limit_batches, map_batches
from usagelens.llm.word_ids import word_encoder
from usagelens.llm.words import slices

SEQUENCE_TOKENS = 2048
END_ID = 1

VECTOR_SIZE = 256
DIMENSIONS = 4
BITS = 15
# Columns of unit length times the root of VECTOR_SIZE: coordinates of a unit vector spread like a normal deviate.
_PROJECTION = np.linalg.qr(np.random.default_rng(7).normal(size=(VECTOR_SIZE, DIMENSIONS)))[0] * math.sqrt(VECTOR_SIZE)
_QUANTILES = np.array([0.5 + 0.5 * math.erf(x / math.sqrt(2)) for x in np.linspace(-5, 5, 4001)])


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point, a row of whole coordinates below ``2 ** bits``.

    Works on all points at once, from the coarsest bit down: each bit tells
    how the part of the curve below it is turned and mirrored.
    """
    x = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            inverted = (axis >> bit) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ axis) & low)
            axis ^= swapped
            x[0] ^= np.where(inverted, low, swapped)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def curve_places(texts: pa.Array) -> pa.Array:
    """Place of each text on the curve; texts with the same words have the same place."""
    out = [np.zeros(0, np.int64)]
    for part in slices(texts):
        hashes = part.word_hashes()
        row = np.repeat(np.arange(len(part.rows)), np.diff(part.first))
        cell = row * VECTOR_SIZE + (hashes >> np.uint64(56)).astype(np.int64)
        sign = 1.0 - 2.0 * (hashes & np.uint64(1))
        vectors = np.bincount(cell, sign, len(part.rows) * VECTOR_SIZE).reshape(-1, VECTOR_SIZE)
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        share = np.interp(vectors @ _PROJECTION, np.linspace(-5, 5, 4001), _QUANTILES)
        out.append(hilbert_key(np.minimum(share * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS))
    return pa.array(np.concatenate(out))


@dataclass
class Stretch:
    """Consecutive token ids and the parts of documents that they come from."""

    ids: np.ndarray
    owner: pa.Array
    start: np.ndarray
    length: np.ndarray
    doc_tokens: np.ndarray

    def followed_by(self, other: Stretch) -> Stretch:
        joined = (np.concatenate(pair) for pair in zip(self._numbers(), other._numbers()))
        ids, start, length, doc_tokens = joined
        return Stretch(ids, pa.concat_arrays([self.owner, other.owner]), start, length, doc_tokens)

    def _numbers(self) -> tuple[np.ndarray, ...]:
        return self.ids, self.start, self.length, self.doc_tokens

    def cut(self, cuts: np.ndarray) -> tuple[Stretch, np.ndarray, np.ndarray]:
        """The stretch with parts that end at every cut, the number of cuts before each part and its place after the last."""
        at = np.cumsum(self.length) - self.length
        begins = np.union1d(at, cuts)
        part = np.searchsorted(at, begins, "right") - 1
        sequence = np.searchsorted(cuts, begins, "right") - 1
        length = np.diff(np.append(begins, len(self.ids)))
        taken = self.owner.take(pa.array(part))
        pieces = Stretch(self.ids, taken, self.start[part] + begins - at[part], length, self.doc_tokens[part])
        return pieces, sequence, begins - cuts[sequence]

    def split(self, parts: int) -> tuple[Stretch, Stretch]:
        """The first ``parts`` parts, and the rest."""
        ids = int(self.length[:parts].sum())
        first = Stretch(self.ids[:ids], self.owner[:parts], self.start[:parts], self.length[:parts], self.doc_tokens[:parts])
        rest = Stretch(self.ids[ids:], self.owner[parts:], self.start[parts:], self.length[parts:], self.doc_tokens[parts:])
        return first, rest


def power_cuts(total: int) -> np.ndarray:
    """Where to cut ``total`` tokens so that every sequence is a power of two long, the longest first."""
    sizes = [1 << bit for bit in range(total.bit_length() - 1, -1, -1) if total >> bit & 1]
    return np.cumsum([0, *sizes[:-1]])


def _record(pieces: Stretch, sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    ends = np.cumsum([0, *pieces.length]).astype(np.int32) * 4
    raw = pa.py_buffer(np.ascontiguousarray(pieces.ids, "<i4"))
    ids = pa.BinaryArray.from_buffers(pa.binary(), len(pieces.length), [None, pa.py_buffer(ends.astype(np.int32)), raw])
    columns = [pieces.owner, pieces.start, pieces.length, ids, pieces.doc_tokens, sequence, offset]
    names = ["owner", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)


def _packed(tokenizer_json: str, end_id: int, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        number = TaskContext.get().partitionId() << 33
        rest = None
        for batch in batches:
            for rows, ids, lengths in encoder.encode(batch.column("text"), end_id):
                owner = batch.column("owner").slice(rows.start, len(rows))
                new = Stretch(ids, owner, np.zeros(len(rows), np.int64), lengths, lengths)
                stretch = rest.followed_by(new) if rest else new
                pieces, sequence, offset = stretch.cut(np.arange(0, len(stretch.ids), size))
                full = len(stretch.ids) // size
                done, rest = pieces.split(int(np.searchsorted(sequence, full)))
                if full:
                    yield _record(done, number + sequence[: len(done.length)], offset[: len(done.length)])
                number += full
        if rest and len(rest.ids):
            pieces, sequence, offset = rest.cut(power_cuts(len(rest.ids)))
            yield _record(pieces, number + sequence, offset)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``sequence_tokens`` tokens.

    Returns ``id_column``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (binary: the token ids as little-endian 32-bit numbers),
    ``doc_tokens`` (tokens of the whole document), ``sequence_id`` and
    ``offset`` (place in the sequence). Every document ends with ``end_id``.
    The last sequences of a task are powers of two long, all others full.

    A null text counts as empty: its only token is ``end_id``. Repeated rows
    are packed once each, null ids too. Documents at the same place of the
    curve follow in the order of their ids, so a large group of copies spreads
    over many tasks. Other columns are ignored. The order of documents is the
    same in every run; where a task's stretch begins, and with it the
    sequences, may differ between two evaluations: write the result once.
    """
    limit_batches(docs.sparkSession)
    place = F.arrow_udf(curve_places, "long")
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    order = ["place", "owner", "tie"]
    placed = docs.select(F.col(f"`{id_column}`").alias("owner"), text.alias("text")).select(
        place("text").alias("place"), F.xxhash64("text").alias("tie"), "owner", "text"
    )
    along = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("owner", "text")
    schema = f"owner {along.schema['owner'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return map_batches(along, _packed(tokenizer_json, end_id, sequence_tokens), schema).withColumnRenamed("owner", id_column)

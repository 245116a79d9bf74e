"""Quality of documents by the votes of similar labelled documents.

A text becomes counts of hashed terms: character trigrams with letters and
digits reduced to their kind, and marks for repeated words, word pairs and
lines. Term weights and a singular value decomposition of the labelled texts
turn counts into short vectors whose cosine measures likeness of form. The
labelled vectors are sent to every executor; each document is compared with all
of them by matrix products over blocks of documents, and the most similar ones
vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import map_batches
from usagelens.llm.words import Slice, slices

LABELLED_ROWS = 4_000
LABELLED_CHARS = 20_000
TERMS = 4096
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK_ROWS = 512

# Bytes as kinds: letters by case, digits, white space, bytes of other letters, and each symbol by itself.
_KIND = np.zeros(256, np.int32)
_SYMBOLS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
_KIND[_SYMBOLS] = np.arange(6, 6 + len(_SYMBOLS))
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[128:] = 1
_KIND[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 4
_KIND[0x0A] = 5
# The term of each of the 64 ** 3 trigrams of kinds.
_TERM = np.random.default_rng(5).integers(0, TERMS, 1 << 18)
REPEATED_WORD, REPEATED_PAIR, WORD, SHORT_TEXT = TERMS, TERMS + 1, TERMS + 2, TERMS + 3
ALL_TERMS = TERMS + 4


def _term_counts(part: Slice) -> Iterator[np.ndarray]:
    """(rows, terms) counts of a slice, BLOCK_ROWS rows at a time."""
    kinds = _KIND[part.data]
    terms = _TERM[(kinds[:-2] << 12) | (kinds[1:-1] << 6) | kinds[2:]] if len(kinds) >= 3 else np.zeros(0, np.int64)
    words = part.word_hashes()
    same = np.r_[0, np.cumsum(words[1:] == words[:-1])] if len(words) else np.zeros(1, int)
    for at in range(0, len(part.rows), BLOCK_ROWS):
        rows = range(at, min(at + BLOCK_ROWS, len(part.rows)))
        out = np.zeros((len(rows), ALL_TERMS), np.float32)
        for i, row in enumerate(rows):
            a, b = part.offsets[row], part.offsets[row + 1]
            out[i, :TERMS] = np.bincount(terms[a : max(a, b - 2)], minlength=TERMS)
            first, last = part.first[row], part.first[row + 1]
            out[i, WORD] = last - first
            out[i, SHORT_TEXT] = 10 if last - first < 10 else 0
            if last - first > 1:
                out[i, REPEATED_WORD] = same[last - 1] - same[first]
                pairs = words[first + 1 : last] + words[first : last - 1] * np.uint64(3)
                pairs.sort()
                out[i, REPEATED_PAIR] = (pairs[1:] == pairs[:-1]).sum()
        yield out


@dataclass
class VoteModel:
    """Term weights, projection to latent dimensions, labelled vectors and their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of term counts (zero for texts without terms)."""
        size = np.maximum(counts[:, WORD, None], 1)
        flat = np.sqrt(counts / size) * self.weights
        out = flat @ self.projection
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the most similar labelled texts."""
        likeness = self.project(counts) @ self.vectors.T
        n = min(NEIGHBOURS, likeness.shape[1])
        near = np.argpartition(-likeness, n - 1, axis=1)[:, :n]
        weight = np.maximum(np.take_along_axis(likeness, near, axis=1), 0) ** 4
        total = weight.sum(axis=1)
        votes = (weight * self.labels[near]).sum(axis=1)
        return np.where(total > 0, votes / np.maximum(total, 1e-12), self.share)


def _fit(texts: list[str], labels: list[int]) -> VoteModel:
    counts = np.concatenate([c for part in slices(pa.array(texts, pa.large_string())) for c in _term_counts(part)])
    seen = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(texts)) / (1 + seen)).astype(np.float32) + 1
    weights[[REPEATED_WORD, REPEATED_PAIR, SHORT_TEXT]] *= 3
    weights[WORD] = 0
    model = VoteModel(weights, np.eye(ALL_TERMS, dtype=np.float32), np.zeros((1, 1)), np.array(labels, np.float32), float(np.mean(labels)))
    flat = np.sqrt(counts / np.maximum(counts[:, WORD, None], 1)) * weights
    values, vectors = np.linalg.eigh(flat.T[seen > 0] @ flat[:, seen > 0])
    best = np.argsort(-values)[:DIMENSIONS]
    model.projection = np.zeros((ALL_TERMS, len(best)), np.float32)
    model.projection[seen > 0] = vectors[:, best]
    model.vectors = model.project(counts).astype(np.float32)
    return model


def train_vote_model(
    docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "quality", id_column: str = "doc_id"
) -> VoteModel | None:
    """Fit a model to the documents of up to LABELLED_ROWS rows of ``labels``
    with a label of 0 or 1, chosen by a hash of their id.

    The labels are chosen first and sent to the documents, so no text is
    shuffled. Texts of more than LABELLED_CHARS characters are passed over.
    None if no document is left.
    """
    chosen = (
        labels.where(F.col(label_column).isin(0, 1))
        .select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
        .orderBy(F.xxhash64("id"), "label")
        .limit(LABELLED_ROWS)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.where(F.length("text") <= LABELLED_CHARS).join(F.broadcast(chosen), "id").collect()
    rows.sort(key=lambda r: (r["id"], r["text"], r["label"]))
    return _fit([r["text"] for r in rows], [int(r["label"]) for r in rows]) if rows else None


def _vote(model: VoteModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for part in slices(batch.column("text")):
                scores += map(model.score, _term_counts(part))
            found = np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.float64())], ["row", "score"])

    return run


def score_quality(docs: DataFrame, model: VoteModel | None, text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with ``score``: how likely label 1 is, 0 to 1.

    Null counts as an empty text, which is scored like any other. Without a
    model every score is 0.5. An existing ``score`` column is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_column, "score")]
    if model is None:
        return docs.select(*(F.col(f"`{c}`") for c in rest), F.lit(0.5).alias("score"))
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)), F.lit(0).alias("none")).alias("row"),
        F.col(f"`{text_column}`").alias("text"),
    )
    kind = packed.schema["row"].dataType.simpleString()
    found = map_batches(packed, _vote(model), f"row {kind}, score double")
    return found.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(rest)), "score")

"""Language of documents, from a linear-chain conditional random field on words.

Every word gets a language label. Its emission scores come from hashed byte
trigrams (those at the word's edges are affixes), from its first and last four
bytes, and from a lexicon of each language's common words; learned transition
scores tie neighbouring words together. Forward-backward gives each word the
probability of every language, so a text that switches languages is labelled
piece by piece, and a document's language is the one that holds most of it.

Texts are scored whole, in chains of up to CHAIN_WORDS words that are computed
side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.tables import map_batches
from usagelens.llm.words import Slice, slices

UNDETERMINED = "und"
CHAIN_WORDS = 64
TRAINING_ROWS = 400  # shared by the languages
LEAST_ROWS = 25  # of each language, however many there are
SAMPLED_PARTS = 16
TRAINING_CHARS = 20_000
TRAINING_STEPS = 25
TABLE_BITS = 17
LEXICON_SHARE = 0.2

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Labels, emission weights by feature, lexicon and transition scores."""

    labels: list[str]
    weights: np.ndarray  # (features, labels)
    lexicon: np.ndarray  # sorted word hashes
    lexicon_label: np.ndarray
    lexicon_weights: np.ndarray  # (labels of the lexicon, labels)
    transitions: np.ndarray
    start: np.ndarray


def _bucket(key: np.ndarray, salt: int) -> np.ndarray:
    return ((key + np.uint64(salt)) * _MULTIPLIER >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """(feature of every byte in a word and of every word's affixes, position of each word's first feature).

    A word of n bytes has n trigrams, the first and last of which hold its
    edge, and two affixes.
    """
    data = np.zeros(len(part.data) + 2, np.uint64)
    data[1:-1] = _LOWER[part.data]
    lengths = part.ends - part.starts
    steps = np.zeros(len(data) + 1, np.int32)
    steps[part.starts + 1] += 1
    steps[part.ends + 1] -= 1
    inside = np.cumsum(steps[:-1]) > 0
    data[~inside] = 0
    at = np.flatnonzero(inside)
    before, after = data[at - 1].copy(), data[at + 1].copy()
    first = np.r_[0, np.cumsum(lengths)]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    trigrams = _bucket((before << np.uint64(16)) | (data[at] << np.uint64(8)) | after, 1)
    head, tail = np.zeros(len(lengths), np.uint64), np.zeros(len(lengths), np.uint64)
    for j in range(4):
        has = lengths > j
        head[has] = (head[has] << np.uint64(8)) | data[part.starts[has] + 1 + j]
        tail[has] = (tail[has] << np.uint64(8)) | data[part.ends[has] - j]
    return np.concatenate([trigrams, _bucket(head, 1 << 40), _bucket(tail, 1 << 41)]), first


def _word_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the feature rows of each word."""
    n = len(first) - 1
    sums = np.add.reduceat(values[: first[-1]], first[:-1], axis=0)
    return sums + values[first[-1] : first[-1] + n] + values[first[-1] + n :]


def _lexicon_labels(model: LanguageModel, words: np.ndarray) -> np.ndarray:
    """Number of the language in whose lexicon a word stands, one past the last for none."""
    at = np.minimum(np.searchsorted(model.lexicon, words), len(model.lexicon) - 1)
    return np.where(model.lexicon[at] == words, model.lexicon_label[at], len(model.labels))


def _marginals(model: LanguageModel, emissions: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of shape (chains, words, labels).

    Returns the label probabilities of each word and the summed probabilities
    of each transition. ``mask`` tells which places hold a word; a chain's
    words come first.
    """
    chains, steps, labels = emissions.shape
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    move, start = np.exp(model.transitions).astype(local.dtype), np.exp(model.start).astype(local.dtype)
    forward, backward = np.empty_like(local), np.ones_like(local)
    state = local[:, 0] * start
    forward[:, 0] = state / state.sum(axis=1, keepdims=True)
    for t in range(1, steps):
        state = (forward[:, t - 1] @ move) * local[:, t]
        forward[:, t] = state / state.sum(axis=1, keepdims=True)
    pairs = np.zeros((labels, labels), np.float64)
    for t in range(steps - 2, -1, -1):
        ahead = local[:, t + 1] * backward[:, t + 1]
        state = ahead @ move.T
        total = (forward[:, t] * state).sum(axis=1, keepdims=True)
        weight = np.where(mask[:, t + 1, None], 1 / total, 0)
        pairs += (forward[:, t] * weight).T @ ahead * move
        backward[:, t] = np.where(mask[:, t + 1, None], state / state.sum(axis=1, keepdims=True), 1)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True), pairs


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chain, place in the chain) of every word; a chain stays in one document."""
    counts = np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    before = np.r_[0, np.cumsum(-(-counts // CHAIN_WORDS))][:-1]
    return np.repeat(before, counts) + place // CHAIN_WORDS, place % CHAIN_WORDS


def _train(texts: list[str], names: list[str]) -> LanguageModel:
    """Fit the field to labelled texts by gradient steps on its log-likelihood.

    Half of the chains continue with words of another text, so that changes of
    language are seen and their scores learned.
    """
    labels = sorted(set(names))
    n, size = len(labels), 1 << TABLE_BITS
    truth_of = np.array([labels.index(x) for x in names])
    (part,) = slices(pa.array(texts, pa.large_string()), limit=1 << 62)
    features, first = _features(part)
    words, counts = part.word_hashes(), np.diff(part.first)
    doc = np.repeat(np.arange(len(texts)), counts)

    model = LanguageModel(labels, np.zeros((size, n)), np.zeros(1, np.uint64), np.full(1, n), np.zeros((n + 1, n)), np.zeros((n, n)), np.zeros(n))
    seen = np.unique(np.stack([words, doc.astype(np.uint64)], axis=1), axis=0)
    known, where = np.unique(seen[:, 0], return_inverse=True)
    share = np.zeros((len(known), n))
    np.add.at(share, (where.ravel(), truth_of[seen[:, 1].astype(np.int64)]), 1)
    share /= np.maximum(np.bincount(truth_of, minlength=n), 1)
    common = share.max(axis=1) >= LEXICON_SHARE
    if common.any():
        model.lexicon, model.lexicon_label = known[common], share[common].argmax(axis=1)
    listed = _lexicon_labels(model, words)

    chain, place = _chains(part.first)
    rows = np.full((chain[-1] + 1, CHAIN_WORDS), -1)
    rows[chain, place] = np.arange(len(words))
    order = np.random.default_rng(7).permutation(len(rows))
    half = CHAIN_WORDS // 2
    rows = np.concatenate([rows[order[::2]], np.concatenate([rows[order[1::2]][:, :half], rows[order[1::2][::-1]][:, :half]], axis=1)])
    rows = rows[(rows[:, :half] >= 0).all(axis=1) | (np.arange(len(rows)) < len(order[::2]))]
    mask, at = rows >= 0, np.maximum(rows, 0)
    truth = truth_of[doc][at]
    right = np.eye(n)[truth] * mask[..., None]
    used = mask[:, 1:] & mask[:, :-1]
    true_pairs = np.zeros((n, n))
    np.add.at(true_pairs, (truth[:, :-1][used], truth[:, 1:][used]), 1)

    owner = np.concatenate([np.repeat(np.arange(len(words)), np.diff(first)), np.arange(len(words)), np.arange(len(words))])
    groups = [model.weights, model.lexicon_weights, model.transitions, model.start]
    squares = [np.full_like(g, 1e-8) for g in groups]
    for _ in range(TRAINING_STEPS):
        scores = _word_sums(model.weights[features], first) + model.lexicon_weights[listed]
        found, pairs = _marginals(model, scores[at], mask)
        error = np.zeros((len(words), n))
        np.add.at(error, at[mask], (right - found)[mask])
        by_feature = np.stack([np.bincount(features, error[owner, k], size) for k in range(n)], axis=1)
        by_list = np.stack([np.bincount(listed, error[:, k], n + 1) for k in range(n)], axis=1)
        slopes = [by_feature, by_list, true_pairs - pairs, (right - found * mask[..., None])[:, 0].sum(axis=0)]
        for group, slope, square in zip(groups, slopes, squares):
            slope = slope / len(words) - 1e-6 * group
            square += slope * slope
            group += 0.3 * slope / np.sqrt(square)
    model.weights = model.weights.astype(np.float32)
    return model


def train_language_model(
    labelled: DataFrame, text_column: str = "text", label_column: str = "lang", order_column: str = "doc_id"
) -> LanguageModel | None:
    """Fit a model to rows with a label and a text of at most TRAINING_CHARS characters.

    Every label is learned, from an equal share of TRAINING_ROWS or LEAST_ROWS
    rows, whichever is more, or from all it has; those of a label with fewer
    than LEAST_ROWS are repeated, so that it isn't outweighed. Rows are chosen by a hash of
    ``order_column`` and the text, without shuffling texts; the rows of a
    frequent label are narrowed down in parts. None if there is no such row.
    """
    text, label = F.col(text_column), F.col(label_column)
    rows = (
        labelled.where(label.isNotNull() & text.rlike(r"\p{L}") & (F.length(text) <= TRAINING_CHARS))
        .select(text.alias("text"), label.alias("label"), F.xxhash64(order_column, text_column).alias("h"))
    )
    first = rows.select("label", "h").distinct()
    for keys in (["label", F.pmod("h", F.lit(SAMPLED_PARTS))], ["label"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("h"))
        first = first.withColumn("rank", rank).where(F.col("rank") <= TRAINING_ROWS)
    ranked = first.collect()
    share = max(LEAST_ROWS, TRAINING_ROWS // max(1, len({r["label"] for r in ranked})))
    chosen = {(r["h"], r["label"]) for r in ranked if r["rank"] <= share}
    found = rows.where(F.col("h").isin([h for h, _ in chosen])).dropDuplicates(["h", "label"]).collect()
    rows = sorted((r for r in found if (r["h"], r["label"]) in chosen), key=lambda r: (r["h"], r["label"]))
    counts = Counter(r["label"] for r in rows)
    rows = [r for r in rows for _ in range(-(-LEAST_ROWS // counts[r["label"]]))]
    return _train([r["text"] for r in rows], [r["label"] for r in rows]) if rows else None


def _score(model: LanguageModel, text_of: Callable[[pa.RecordBatch], pa.Array]) -> Callable:
    """Batches with a ``row`` to (row, label, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(model.labels)
        letters = np.zeros(256, bool)
        letters[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
        for batch in batches:
            label = np.full(len(batch), n)
            score = np.zeros(len(batch))
            for part in slices(text_of(batch)):
                if not len(part.starts):
                    continue
                features, first = _features(part)
                emissions = _word_sums(np.take(model.weights, features, axis=0), first)
                emissions += model.lexicon_weights[_lexicon_labels(model, part.word_hashes())].astype(np.float32)
                chain, place = _chains(part.first)
                padded = np.zeros((chain[-1] + 1, CHAIN_WORDS, n), np.float32)
                padded[chain, place] = emissions
                mask = np.zeros(padded.shape[:2], bool)
                mask[chain, place] = True
                found = np.concatenate([np.zeros((1, n)), np.cumsum(_marginals(model, padded, mask)[0][chain, place], axis=0, dtype=np.float64)])
                shares = np.diff(found[part.first], axis=0) / np.maximum(np.diff(part.first), 1)[:, None]
                ascii_letters = np.r_[0, np.cumsum(letters[part.data])][part.offsets]
                for i, row in enumerate(part.rows):
                    lettered = ascii_letters[i + 1] > ascii_letters[i] or any(
                        map(str.isalpha, part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode("utf-8", "replace"))
                    )
                    if lettered and part.first[i + 1] > part.first[i]:
                        label[row], score[row] = shares[i].argmax(), min(1.0, shares[i].max())
            names = pa.array([*model.labels, UNDETERMINED])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), names.take(pa.array(label)), pa.array(score)], ["row", "label", "score"]
            )

    return run


def label_languages(
    docs: DataFrame, model: LanguageModel | None, text_column: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` (without its text unless ``keep_text``) with ``lang_pred`` and ``score`` (0 to 1, the share of the text in that language).

    A text that is null or has no letters gets UNDETERMINED with score 0, and
    so does every text without a model. Existing columns of these names are
    replaced; all others are kept as they are.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != text_column)]
    if model is None:
        return docs.select(*(F.col(f"`{c}`") for c in rest), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    row = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)), F.lit(0).alias("none")).alias("row")
    if text_column in rest:  # the text goes along in the row, once
        place = rest.index(text_column)
        packed, text_of = docs.select(row), lambda batch: batch.column("row").field(place)
    else:
        packed, text_of = docs.select(row, F.col(f"`{text_column}`").alias("text")), lambda batch: batch.column("text")
    kind = packed.schema["row"].dataType.simpleString()
    found = map_batches(packed, _score(model, text_of), f"row {kind}, label string, score double")
    return found.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(rest)), F.col("label").alias("lang_pred"), "score")

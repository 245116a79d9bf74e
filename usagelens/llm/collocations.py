"""Word collocations of each language, found best first.

A phrase scores by how much more often its words stand together than their own
counts suggest. All words and pairs are counted once. A three-word phrase can't
score more than the share of its first word's occurrences that its first pair
makes up, so pairs are grown in the order of that bound: a scan counts only the
phrases around the best pairs. When a language has enough phrases at or above
the bound down to which its pairs were grown, no other phrase can overtake them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.tables import map_batches, saved
from usagelens.llm.words import Slice, separators, shingles, slices

LEAST_COUNT = 10
KEPT = 2000
CONTAINED_PERCENT = 50
UNKNOWN = "und"
SCALE = 1_000_000

GROWTH = 4
SCAN_PAIRS = 500_000
STEP_BYTES = 1 << 20

_BREAKS = separators(*b".,;:!?", *range(0x0A, 0x0E))
_APART = _BREAKS | separators(0x20, 0x09)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_COUNTS = "lang string, size int, phrase string, n long"


def _joined_to_next(part: Slice) -> np.ndarray:
    """Whether each word but the last stands in one piece of one text with the next."""
    piece = np.cumsum(_BREAKS[part.data], dtype=np.int32)[part.starts]
    together = piece[1:] == piece[:-1]
    edges = part.first[1:-1]
    together[edges[(edges > 0) & (edges < len(piece))] - 1] = False
    return together


def _batch(langs: pa.Array, lang: np.ndarray, words: list[pa.Array], n: np.ndarray) -> pa.RecordBatch:
    """Counts of phrases given by their words; of all words of a language where there are none."""
    phrase = pc.binary_join_element_wise(*words, " ") if words else pa.array([""] * len(n), pa.string())
    size = pa.array(np.full(len(n), len(words)), pa.int32())
    return pa.RecordBatch.from_arrays([langs.take(pa.array(lang)), size, phrase, pa.array(n, pa.int64())], ["lang", "size", "phrase", "n"])


def _count_phrases(around: np.ndarray | None) -> Callable:
    """Counts of words and pairs, or, given hashes of pairs, of the three-word phrases that hold one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("lang").dictionary_encode()
            for part in slices(batch.column("text"), STEP_BYTES, _APART):
                if not len(part.starts):
                    continue
                words = part.words(_LOWER[part.data]).dictionary_encode()
                word, names = np.asarray(words.indices).astype(np.int64), words.dictionary
                own = np.asarray(coded.indices)[part.rows.start : part.rows.stop]
                lang = np.repeat(own, np.diff(part.first)).astype(np.int64)
                next_too = _joined_to_next(part)
                v = len(names)
                # A code for each word of a language, then for each pair, keeps the keys within 64 bits.
                single, first, n = np.unique(lang * v + word, return_inverse=True, return_counts=True)
                if around is None:
                    used, total = np.unique(lang, return_counts=True)
                    yield _batch(coded.dictionary, used, [], total)
                    yield _batch(coded.dictionary, single // v, [names.take(pa.array(single % v))], n)
                    pair, n = np.unique(first[:-1][next_too] * v + word[1:][next_too], return_counts=True)
                    head, last = single[pair // v], pair % v
                    yield _batch(coded.dictionary, head // v, [names.take(pa.array(i)) for i in (head % v, last)], n)
                    continue
                hashes = shingles(part.word_hashes(), 2)
                hit = around[np.minimum(np.searchsorted(around, hashes), len(around) - 1)] == hashes
                at = np.flatnonzero(next_too[:-1] & next_too[1:] & (hit[:-1] | hit[1:]))
                pair, second = np.unique(first[at] * v + word[at + 1], return_inverse=True)
                triple, n = np.unique(second * v + word[at + 2], return_counts=True)
                begin = pair[triple // v]
                head = single[begin // v]
                ids = (head % v, begin % v, triple % v)
                yield _batch(coded.dictionary, head // v, [names.take(pa.array(i)) for i in ids], n)

    return run


def phrase_counts(texts: DataFrame, around: np.ndarray | None = None) -> DataFrame:
    """(lang, size, phrase, n) over all of ``texts``; see :func:`_count_phrases`."""
    counted = map_batches(texts, _count_phrases(around), _COUNTS)
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _pair_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0), apart=_APART):
            pairs = shingles(part.word_hashes(), 2)[part.first[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64))], ["h"])


def _score(a: str, left: str, right: str) -> Column:
    """SCALE * a * a / (left * right), rounded down, in exact decimals."""
    return F.expr(f"(CAST({SCALE} AS DECIMAL(38,0)) * {a} * {a}) DIV (CAST({left} AS DECIMAL(38,0)) * {right})")


def _words(phrase: str, start: int, end: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, end - start + 1), " ")


def _with_parts(phrases: DataFrame, counts: DataFrame, parts: dict[str, tuple[int, int]]) -> DataFrame:
    """``phrases`` with a column for the count of each part, given by its first and last word."""
    for name, (start, end) in parts.items():
        part = counts.where(F.col("size") == end - start + 1).select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
        phrases = phrases.withColumn("part", _words("phrase", start, end)).join(part, ["lang", "part"]).drop("part")
    return phrases


def _scored_pairs(counts: DataFrame) -> DataFrame:
    """Pairs with the counts of both words, their score and the most that a phrase grown from them can score."""
    pairs = counts.where("size = 2").select("lang", "phrase", F.col("n").alias("a"))
    return _with_parts(pairs, counts, {"l": (1, 1), "r": (2, 2)}).select(
        "lang", "phrase", "a", "l", "r", _score("a", "l", "r").alias("score"), F.expr(f"({SCALE} * a) DIV l").alias("bound")
    )


def _scored_triples(triples: DataFrame, counts: DataFrame) -> DataFrame:
    """Three-word phrases with the counts of both sides of their lowest-scoring cut."""
    found = _with_parts(triples, counts, {"l1": (1, 1), "r1": (2, 3), "l2": (1, 2), "r2": (3, 3)})
    cuts = [
        F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
        for k in (1, 2)
    ]
    return found.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _triples_around(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(lang, phrase, a) of the frequent three-word phrases that hold one of ``pairs``.

    Tasks get the pairs as hashes, at most about SCAN_PAIRS for each scan of
    the texts. A phrase counted because of an equal hash is counted right too.
    """
    scans = -(-pairs.count() // SCAN_PAIRS)
    hashes = map_batches(pairs, _pair_hashes, "h long")
    found = [pairs.sparkSession.createDataFrame([], "lang string, phrase string, a long")]
    for scan in range(scans):
        chosen = hashes.where(F.pmod("h", F.lit(scans)) == scan).toArrow().column(0).to_numpy()
        if not len(chosen):
            continue
        frequent = phrase_counts(texts, np.sort(chosen.view(np.uint64))).where(F.col("n") >= LEAST_COUNT)
        found.append(saved(frequent.select("lang", "phrase", F.col("n").alias("a"))))
    return reduce(DataFrame.union, found).distinct()


def _standing_pairs(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Pairs but those that mostly occur inside one of the longer phrases."""
    inside = triples.select("lang", "a", F.explode(F.array(_words("phrase", 1, 2), _words("phrase", 2, 3))).alias("phrase"))
    longest = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True))
    standing = pairs.join(longest, ["lang", "phrase"], "left").where(kept)
    return standing.select("lang", "phrase", "a", "l", "r", "score")


def collocations(docs: DataFrame, kept: int = KEPT, first: int | None = None) -> DataFrame:
    """The ``kept`` best phrases of two or three words of each language.

    Returns lang, rank (from 1), phrase (words joined by a space), a (how often
    it occurs), l and r (the same for the two parts it is cut into), n (all words
    of the language) and score (a * a / (l * r), in millionths, for the cut that
    gives the least). Letters A-Z count as a-z; white space ends a word, and a
    punctuation mark or line break a phrase. Phrases occur LEAST_COUNT times or
    more. One whose words make up half of a longer phrase or more is left out.
    Ties go to the more frequent phrase, then to the lesser in byte order.

    A null ``lang`` is UNKNOWN, a null text empty; repeated rows count again.
    Other columns are ignored. ``first`` is the number of pairs that the first
    scan grows in each language; the result doesn't depend on it.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = saved(phrase_counts(texts).where((F.col("n") >= LEAST_COUNT) | (F.col("size") == 0)))
    pairs = saved(_scored_pairs(counts))
    # At most SCALE + 1 bounds a language, however many pairs it has.
    best_first = Window.partitionBy("lang").orderBy(F.col("bound").desc())
    levels = saved(pairs.groupBy("lang", "bound").count().withColumn("pairs", F.sum("count").over(best_first)))

    floors = levels.select("lang", F.lit(SCALE + 1).cast("long").alias("floor"), F.lit(True).alias("open")).distinct()
    triples, wanted = None, first or GROWTH * kept
    while True:
        enough = F.max(F.when(F.col("pairs") >= wanted, F.col("bound")))
        lower = levels.groupBy("lang").agg(F.coalesce(enough, F.lit(0)).alias("lower"))
        floor = F.when(F.col("open"), F.least("floor", "lower")).otherwise(F.col("floor"))
        floors = saved(floors.join(lower, "lang").select("lang", F.col("floor").alias("above"), floor.alias("floor")))
        frontier = pairs.join(floors, "lang").where("bound < above AND bound >= floor")
        new = _triples_around(texts, saved(frontier.select("phrase").distinct()))
        triples = saved(new if triples is None else triples.union(new).distinct())
        candidates = _standing_pairs(pairs, triples).union(_scored_triples(triples, counts))
        settled = saved(candidates.join(floors, "lang").where("score >= floor").select(*candidates.columns))
        found = settled.groupBy("lang").agg(F.count("*").alias("found"))
        few = F.coalesce(F.col("found"), F.lit(0)) < kept
        floors = saved(floors.join(found, "lang", "left").select("lang", "floor", ((F.col("floor") > 0) & few).alias("open")))
        if floors.where("open").isEmpty():
            break
        wanted *= GROWTH
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = settled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= kept)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

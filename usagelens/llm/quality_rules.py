"""Quality rules whose cutoffs adapt to each language and source.

Every document gets a few counts. Two plain rules reject texts of very few
words and texts that mostly repeat themselves. For the rest, what is unusual
depends on where a text comes from: quantile sketches of each measure are built
for every language and source, merged upwards to languages and to the whole
corpus, and turned into fences. The fewer rows a group has, the more it leans on
the level above. Documents outside their own group's fences are rejected. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.columns import let
from usagelens.llm.tables import saved

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
LEVEL_ABOVE_ROWS = 20
FENCE = 4.0

SPACES = " \t\n\x0b\x0c\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"

#: Each measure with the distance from the quartiles that is never unusual.
MEASURES = {
    "symbols_per_word": 0.1,
    "repeated_share": 0.1,
    "duplicate_lines_share": 0.3,
    "word_length": 3.0,
}
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    return let(F.transform(lines, lambda x: F.xxhash64(x)), lambda h: F.size(h) - F.size(F.array_distinct(h)))


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once."""

    def repeated_at(s: Column) -> Column:
        return F.array_sort(
            F.filter(
                F.transform(
                    s,
                    lambda x, i: F.when(
                        (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]), x["at"]
                    ),
                ),
                lambda at: at.isNotNull(),
            )
        )

    by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return let(
        let(by_hash, repeated_at),
        lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW_WORDS)))),
            F.lit(0),
            lambda a, n: a + n,
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Words in WINDOW_WORDS-word windows that the text has at least twice."""
    last = F.size(words) - WINDOW_WORDS
    windows = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(WINDOW_WORDS)))
    )
    counted = let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_words(w)).otherwise(0)
    )
    return F.when(last > 0, counted).otherwise(0)


def text_counts(text: Column) -> Column:
    """Struct of the counts of a text; null counts as empty.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal
    an earlier line; ``n_repeat_words``, the words in five-word windows that
    occur at least twice.
    """
    whole = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BETWEEN_WORDS))
    return let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _duplicate_lines(whole).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def _measures() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_repeat_words") / words).alias("repeated_share"),
        (F.col("n_dup_lines") / words * 10).alias("duplicate_lines_share"),
        (F.col("word_chars") / words).alias("word_length"),
    ]


def group_fences(measured: DataFrame) -> DataFrame:
    """(_lang, _source, <measure>_low, <measure>_high) for every group.

    A group's quartiles are the mean of its own and those of its language, which
    in turn leans on the whole corpus: the level above counts as LEVEL_ABOVE_ROWS
    rows, so fences move smoothly as a group grows. A fence lies FENCE times
    the distance between the quartiles outside them, and at least the measure's
    own tolerance; where a group and the level above differ, it lies further out
    by the standard deviation of their mixture.
    """
    groups = measured.groupBy("_lang", "_source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    languages = groups.groupBy("_lang").agg(*merged)
    whole = languages.agg(*merged)
    found = (
        groups.alias("g")
        .join(languages.alias("l"), "_lang")
        .join(F.broadcast(whole.alias("w")))  # the whole corpus is one row
    )

    def quartile(measure: str, q: float) -> tuple[Column, Column]:
        """The quartile of a group and the doubt about it."""
        mean = F.kll_sketch_get_quantile_double(F.col(f"w.{measure}"), F.lit(q))
        doubt = F.lit(0.0)
        for level in ("l", "g"):
            own = F.kll_sketch_get_quantile_double(F.col(f"{level}.{measure}"), F.lit(q))
            weight = F.col(f"{level}.n") / (F.col(f"{level}.n") + LEVEL_ABOVE_ROWS)
            doubt = F.abs(own - mean) * F.sqrt(weight * (1 - weight))
            mean = own * weight + mean * (1 - weight)
        return mean, doubt

    quartiles, fences = [], []
    for m, tolerance in MEASURES.items():
        for name, q in (("q1", 0.25), ("q3", 0.75)):
            mean, doubt = quartile(m, q)
            quartiles += [mean.alias(f"{m}_{name}"), doubt.alias(f"{m}_{name}_doubt")]
        reach = F.greatest((F.col(f"{m}_q3") - F.col(f"{m}_q1")) * FENCE, F.lit(tolerance))
        fences += [
            (F.col(f"{m}_q1") - F.col(f"{m}_q1_doubt") - reach).alias(f"{m}_low"),
            (F.col(f"{m}_q3") + F.col(f"{m}_q3_doubt") + reach).alias(f"{m}_high"),
        ]
    return found.select("_lang", "_source", *quartiles).select("_lang", "_source", *fences)


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """(id, the counts of text_counts, base_failed, kept) for every row of ``docs``.

    ``base_failed`` marks texts of fewer than FEWEST_WORDS words and those with
    more than MOST_REPEATED_PERCENT percent of repeated words. Such texts are
    never kept; others are kept if all measures lie within their group's
    fences. A null language or source is a group of its own, shared with the
    empty name. Texts that failed take no part in the sketches.
    """
    measured = saved(
        docs.select(
            F.col(id_column).alias("_id"),
            F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("_lang"),
            F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("_source"),
            text_counts(F.col(text_column)).alias("c"),
        )
        .select("_id", "_lang", "_source", "c.*")
        .withColumn(
            "base_failed",
            (F.col("n_words") < FEWEST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
        .select("*", *_measures())
    )
    fences = group_fences(measured.where("NOT base_failed"))
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return measured.join(fences, ["_lang", "_source"], "left").select(
        F.col("_id").alias(id_column),
        *_COUNTS,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
    )

"""Clean a corpus of documents for language-model training, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last one returns their token ids. Stages
cope with null values, empty and repeated rows as the operators they call do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.bpe import encode_texts
from usagelens.llm.decontaminate import without_leaks
from usagelens.llm.jobs import tokenizer_json
from usagelens.llm.languages import UNDETERMINED, label_languages, train_language_model
from usagelens.llm.near_copies import one_of_each_group
from usagelens.llm.personal_data import find_personal_data, learn_labelers, redacted
from usagelens.llm.tables import read_table, saved

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents of which most is in one known language; a missing ``lang`` is filled in.

    Without any labelled document there is no known language, and all stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    found = label_languages(docs, model)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies."""
    return one_of_each_group(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as ``<email>``; ``n_chars`` follows the text."""
    found = find_personal_data(docs, learn_labelers(docs))
    clean = found.withColumn("text", redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; returns ``ids`` in place of ``text``."""
    return encode_texts(docs, tokenizer_json(), decode=False)


STAGES = [
    ("known language", known_language),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmark_leaks),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs

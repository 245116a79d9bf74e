"""Language labels: accuracy on held-out documents, mixed texts, odd rows."""

import random

from pyspark.sql import functions as F

from tests.llm.conftest import is_held_out
from usagelens.llm.languages import UNDETERMINED, label_languages, train_language_model


def test_held_out_accuracy_and_odd_texts(spark, documents):
    training = documents.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    model = train_language_model(training)
    found = label_languages(documents.select("doc_id", "text", F.col("lang").alias("truth")), model).collect()
    tested = [r for r in found if is_held_out(r["doc_id"])]
    assert len(tested) > 100
    assert sum(r["lang_pred"] == r["truth"] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in found)

    by_language = {r["truth"]: r["text"] for r in sorted(found, key=lambda r: len(r["text"])) if len(r["text"]) < 3000}
    odd = [(1, None), (2, ""), (3, "123 -- 45!"), (4, by_language["de"] * 60), (5, by_language["en"] + "\n" + by_language["fr"] * 4)]
    rows = spark.createDataFrame(odd, "score long, text string")  # a clashing name
    labels = {r["text"]: (r["lang_pred"], r["score"]) for r in label_languages(rows, model).collect()}
    assert [labels[t] for _, t in odd[:3]] == [(UNDETERMINED, 0.0)] * 3
    assert labels[odd[3][1]][0] == "de"
    assert labels[odd[4][1]][0] == "fr" and labels[odd[4][1]][1] < 0.97
    assert label_languages(rows.limit(0), model).collect() == []


def test_rare_languages_are_learned(spark):
    """Made-up languages, one of which has 4 of 4,004 documents."""
    rng = random.Random(3)
    letters = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}

    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 2_000 + ["cc"] * 4)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.labels == ["aa", "bb", "cc"]
    new = spark.createDataFrame([(text(lang), lang) for lang in letters for _ in range(5)], "text string, lang string")
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.5 for r in label_languages(new, model).collect())


def test_without_labels_nothing_is_known(spark):
    rows = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert train_language_model(rows) is None
    assert label_languages(rows, None).first()["lang_pred"] == UNDETERMINED

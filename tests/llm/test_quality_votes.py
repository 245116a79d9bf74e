"""Quality votes: accuracy on held-out labels and odd rows."""

from pyspark.sql import functions as F

from tests.llm.conftest import is_held_out
from usagelens.llm.quality_votes import score_quality, train_vote_model


def test_held_out_accuracy(spark, documents, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    labelled = documents.select("doc_id", "text").join(labels, "doc_id")
    training = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    model = train_vote_model(documents, training)
    found = [r for r in score_quality(labelled, model).collect() if is_held_out(r["doc_id"])]
    right = sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in found)
    assert len(found) > 40 and right >= 0.95 * len(found)

    odd = spark.createDataFrame([(None, None), ("x", ""), ("y", "word " * 50_000), ("y", "a")], "score string, text string")
    scores = [r["score"] for r in score_quality(odd, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert score_quality(odd.limit(0), model).collect() == []
    assert train_vote_model(documents, labels.limit(0)) is None
    assert score_quality(odd, None).first()["score"] == 0.5

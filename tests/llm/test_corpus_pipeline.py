"""The pipeline stage by stage: columns, what goes, what stays."""

import os

import corpus_pipeline
from usagelens.llm.tables import saved


def test_stages(spark, sf001, documents):
    extra = [  # made up for the test
        (90_001, None, "en", "s", 0),
        (90_002, "12 34 !!", None, None, None),
        (90_003, "the of and to in is that it for was on are with as by " * 3 + "mail jo@example.org or +1 212 555 0199", None, None, 200),
        (90_003, "the of and to in is that it for was on are with as by " * 3 + "mail jo@example.org or +1 212 555 0199", None, None, 200),
    ]
    docs = documents.union(spark.createDataFrame(extra, documents.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, sf001))
        kept[name] = docs
        if name != "tokens":
            assert docs.columns == documents.columns
    counts = {name: df.count() for name, df in kept.items()}
    total = documents.count()
    assert total * 0.98 < counts["known language"] <= total + 2
    assert counts["known language"] > counts["near copies"] > counts["benchmark leaks"] > total * 0.85
    assert counts["benchmark leaks"] == counts["personal data"] == counts["tokens"]
    (clean,) = kept["personal data"].where("doc_id = 90003").collect()
    assert clean["text"].endswith("mail <email> or <phone>") and clean["n_chars"] == len(clean["text"]) and clean["lang"] == "en"
    assert kept["tokens"].where("size(ids) = 0").count() == 0
    assert os.environ["TOKENIZER_DIR"]


def test_empty_documents(spark, sf001, documents):
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, sf001))
    assert docs.collect() == []

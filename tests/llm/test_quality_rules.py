"""Text counts against a plain count; fences that follow the group; odd rows."""

import re
from collections import Counter

from tests.llm.conftest import words
from usagelens.llm.quality_rules import judge_quality

ODD = ["", None, " \n ", "a b c d e a b c d e a", "a " * 20_000, "x\n\nx\nx", "a\x0bb #*$%&|<>\x1c c", " a b c d e "]


def expected(text: str | None) -> tuple:
    own = words(text)
    windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_base_rule(spark, documents):
    docs = documents.select("doc_id", "text", "lang", "source").union(
        spark.createDataFrame([(10**6 + i, t, None, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, source string")
    )
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    found = judge_quality(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        counts = expected(texts[r["doc_id"]])
        assert tuple(r)[1:6] == counts
        assert r["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r["base_failed"] and r["kept"])


def test_good_documents_stay(spark, documents, sf001):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    judged = [(labels[r["doc_id"]], r["kept"]) for r in judge_quality(documents).collect() if r["doc_id"] in labels and not r["base_failed"]]
    good, bad = ([kept for quality, kept in judged if quality == q] for q in (1, 0))
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.5 * len(bad)


def test_cutoffs_follow_the_group(spark):
    plain = [(i, f"{'word ' * 3} " + " ".join(f"t{i}x{j}" for j in range(40)), "en", "web") for i in range(300)]
    code = [(1000 + i, " ".join(f"${i}x{j} #{j} {{}}" for j in range(40)), "en", "code") for i in range(300)]
    odd_one = [(5000, code[0][1], "en", "web")]
    docs = spark.createDataFrame(plain + code + odd_one, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs).collect()}
    assert kept[1000] and kept[0] and not kept[5000]
    assert judge_quality(docs.limit(0)).collect() == []


def test_verdicts_do_not_jump_as_a_group_grows(spark):
    """A source of code among prose keeps its documents at every size from a few dozen rows on."""
    prose = [(i, " ".join(f"t{i}x{j}" for j in range(40)), "en", "web") for i in range(1000)]
    for size in (40, 199, 200, 201):
        code = [(5000 + i, " ".join(f"${i}x{j} #{j} {{}}" for j in range(40)), "en", "code") for i in range(size)]
        docs = spark.createDataFrame(prose + code, "doc_id long, text string, lang string, source string")
        assert judge_quality(docs).where("NOT kept").count() == 0, size

"""Strict spans against plain regular expressions; added spans; redaction. All data are made up for the tests."""

import re

from pyspark.sql import functions as F

from usagelens.llm.personal_data import find_personal_data, learn_labelers, redacted, span_list

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text: str | None) -> str:
    found = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, pattern) in enumerate(PATTERNS)
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return ",".join(x for *_, x in sorted(found))


ODD = [
    "a@b.c_d@e.f, x@y@z.com 1.2.3.4.5.6.7.8 999.1.1.1 007.1.1.1",
    "pay 4111 1111 1111 1111, or 4111-1111-1111-1112",
    "+1 (017) 555-7713 +44 20 7946 0000x +1 +",
    "é𝄞 write to jo@x.de 10.0.0.1",
    "1 " * 30_000,
    "a@" + "b." * 20_000 + "c",
    ".1.1.1.1." * 2_000,
    "+1 555 555 5555 " * 1_000,
    "",
    None,
]


def test_strict_spans_equal_plain_patterns(spark, documents):
    texts = documents.select("text").union(spark.createDataFrame([(t,) for t in ODD], "text string"))
    found = find_personal_data(texts, {}).select("text", span_list(F.col("strict")).alias("got")).collect()
    assert len(found) == documents.count() + len(ODD)
    for row in found:
        assert row["got"] == expected(row["text"]), (row["text"] or "")[:80]


def test_supervision_adds_announced_numbers_and_redacts(spark):
    texts = [f"please call (212) 555-{n:04d} today" for n in range(40)]
    texts += [f"order no. 12 3456 {n:04d} was sent" for n in range(40)] + ["mail jo@x.org or +1 212 555 0199 now", None]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, spans int")  # a clashing name
    found = find_personal_data(rows, learn_labelers(rows))
    assert found.columns == ["text", "strict", "spans"]
    clean = {r["text"]: r["clean"] for r in found.select("text", redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean[texts[3]] == "please call <phone> today"
    assert clean[texts[43]] == texts[43]
    assert clean[texts[80]] == "mail <email> or <phone> now"
    assert clean[None] is None
    assert learn_labelers(rows.limit(0)) == {}

"""Personal data in documents: strict patterns, widened by weak supervision.

E-mail addresses, IP addresses, payment card and phone numbers that follow the
strict patterns are always reported. Looser candidates, such as a phone number
without a country code, are judged by labelers that vote for, against or not at
all: patterns and checksums, gazetteers of domain endings, calling codes and
card issuers, and the words in front. Expectation-maximisation over the counts
of all vote combinations estimates how reliable each labeler is; the resulting
probabilities train a logistic classifier that decides about each candidate.

Documents pass through DataFrame functions only. What leaves the executors are
the counts of vote combinations, of which there are at most 3 ** 6 for a kind.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.columns import let

KINDS = ("email", "ip", "card", "phone")
ADDED_FROM = 0.9
CONTEXT_CHARS = 40
EM_STEPS = 50
CLASSIFIER_STEPS = 400

# Possessive quantifiers keep long runs linear and off the stack. A match begins
# where a run of its first characters begins, or where the match before it ended.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
VALID_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

LOOSE = {
    "email": r"(?<![^\s@<>()\[\]])[^\s@<>()\[\]]++(?:@| ?[\[(]at[\])] ?)[^\s@<>()\[\]]++",
    "phone": r"(?<![0-9A-Za-z.+(-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z]|[.-][0-9])",
    "card": r"(?<![0-9A-Za-z.-])(?:[0-9]{4}[ .]){3}[0-9]{4}(?![0-9A-Za-z]|[.-][0-9])",
}

# Endings of common mail domains, calling codes, first digits of card issuers.
DOMAIN_ENDINGS = r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|us|ca|nl|ch|at)\W*$"
CALLING_CODES = r"^\W*(?:1|33|34|39|41|43|44|49|0)"
CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
# Words that announce personal data, and words that announce other numbers.
ANNOUNCING = {
    "email": r"(?i)(?:e-?mail|mailto|contact|write to|correo|courriel|adresse)\W*(?:\w+\W+)?$",
    "phone": r"(?i)(?:phone|tel|call|mobile|cell|fax|whatsapp|telefon|tel[eé]fono|t[eé]l[eé]phone|handy)\W*(?:\w+\W+)?$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte)\W*(?:\w+\W+)?$",
}
OTHER_NUMBERS = r"(?i)(?:version|isbn|issn|licen[cs]e|page|order|invoice|serial|model|part|no\.|nr\.|#|[$€£])\W*(?:\w+\W+)?$"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _running(values: Column, over: Callable[[Column], Column]) -> Column:
    """``over`` applied to everything before each element of an int array.

    Elements are taken in about sqrt(n) blocks, so a text with very many
    matches costs n ** 1.5 cheap steps instead of n ** 2.
    """
    n = F.size(values)
    width = F.ceil(F.sqrt(n)).cast("int")

    def with_blocks(s: Column) -> Column:
        return F.transform(
            s["v"],
            lambda _, i: over(
                F.concat(
                    F.slice(s["b"], F.lit(1), F.floor(i / s["w"]).cast("int")),
                    F.slice(s["v"], F.floor(i / s["w"]).cast("int") * s["w"] + 1, i % s["w"]),
                )
            ),
        )

    blocks = let(
        F.struct(values.alias("v"), width.alias("w")),
        lambda s: F.transform(F.sequence(F.lit(0), s["w"] - 1), lambda j: over(F.slice(s["v"], j * s["w"] + 1, s["w"]))),
    )
    return F.when(n == 0, F.array().cast("array<int>")).otherwise(
        let(F.struct(values.alias("v"), width.alias("w"), blocks.alias("b")), with_blocks)
    )


def _located(text: Column, pattern: str) -> Column:
    """(start, stop, value, before) of all matches: code points, stop exclusive, and the text in front."""

    def spans(s: Column) -> Column:
        steps = F.transform(s["found"], lambda v, i: F.length(F.get(s["gaps"], i)) + F.length(v))
        return F.transform(
            F.arrays_zip(s["found"].alias("value"), _running(steps, _total).alias("past"), F.slice(s["gaps"], F.lit(1), F.size(s["found"])).alias("gap")),
            lambda m: F.struct(
                (m["past"] + F.length(m["gap"])).alias("start"),
                (m["past"] + F.length(m["gap"]) + F.length(m["value"])).alias("stop"),
                m["value"].alias("value"),
                F.right(m["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    return let(
        F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps")),
        spans,
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def doubled(d: Column, i: Column) -> Column:
        twice = d * (1 + i % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    return _total(F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)").cast("array<int>"), doubled)) % 10 == 0


def _is_card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False))


def _tagged(kind: str, spans: Column) -> Column:
    return F.transform(
        spans,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["stop"].alias("stop"), F.lit(kind).alias("kind")
        ),
    )


SPANS = "array<struct<start:int,rank:int,stop:int,kind:string>>"


def strict_spans(text: Column) -> Column:
    """All spans that follow the strict patterns, by start and kind."""
    has_number = text.rlike("[0-9][0-9 .()-]{5}")
    none = F.array().cast(SPANS)
    found = F.concat(
        F.when(text.contains("@"), _tagged("email", _located(text, EMAIL))).otherwise(none),
        F.when(has_number & text.rlike(IP), _tagged("ip", F.filter(_located(text, IP), lambda m: m["value"].rlike(VALID_IP)))).otherwise(none),
        F.when(text.rlike("(?:[0-9][ -]?+){12}"), _tagged("card", F.filter(_located(text, CARD), lambda m: _is_card(m["value"])))).otherwise(none),
        F.when(
            text.rlike(r"\+[0-9]"),
            _tagged("phone", F.filter(_located(text, PHONE), lambda m: F.length(_digits(m["value"])).between(9, 15))),
        ).otherwise(none),
    )
    return F.array_sort(found.cast(SPANS))


def _votes(kind: str, value: Column, before: Column) -> list[Column]:
    """1 for personal data, -1 against, 0 without an opinion; one vote a labeler."""

    def vote(yes: Column, no: Column = F.lit(False)) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    digits = _digits(value)
    pattern = {
        "email": vote(value.rlike(rf"^[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\W*$"), ~value.rlike(r"\w\.\w")),
        "phone": vote(value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"), F.length(digits) < 9),
        "card": vote(_is_card(value), ~_is_card(value)),
    }[kind]
    gazetteer = {
        "email": vote(value.rlike(DOMAIN_ENDINGS), ~value.rlike(r"\.[A-Za-z]{2,}\W*$")),
        "phone": vote(digits.rlike(CALLING_CODES)),
        "card": vote(digits.rlike(CARD_ISSUERS), ~digits.rlike(CARD_ISSUERS)),
    }[kind]
    return [pattern, gazetteer, vote(before.rlike(ANNOUNCING[kind])), vote(F.lit(False), before.rlike(OTHER_NUMBERS))]


def _candidates(kind: str, text: Column) -> Column:
    likely = text.rlike(r"@|[\[(]at[\])]") if kind == "email" else text.rlike("[0-9][0-9 .()-]{7}")
    spans = F.transform(
        _located(text, LOOSE[kind]),
        lambda m: F.struct(
            m["start"].alias("start"), m["stop"].alias("stop"), F.array(*_votes(kind, m["value"], m["before"])).alias("votes")
        ),
    )
    return F.when(likely, spans).otherwise(F.array().cast("array<struct<start:int,stop:int,votes:array<int>>>"))


def _reliabilities(counts: dict[tuple, int]) -> dict[tuple, float]:
    """Probability that a candidate is personal data, by its votes.

    Two-class expectation-maximisation: each labeler has a chance of every vote
    on personal data and on anything else, starting from votes that are right
    more often than not.
    """
    labelers = len(next(iter(counts)))
    share = 0.5
    chance = [[{1: 0.2, 0: 0.6, -1: 0.2} for _ in range(labelers)] for _ in range(2)]
    for k in range(labelers):
        chance[1][k] = {1: 0.5, 0: 0.4, -1: 0.1}
        chance[0][k] = {1: 0.1, 0: 0.4, -1: 0.5}
    found: dict[tuple, float] = {}
    for _ in range(EM_STEPS):
        for votes in counts:
            yes, no = (math.prod(chance[c][k][v] for k, v in enumerate(votes)) for c in (1, 0))
            found[votes] = share * yes / (share * yes + (1 - share) * no)
        total = sum(counts.values())
        weight = [{v: (n * found[v] if c else n * (1 - found[v])) for v, n in counts.items()} for c in (0, 1)]
        share = min(0.95, max(0.05, sum(weight[1].values()) / total))
        for c, k in product((0, 1), range(labelers)):
            prior = {1: (1, 5)[c], 0: 4, -1: (5, 1)[c]}  # ten made-up candidates keep a labeler's meaning
            sums = {x: prior[x] + sum(w for v, w in weight[c].items() if v[k] == x) for x in (1, 0, -1)}
            chance[c][k] = {x: s / sum(sums.values()) for x, s in sums.items()}
    return found


def _classifier(counts: dict[tuple, int]) -> list[float]:
    """Logistic weights (bias first, then for and against each labeler) fitted to the estimated probabilities."""
    truth = _reliabilities(counts)
    rows = [([1.0, *(float(v == s) for v in votes for s in (1, -1))], truth[votes], n) for votes, n in counts.items()]
    total = sum(n for *_, n in rows)
    weights = [0.0] * len(rows[0][0])
    for _ in range(CLASSIFIER_STEPS):
        slope = [-0.001 * w for w in weights]
        for x, y, n in rows:
            error = (y - 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x))))) * n / total
            slope = [s + error * f for s, f in zip(slope, x)]
        weights = [w + 2.0 * s for w, s in zip(weights, slope)]
    return weights


def learn_labelers(docs: DataFrame, text_column: str = "text") -> dict[str, list[float]]:
    """Classifier weights for each kind of loose candidate, learned from all of
    ``docs`` without any labels. Kinds without candidates are left out."""
    text = F.coalesce(F.col(text_column), F.lit(""))

    def votes(kind: str) -> Column:
        return F.transform(_candidates(kind, text), lambda m: F.struct(F.lit(kind).alias("kind"), m["votes"].alias("votes")))

    all_votes = F.concat(*map(votes, LOOSE))
    rows = docs.select(F.explode(all_votes).alias("c")).groupBy("c.kind", "c.votes").count().collect()
    return {
        k: _classifier(counts) for k in LOOSE if (counts := {tuple(r["votes"]): r["count"] for r in rows if r["kind"] == k})
    }


def _added_spans(text: Column, strict: Column, weights: dict[str, list[float]]) -> Column:
    """Loose candidates that the classifier accepts and that touch no strict span."""

    def added(kind: str, bias: float, rest: list[float]) -> Column:
        def accepted(m: Column) -> Column:
            score = F.lit(bias)
            for k in range(len(rest) // 2):
                vote = F.get(m["votes"], F.lit(k))
                score += F.when(vote == 1, rest[2 * k]).when(vote == -1, rest[2 * k + 1]).otherwise(0.0)
            return (score >= math.log(ADDED_FROM / (1 - ADDED_FROM))) & ~F.exists(
                strict, lambda s: (s["start"] < m["stop"]) & (m["start"] < s["stop"])
            )

        return _tagged(kind, F.filter(_candidates(kind, text), accepted))

    return F.concat(F.array().cast(SPANS), *(added(kind, w[0], w[1:]) for kind, w in weights.items()))


def find_personal_data(docs: DataFrame, weights: dict[str, list[float]], text_column: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``spans``: arrays of (start, rank, stop, kind).

    ``strict`` has the spans of the strict patterns and ``spans`` those and the
    ones that weak supervision adds, by start and kind, in code points with
    ``stop`` exclusive. A null text has no spans. Columns of these names are
    replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("strict", "spans")]
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    both = let(
        strict_spans(text),
        lambda s: F.struct(s.alias("strict"), F.array_sort(F.concat(s, _added_spans(text, s, weights))).alias("spans")),
    )
    return docs.select(*kept, both.alias("_found")).select(*kept, "_found.strict", "_found.spans")


def count_of(kind: str, spans: Column) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""
    stops = F.transform(spans, lambda s: s["stop"])
    most = lambda a: F.coalesce(F.array_max(a), F.lit(0))
    parts = F.transform(
        F.arrays_zip(spans.alias("span"), _running(stops, most).alias("past")),
        lambda m: F.when(
            m["span"]["start"] >= m["past"],
            F.concat(
                F.substring(text, m["past"] + 1, m["span"]["start"] - m["past"]), F.lit("<"), m["span"]["kind"], F.lit(">")
            ),
        ).otherwise(""),
    )
    tail = F.substring(text, most(stops) + 1, F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(parts, ""), tail))

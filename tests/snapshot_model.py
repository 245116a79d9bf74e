"""A plain-Python model of snapshot loading, used to check the Spark parser.

It follows the loading rules one file at a time with the standard ``json``
module, keeping repeated keys, so every Spark result on real intake rows can
be compared with an independent computation.
"""

from __future__ import annotations

import json
import re

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
FACETS = (
    ("Abilities", "abilities"),
    ("Items", "items"),
    ("Moves", "moves"),
    ("Teammates", "teammates"),
    ("Nature", "natures"),
    ("Spreads", "spreads"),
)
DECLARED = ("Raw count", "Usage") + tuple(f for f, _ in FACETS)
VALID_PERIOD = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")
MISSING = object()


def _pairs(obj):
    return obj if isinstance(obj, list) and all(isinstance(p, tuple) for p in obj) else None


def _get(pairs, key, default=None):
    found = default
    for k, v in pairs:
        if k == key:
            found = v
    return found


def _is_object(v) -> bool:
    return isinstance(v, list) and all(isinstance(p, tuple) for p in v)


def _long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT64_MIN <= v <= INT64_MAX else None


def _double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def _weights(v):
    """A facet map: (key, weight) pairs, or None when any value is not a number."""
    if v is None or not _is_object(v):
        return None
    out = []
    for k, w in v:
        if w is None:
            out.append((k, None))
        elif isinstance(w, bool) or not isinstance(w, (int, float)):
            return None
        else:
            out.append((k, float(w)))
    return out


def _reject_constant(name):
    raise ValueError(f"{name} is not valid JSON")


def parse_body(body: str):
    """List of documents (pair lists; None where an array element is not an
    object), [] for a valid body that holds no document, or None for a blank
    or invalid body. JSON is strict: NaN and Infinity are invalid."""
    if body is None or body.strip() == "":
        return None
    try:
        top = json.loads(body, object_pairs_hook=lambda p: [tuple(x) for x in p], parse_constant=_reject_constant)
    except ValueError:
        return None
    if _is_object(top):
        return [top]
    if isinstance(top, list):
        return [d if _is_object(d) else None for d in top]
    return []


def typed_document(doc):
    """(battles, entries, mistyped) of one document; entries are
    (entity, fields-dict) pairs or None when the data object cannot load."""
    if doc is None:
        return None, None, False
    mistyped = False
    info = _get(doc, "info")
    battles = None
    if _is_object(info):
        raw_b = _get(info, "number of battles")
        battles = _long(raw_b)
        if raw_b is not None and battles is None:
            mistyped = True
    data = _get(doc, "data")
    entries = None
    if _is_object(data):
        entries = []
        for entity, entry in data:
            if entry is None:
                entries.append((entity, {c: None for c in ("raw_count", "usage_reported") + tuple(c for _, c in FACETS)}))
                continue
            if not _is_object(entry):
                mistyped = True
                entry = []
            fields = {
                "raw_count": _long(_get(entry, "Raw count")),
                "usage_reported": _double(_get(entry, "Usage")),
            }
            for field, column in FACETS:
                fields[column] = _weights(_get(entry, field))
            for field, column in zip(DECLARED, ("raw_count", "usage_reported") + tuple(c for _, c in FACETS)):
                if _get(entry, field) is not None and fields[column] is None:
                    mistyped = True
            entries.append((entity, fields))
    return battles, entries, mistyped


def period_of(path: str) -> str:
    return path.split("/")[-1].split("_")[0]


def load_rows(source_file: str, body: str) -> list[dict]:
    docs = parse_body(body) or []
    rows = []
    for doc in docs:
        battles, entries, _ = typed_document(doc)
        if entries is None or battles == 0:
            continue
        for entity, f in entries:
            ratio = None
            if f["raw_count"] is not None and battles is not None:
                ratio = f["raw_count"] / battles
            rows.append(
                dict(entity=entity, **f, usage_ratio=ratio, period=period_of(source_file), source_file=source_file)
            )
    return rows


def status(source_file: str, body: str) -> tuple[str, int]:
    if body is None or body.strip() == "":
        return "empty", 0
    docs = parse_body(body)
    if docs is None:
        return "corrupt", 0
    typed = [typed_document(d) for d in docs]
    has_data = any(
        d is not None and _is_object(_get(d, "data")) and len(_get(d, "data")) > 0 for d in docs
    )
    n_rows = len(load_rows(source_file, body))
    if not has_data:
        return "no_data", 0
    if any(b == 0 for b, _, _ in typed):
        return "zero_battles", n_rows
    if any(m for _, _, m in typed):
        return "partial", n_rows
    if any(d is not None and b is None for d, (b, _, _) in zip(docs, typed)):
        return "no_header", n_rows
    if not VALID_PERIOD.fullmatch(period_of(source_file)):
        return "bad_period", n_rows
    return "ok", n_rows


def documents(source_file: str, body: str) -> list[tuple]:
    docs = parse_body(body)
    if docs is None:
        return []
    out = []
    for i, d in enumerate(docs):
        if d is None:
            continue
        battles, _, _ = typed_document(d)
        data = _get(d, "data") if d is not None else None
        n = len(data) if _is_object(data) else 0
        out.append((source_file, i, battles, n))
    return out


def field_counts(source_file: str, body: str) -> dict[str, int]:
    counts: dict[str, int] = {}
    for d in parse_body(body) or []:
        data = _get(d, "data") if d is not None else None
        if not _is_object(data):
            continue
        for _, entry in data:
            if _is_object(entry):
                for field in {k for k, _ in entry}:
                    counts[field] = counts.get(field, 0) + 1
    return counts


def latest_eligible(landing_rows: list[dict]) -> dict[str, dict]:
    """path -> latest delivery, for eligible paths."""
    latest: dict[str, dict] = {}
    for r in landing_rows:
        p = r["path"]
        if "/" in p or not p.endswith(".json"):
            continue
        cur = latest.get(p)
        if cur is None or (r["arrived_at"], r["delivery_id"]) > (cur["arrived_at"], cur["delivery_id"]):
            latest[p] = r
    return latest

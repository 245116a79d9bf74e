"""Parsing snapshot files into usage rows, documents and load statuses.

A snapshot body is one JSON document, or a top-level JSON array of documents.
Each document has a header (``info``, holding the number of battles) and a
``data`` object mapping each entity to its entry. Parsing happens inside the
JVM with ``from_json`` against the fixed schema, one body per row, so the work
spreads over as many tasks as there are files.

Rules for loading (one row per entity entry of every document):

* blank or invalid bodies load nothing (the whole body must be one strict
  JSON value: trailing text, two documents side by side or NaN make it
  invalid);
* elements of a top-level array that are not objects are not documents;
* a document with null or empty ``data``, or with 0 battles, loads nothing;
* a repeated entity key yields one row per occurrence;
* every entry is parsed on its own, so one that is not an object leaves its
  neighbours alone (it gives a row without values);
* field names match case-sensitively; a count that is not a whole 64-bit
  number, a non-numeric ``Usage`` or a map holding a non-number becomes null
  without affecting the rest of the entry;
* ``usage_ratio`` is the raw count over that document's own battle count;
* ``period`` is the file name up to its first ``_`` and ``source_file`` the
  path unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions import is_valid_period, period_from_path
from usagelens.schema import (
    BATTLES_FIELD,
    DECLARED_ENTRY_FIELDS,
    ENTRY_SCHEMA,
    FACET_FIELDS,
    RAW_COUNT_FIELD,
    RAW_ENTRY_SCHEMA,
    RAW_SNAPSHOT_SCHEMA,
    SNAPSHOT_SCHEMA,
    USAGE_COLUMNS,
    USAGE_FIELD,
)

# Statuses of a snapshot file, in the order they are tested: the first that
# applies is the file's status. The first four load no rows from the file.
STATUS_ORDER = (
    "empty",
    "corrupt",
    "no_data",
    "zero_battles",
    "partial",
    "no_header",
    "bad_period",
    "ok",
)
NOTHING_LOADED = ("empty", "corrupt", "no_data", "zero_battles")

# Column holding a file's whole text.
_BODY = "body"

# JSON as the standard has it: no single quotes, no NaN or Infinity, quoted or not.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(body: Column | str) -> Column:
    """True for a missing body and one of white space only."""
    return F.coalesce(F.regexp_like(body, F.lit(r"^\s*$")), F.lit(True))


def _is_array(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"^\s*\[")), F.lit(False))


def _is_object(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"^\s*\{")), F.lit(False))


def _is_json(body: Column) -> Column:
    """True when the whole body is exactly one valid JSON value: wrapped in
    brackets it must read as an array of one element, so trailing text after
    a document, or two documents side by side, make it invalid."""
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    return F.coalesce(F.size(F.from_json(wrapped, T.ArrayType(T.StringType()), _STRICT)) == 1, F.lit(False))


def _documents(body: Column, schema: T.DataType) -> Column:
    """The documents of a body as an array: the elements of a top-level
    array (null where an element is not an object, keeping positions), or
    the lone document; null for any other body."""
    elements = F.transform(
        F.from_json(body, T.ArrayType(T.StringType()), _STRICT),
        lambda e: F.when(_is_object(e), F.from_json(e, schema, _STRICT)),
    )
    return F.when(_is_array(body), elements).when(_is_object(body), F.array(F.from_json(body, schema, _STRICT)))


def _battles(doc: Column) -> Column:
    return doc.getField("info").getField(BATTLES_FIELD)


def _exists(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False))


def _n_entries(doc: Column) -> Column:
    """Entries of a document's data object, repeated keys included; 0 when it is null."""
    data = doc.getField("data")
    return F.when(data.isNull(), F.lit(0)).otherwise(F.size(data))


def entry_fields(text: Column) -> Column:
    """The typed fields of one entity entry."""
    return F.from_json(text, ENTRY_SCHEMA, _STRICT)


def _entry_mistyped(text: Column) -> Column:
    """True when an entity entry is not an object, or when a declared field of
    it holds a value of the wrong type: present in the raw text but null after
    the typed parse."""

    def fields_mistyped(both: Column) -> Column:
        checks = [
            both["raw"].getItem(name).isNotNull() & both["typed"].getField(name).isNull()
            for name in DECLARED_ENTRY_FIELDS
        ]
        return reduce(lambda a, b: a | b, checks)

    parsed = F.struct(entry_fields(text).alias("typed"), F.from_json(text, RAW_ENTRY_SCHEMA, _STRICT).alias("raw"))
    found = F.transform(F.array(parsed), fields_mistyped)[0]
    return F.when(text.isNull(), F.lit(False)).when(~_is_object(text), F.lit(True)).otherwise(
        F.coalesce(found, F.lit(False))
    )


def _document_mistyped(typed: Column, raw: Column) -> Column:
    bad_battles = raw.getField("info").getItem(BATTLES_FIELD).isNotNull() & _battles(typed).isNull()
    bad_entry = F.exists(F.map_values(typed.getField("data")), _entry_mistyped)
    return F.coalesce(bad_battles, F.lit(False)) | F.coalesce(bad_entry, F.lit(False))


def _loaded_entries(doc: Column) -> Column:
    """Rows a document loads: its data entries, unless it has 0 battles."""
    return F.when(doc.isNotNull() & ~_battles(doc).eqNullSafe(0), _n_entries(doc)).otherwise(F.lit(0))


def parse_documents(files: DataFrame, with_status: bool = True, keep_body: bool = False) -> DataFrame:
    """Parse every file once: one row per file with its typed documents.

    Keeps every input column except ``body`` (unless ``keep_body``) and adds
    ``period``, ``docs`` (array of typed documents, null for blank or invalid
    bodies) and, when ``with_status`` is set, ``status`` and ``n_rows`` (rows
    the file loads).
    """
    body = F.col(_BODY)
    blank = is_blank(body)
    keep = [c for c in files.columns if c != _BODY or keep_body]
    period = period_from_path("source_file").alias("period")
    valid = ~blank & _is_json(body)
    if not with_status:
        return files.select(*keep, period, F.when(valid, _documents(body, SNAPSHOT_SCHEMA)).alias("docs"))
    out = files.select(
        *keep,
        period,
        F.when(valid, _documents(body, SNAPSHOT_SCHEMA)).alias("docs"),
        blank.alias("_blank"),
        valid.alias("_valid"),
        F.when(valid, _documents(body, RAW_SNAPSHOT_SCHEMA)).alias("_raw"),
    )
    docs, raw = F.col("docs"), F.col("_raw")
    no_data = ~_exists(docs, lambda d: _n_entries(d) > 0)
    zero = _exists(docs, lambda d: _battles(d) == 0)
    mistyped = F.coalesce(
        F.exists(F.zip_with(docs, raw, _document_mistyped), lambda f: F.coalesce(f, F.lit(False))),
        F.lit(False),
    )
    no_header = _exists(docs, lambda d: d.isNotNull() & _battles(d).isNull())
    status = (
        F.when(F.col("_blank"), "empty")
        .when(~F.col("_valid"), "corrupt")
        .when(no_data, "no_data")
        .when(zero, "zero_battles")
        .when(mistyped, "partial")
        .when(no_header, "no_header")
        .when(~is_valid_period("period"), "bad_period")
        .otherwise("ok")
    )
    n_rows = F.coalesce(
        F.aggregate(docs, F.lit(0).cast("bigint"), lambda acc, d: acc + _loaded_entries(d)),
        F.lit(0).cast("bigint"),
    )
    return out.select(*keep, "period", "docs", status.alias("status"), n_rows.alias("n_rows"))


def loaded_entries(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Entity entries of the documents that load rows, each as JSON text
    (``_text``), with the document's battle count (``_battles``)."""
    doc = F.col("doc")
    return (
        parsed.select(*extra, "period", "source_file", F.explode("docs").alias("doc"))
        .where(doc.isNotNull() & ~_battles(doc).eqNullSafe(0))
        .select(
            *extra,
            "period",
            "source_file",
            _battles(doc).alias("_battles"),
            F.explode(doc.getField("data")).alias("entity", "_text"),
        )
    )


def rows_from_documents(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usage rows of parsed files: one row per entity entry per document."""
    entries = loaded_entries(parsed, extra).withColumn("_e", entry_fields(F.col("_text")))
    e = F.col("_e")
    raw_count = e.getField(RAW_COUNT_FIELD)
    return entries.select(
        "entity",
        raw_count.alias("raw_count"),
        e.getField(USAGE_FIELD).alias("usage_reported"),
        *[e.getField(field).alias(column) for field, column in FACET_FIELDS],
        F.try_divide(raw_count, F.col("_battles")).cast("double").alias("usage_ratio"),
        "period",
        "source_file",
        *extra,
    )


def snapshot_rows(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usage rows of snapshot files given as (source_file, body, ...)."""
    return rows_from_documents(parse_documents(files, with_status=False), extra).select(
        *USAGE_COLUMNS, *extra
    )


def snapshot_status(files: DataFrame) -> DataFrame:
    """Outcome of loading each file: (source_file, status, n_rows)."""
    return parse_documents(files, with_status=True).select("source_file", "status", "n_rows")


def snapshot_documents(files: DataFrame) -> DataFrame:
    """One row per document of every valid, non-blank body: its position in
    the body, its battle count (null when missing or not a whole number) and
    the number of entries of its data object, repeated keys included."""
    body = F.col(_BODY)
    valid = ~is_blank(body) & _is_json(body)
    docs = (
        files.where(valid)
        .select("source_file", F.posexplode(_documents(body, SNAPSHOT_SCHEMA)).alias("doc_index", "doc"))
        .where(F.col("doc").isNotNull())
    )
    doc = F.col("doc")
    return docs.select(
        "source_file",
        F.col("doc_index").cast("int").alias("doc_index"),
        _battles(doc).alias("battles"),
        _n_entries(doc).cast("bigint").alias("n_entities"),
    )


# An entry's figures of how it fares against opponents; the usage table leaves them out.
COUNTERS_FIELD = "Checks and Counters"
_NUMBER = "^(BIGINT|DECIMAL|DOUBLE)"


def opponent_figures(files: DataFrame) -> DataFrame:
    """(source_file, entity, opponent, encounters, rate): one row per opponent
    of every loaded entity entry whose value is a list starting with two numbers.

    Values are read one by one, so a value of another kind, or one that is no
    valid JSON on its own terms (an object with a repeated key), is passed over
    and its neighbours stay.
    """
    entries = loaded_entries(parse_documents(files, with_status=False))
    field = F.from_json("_text", RAW_ENTRY_SCHEMA, _STRICT).getItem(COUNTERS_FIELD)
    typed = F.from_json("field", "map<string,variant>", _STRICT)
    one_by_one = F.transform_values(F.from_json("field", RAW_ENTRY_SCHEMA, _STRICT), lambda _, text: F.try_parse_json(text))
    figures = (
        entries.select("source_file", "entity", field.alias("field"))
        .where(_is_object(F.col("field")))
        .select("source_file", "entity", F.explode(F.coalesce(typed, one_by_one)).alias("opponent", "figures"))
    )

    def is_number(i: int) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("figures", f"$[{i}]", "variant"))
        return F.coalesce(kind.rlike(_NUMBER), F.lit(False))

    return figures.where(is_number(0) & is_number(1)).select(
        "source_file",
        "entity",
        "opponent",
        *(F.try_variant_get("figures", f"$[{i}]", "double").alias(name) for i, name in enumerate(("encounters", "rate"))),
    )


def snapshot_field_audit(files: DataFrame) -> DataFrame:
    """Field names used inside entity entries, counted per file.

    For every entity entry that is a JSON object (all documents, repeated
    entries counted), each of its keys is a field; ``declared`` is true for
    the fields the fixed schema reads, with their exact case and spacing.
    """
    body = F.col(_BODY)
    valid = ~is_blank(body) & _is_json(body)
    entries = (
        files.where(valid)
        .select("source_file", F.explode(_documents(body, RAW_SNAPSHOT_SCHEMA)).alias("doc"))
        .select("source_file", F.explode(F.col("doc").getField("data")).alias("entity", "text"))
        .select(
            "source_file",
            F.array_distinct(F.map_keys(F.from_json("text", RAW_ENTRY_SCHEMA, _STRICT))).alias("fields"),
        )
    )
    declared = F.array(*[F.lit(f) for f in DECLARED_ENTRY_FIELDS])
    return (
        entries.select("source_file", F.explode("fields").alias("field"))
        .groupBy("source_file", "field")
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .select(
            "source_file",
            "field",
            "n_entries",
            F.array_contains(declared, F.col("field")).alias("declared"),
        )
    )

"""Schemas of the snapshot documents, the intake table and the usage table."""

from __future__ import annotations

from pyspark.sql import types as T

WEIGHT_MAP = T.MapType(T.StringType(), T.DoubleType())

# Field names of one entity entry inside a snapshot's ``data`` object, exactly
# as they appear in the JSON files (case and spaces matter).
RAW_COUNT_FIELD = "Raw count"
USAGE_FIELD = "Usage"
BATTLES_FIELD = "number of battles"

# JSON field name of each facet map, paired with its usage-table column.
FACET_FIELDS = (
    ("Abilities", "abilities"),
    ("Items", "items"),
    ("Moves", "moves"),
    ("Teammates", "teammates"),
    ("Nature", "natures"),
    ("Spreads", "spreads"),
)

# The fields of an entity entry that the fixed schema reads.
DECLARED_ENTRY_FIELDS = (RAW_COUNT_FIELD, USAGE_FIELD) + tuple(f for f, _ in FACET_FIELDS)

FACETS = tuple(column for _, column in FACET_FIELDS)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField(RAW_COUNT_FIELD, T.LongType()),
        T.StructField(USAGE_FIELD, T.DoubleType()),
    ]
    + [T.StructField(field, WEIGHT_MAP) for field, _ in FACET_FIELDS]
)

# One snapshot document: a header and a map of entity -> entry. Counts are
# widened to 64 bits and weights to doubles so that large counts and precise
# weights survive the parse.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("info", T.StructType([T.StructField(BATTLES_FIELD, T.LongType())])),
        T.StructField("data", T.MapType(T.StringType(), T.StringType())),
    ]
)

# The same document with every declared value kept as raw JSON text. Comparing
# it with the typed parse shows which values did not fit their declared type.
RAW_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("info", T.MapType(T.StringType(), T.StringType())),
        T.StructField("data", T.MapType(T.StringType(), T.StringType())),
    ]
)
RAW_ENTRY_SCHEMA = T.MapType(T.StringType(), T.StringType())

USAGE_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("raw_count", T.LongType()),
        T.StructField("usage_reported", T.DoubleType()),
    ]
    + [T.StructField(column, WEIGHT_MAP) for column in FACETS]
    + [
        T.StructField("usage_ratio", T.DoubleType()),
        T.StructField("period", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)
USAGE_COLUMNS = tuple(f.name for f in USAGE_SCHEMA.fields)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("report", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("start_period", T.StringType()),
        T.StructField("end_period", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

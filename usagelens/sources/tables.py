"""Readers for the Parquet tables the queries run on.

Every reader declares its schema, so nothing is inferred from values: a
period such as ``2019-06-14`` stays a string even in a table partitioned by
period.
"""

from __future__ import annotations

import os

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from usagelens.schema import LANDING_SCHEMA, REQUEST_SCHEMA, USAGE_COLUMNS, USAGE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables (``<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def spread_narrow_input(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores
    (one large row group, a handful of files) round-robin over all cores.

    Large tables come in many splits and are returned unchanged, so this adds
    a shuffle only where one task would otherwise do all the work. Filters
    and column pruning still reach the scan below the exchange.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without access to the scan's partitions (Spark Connect)
        # keep the scan as it is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Open a Parquet table (one file or a partitioned folder) with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_usage_table(spark: SparkSession, path: str) -> DataFrame:
    """Open the usage table: one row per entity entry per loaded file, all
    twelve columns in their declared order and types, repeated rows kept."""
    return read_table(spark, path, USAGE_SCHEMA).select(*USAGE_COLUMNS)


def read_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage table of a folder of tables, spread over the cluster's cores
    when it arrives in few splits (the analyses explode its maps)."""
    return spread_narrow_input(read_usage_table(spark, table_path(tables_dir, "usage_history")))


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intake table: one row per delivery of a snapshot file."""
    return read_table(spark, table_path(tables_dir, "landing_files"), LANDING_SCHEMA)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysts' report requests."""
    return read_table(spark, table_path(tables_dir, "report_requests"), REQUEST_SCHEMA)

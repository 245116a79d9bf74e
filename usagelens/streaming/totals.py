"""Keeping each entity's summed raw count current while rows are appended."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.schema import USAGE_SCHEMA
from usagelens.streaming.arrivals import batch_folder, read_output, run_available

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def read_totals(spark: SparkSession, result: str) -> DataFrame:
    """The totals after the last finished batch below ``result``; none before the first."""
    every = read_output(spark, result, T.StructType([*TOTALS_SCHEMA.fields, T.StructField("finished", T.LongType())]))
    last = every.agg(F.max("finished")).first()[0]
    return every.where(F.col("finished") == F.lit(last)).select(*TOTALS_SCHEMA.fieldNames())


def stream_usage_totals(
    spark: SparkSession,
    folder: str,
    result: str,
    checkpoint: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the usage rows appended to ``folder`` and keep, per entity, the
    summed non-null raw count and the number of rows read.

    The running totals live in the checkpointed state store (one small row
    per entity, partial sums combined before the shuffle), so a restart
    resumes from the last committed batch without dropping or re-counting
    rows. Every batch writes the complete totals to a folder of its own below
    ``result``, so readers (see :func:`read_totals`) find the totals before it
    until it is done; older folders may be removed at any time.
    """
    reader = spark.readStream.schema(USAGE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = (
        reader.parquet(folder)
        .groupBy("entity")
        .agg(F.sum("raw_count").alias("total_count"), F.count(F.lit(1)).alias("n_rows"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        finished = F.lit(time.time_ns())
        batch.withColumn("finished", finished).write.mode("overwrite").parquet(
            batch_folder(result, checkpoint, batch_id)
        )

    run_available(totals, checkpoint, write, mode="complete")
    return read_totals(spark, result)

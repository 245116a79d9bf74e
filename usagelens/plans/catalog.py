"""Every job by name, for running from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from usagelens.plans import ingest_jobs, model_jobs, operator_jobs, stream_jobs, usage_jobs


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Job name -> function of (spark, tables_dir, **parameters)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (usage_jobs, ingest_jobs, model_jobs, stream_jobs, operator_jobs):
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                params = list(getattr(value, "__code__").co_varnames[:2])
                if params == ["spark", "tables_dir"]:
                    found[name.removesuffix("_job")] = value
    return dict(sorted(found.items()))


def run(spark: SparkSession, name: str, tables_dir: str, **parameters) -> DataFrame:
    """Run job ``name`` on a folder of tables."""
    return jobs()[name](spark, tables_dir, **parameters)

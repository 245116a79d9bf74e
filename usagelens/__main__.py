"""Run a usagelens job from the command line.

    python -m usagelens list
    python -m usagelens mean_usage /data/tables --show 20
    python -m usagelens item_totals /data/tables --param entity=Glimmerfang --output /data/out/items

Parameters are passed as ``--param name=value`` (numbers are converted,
comma-separated values become lists for ``entities``). The session comes
from the environment (``spark-submit`` settings or a local session); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from usagelens.plans import catalog


def _value(raw: str):
    for cast in (int, float):
        try:
            return cast(raw)
        except ValueError:
            pass
    return raw


def _parameters(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        name, _, raw = pair.partition("=")
        out[name] = raw.split(",") if name == "entities" else _value(raw)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="usagelens", description="Usage statistics jobs on Spark.")
    parser.add_argument("job", help="job name, or 'list' to list them")
    parser.add_argument("tables", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, job in catalog.jobs().items():
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in catalog.jobs() or not args.tables:
        parser.error("give a job name from 'list' and the folder of tables")
    spark = SparkSession.builder.appName(f"usagelens-{args.job}").getOrCreate()
    result = catalog.run(spark, args.job, args.tables, **_parameters(args.param))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

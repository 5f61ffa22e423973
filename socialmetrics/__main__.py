"""Run one job from the command line.

    python -m socialmetrics JOB DATA_FOLDER [--out FOLDER] [--show N]

JOB is any function of ``socialmetrics.queries`` (``python -m socialmetrics
--list`` prints them). The result is written as Parquet to ``--out`` (replacing
that folder) or its first rows are printed. The Spark session comes from the
environment (``spark-submit`` settings or a local session).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from socialmetrics import queries


def jobs() -> dict[str, object]:
    """Public functions of ``queries`` taking (spark, folder, ...)."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m socialmetrics", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data", nargs="?", help="folder with the four input tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = SparkSession.builder.appName(f"socialmetrics {args.job}").getOrCreate()
    result = available[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

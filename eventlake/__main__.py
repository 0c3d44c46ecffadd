"""Run one job over a table root and write its result as Parquet.

    spark-submit -m eventlake events_by_region --root s3://bucket/tables --out s3://bucket/marts/ebr
    spark-submit -m eventlake refresh_archive --root s3://bucket/tables --out s3://bucket/archive
    python -m eventlake --list

Every job reads the tables it needs from ``<root>/<table>.parquet``.
``refresh_archive`` instead keeps a whole archive under ``--out`` up to date,
from the web pages that the ``feed_sources`` table names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from eventlake.plans import (
    approx,
    corridors,
    fatalities,
    forecast,
    geo,
    history,
    ingest,
    learning,
    marts,
    narratives,
    quality,
    tracks,
    typing_report,
    zones,
)
from eventlake.plans.refresh import refresh_archive
from eventlake.sources.tables import read_table

MODULES = (ingest, quality, marts, fatalities, tracks, geo, approx, narratives, learning, typing_report, history, zones,
           forecast, corridors)
REFRESH = "refresh_archive"


def available_jobs() -> dict:
    """Every ``<name>_job(spark, root)`` function of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and not attr.startswith("_") and fn.__module__ == module.__name__:
                jobs[attr[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. events_by_region")
    parser.add_argument("--root", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result (Parquet, replaced if present)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            summary = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in {*jobs, REFRESH} or not args.root or not args.out:
        parser.error("give a known job name, --root and --out")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"eventlake-{args.job}").getOrCreate()
    if args.job == REFRESH:
        run = refresh_archive(spark, read_table(spark, args.root, "feed_sources"), args.out, datetime.now())
        print(f"{run.listed} files listed, {run.pending} pending, {run.fetched} fetched; "
              + ("nothing published" if run.version is None else f"published version {run.version}"))
        return 0
    jobs[args.job](spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

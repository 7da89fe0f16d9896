"""Command-line runner: `python -m starmart JOB SOURCE_DIR [--output PATH] [--show N]`.

Runs one job from `starmart.jobs` against a folder of Parquet extracts and either writes
the result as Parquet to a new folder (`--output`) or prints its first rows. `--list`
prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starmart import jobs
from starmart.session import configure


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. revenue_margin_by_region")
    parser.add_argument("source_dir", nargs="?", help="folder holding the Parquet extracts")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--cluster-settings", action="store_true", help="apply starmart.session.CLUSTER_SETTINGS (large clusters)"
    )
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; use --list")
    builder = SparkSession.builder.appName(f"starmart {args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.cluster_settings:
        builder = configure(builder)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

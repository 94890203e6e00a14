"""Run one job over a folder of tables and store its result.

    spark-submit -m tidemark JOB --tables FOLDER --out PATH [--format parquet]
    spark-submit -m tidemark JOB --tables FOLDER --explain
    python -m tidemark --list

JOB is the name of a job function in ``tidemark.plans.event_jobs``,
``tidemark.plans.profile_jobs``, ``tidemark.plans.snapshot_jobs`` or
``tidemark.streaming.stream_jobs``.  The session comes from the environment
(``spark-submit`` options or ``spark-defaults.conf``); set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

MODULES = [
    "tidemark.plans.event_jobs",
    "tidemark.plans.profile_jobs",
    "tidemark.plans.snapshot_jobs",
    "tidemark.streaming.stream_jobs",
]


def jobs() -> dict:
    """Public functions of the job modules that take ``(spark, folder)``."""
    import importlib

    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the job and store its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="where to store the job's result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--explain", action="store_true", help="print the physical plan of the result instead"
    )
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            print(f"{name}: {(known[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not args.tables or not (args.out or args.explain):
        parser.error("give a known JOB, --tables and --out or --explain (see --list)")

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"tidemark-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = known[args.job](spark, args.tables)
    if args.explain:
        result.explain("formatted")
        return 0
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command-line runner: run one job over a tables folder and write its result.

    python -m shoppulse list
    python -m shoppulse run conversion_by_user /data/tables /data/out/conversion_by_user [--format parquet]

Under spark-submit the session takes its master and settings from the submit
command; otherwise a local session with the recommended settings is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoppulse.plans import analytics, metrics, purchases, removal, shop, streams, topics
from shoppulse.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every ready-made job taking (spark, tables_folder), by name."""
    found: dict[str, Job] = {}
    for module in (shop, purchases, removal, metrics, topics, streams, analytics):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or not inspect.isfunction(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoppulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m shoppulse list'")
    spark = SparkSession.getActiveSession() or build_session()
    registry[args.job](spark, args.tables).write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

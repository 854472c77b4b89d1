"""Run one query or job from the command line.

    python -m feedpulse feed_report /data/tables --param as_of=2026-05-20T11:00:00Z
    python -m feedpulse dimension_summary /data/tables --output /data/out/summary

Parameters are passed as ``name=value`` strings to the entry point of
``feedpulse.plans.runs`` or ``feedpulse.streaming.jobs``. With ``--output`` the
result is written as Parquet, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from feedpulse.plans import runs
from feedpulse.session import build_session
from feedpulse.streaming import jobs as streams


def entry_points() -> dict:
    found = {}
    for module in (runs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    points = entry_points()
    parser = argparse.ArgumentParser(prog="feedpulse", description="Run one feedpulse query or job.")
    parser.add_argument("query", choices=sorted(points))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]", help="Spark master, or 'configured' to keep the submit settings")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(None if args.master == "configured" else args.master)
    result = points[args.query](spark, args.tables_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

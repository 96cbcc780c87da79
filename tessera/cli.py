"""Run one job over a folder of Parquet tables from the command line.

    python -m tessera --list
    python -m tessera JOB --tables DIR [--out PATH] [--master URL] [--show N]

Every public function of the ``tessera.plans`` modules that takes ``(spark, base)`` is a
job. With ``--out`` the result is written as Parquet; otherwise ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tessera.session import build_session

PLAN_MODULES = ["linkage", "recommend", "reindex", "wine", "spine", "digits", "messages"]


def jobs() -> dict[str, object]:
    """Name to function for every job of the plan modules."""
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"tessera.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master; default: the session's own")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing --tables")
    spark = build_session(args.master, f"tessera-{args.job}")
    df = registry[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)

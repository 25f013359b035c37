r"""Command line: run any job against a folder of collector tables.

    python -m freshet list
    python -m freshet run run_last_day --tables /data/collector --show 20
    python -m freshet run publish_run --tables /data/collector --out /data/out/new --format csv

    python -m freshet run run_last_day --tables /data/collector \
        --set as_of=2026-04-28 --set state_path=/data/state/daily

``--set`` gives a parameter of the job: its time, run, file or lasting state folder.
``run`` calls the job with the tables folder, then shows the first rows or writes
the whole result (Parquet or headered CSV) to a path that must not exist yet.
State and checkpoints go below ``spark.checkpoint.dir`` (``--state`` sets it).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from . import session
from .plans import (approx, catch_up, cleaning, collector, coverage, history, keys, searching,
                    snapshots, streams, versions)
from .sources.csv_io import write_snapshot

MODULES = (cleaning, history, keys, searching, coverage, snapshots, versions, collector, catch_up,
           streams, approx)


def jobs() -> dict:
    """Every public job of the plans modules: a function of (spark, root, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = fn.__annotations__.get("return")
            if params[:2] == ["spark", "root"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def settings(job: Callable, given: list[str]) -> dict:
    """Parameters of a job from ``name=value`` texts, read as the job declares them."""
    declared = list(inspect.signature(job).parameters.values())[2:]
    kinds = {p.name: str(p.annotation) for p in declared}
    found = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in kinds:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has {sorted(kinds)}")
        if "datetime" in kinds[name]:
            found[name] = dt.datetime.fromisoformat(value)
        else:
            found[name] = int(value) if "int" in kinds[name] else value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="freshet", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the collector tables")
    run.add_argument("--state", help="shared folder for state and checkpoints")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the job; may be repeated")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--out", help="write the whole result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m freshet list'")
    try:
        given = settings(available[args.job], args.set)
    except ValueError as exc:
        parser.error(str(exc))
    extra = {"spark.checkpoint.dir": args.state} if args.state else {}
    spark = session.build_session(args.master, extra=extra)
    result = available[args.job](spark, args.tables, **given)
    if args.out:
        write_snapshot(result, args.out, args.format)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

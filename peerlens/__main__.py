"""Command line: run one job over a table folder.

    python -m peerlens list
    python -m peerlens run top_xp_peer /data/school --show 20
    python -m peerlens run frequent_leavers /data/school --set days=7 --set as_of=2024-05-31
    python -m peerlens run net_points_by_pair /data/school --out /shared/reports/net --format parquet
    python -m peerlens run load_dataset /deliveries/csv --out /data/school

``--set`` gives a job's own parameters, which ``list`` shows.  Jobs that
publish tables put them into ``--out``; of the others it takes the result.
With ``spark-submit``, pass this file and the same arguments; the session
then comes from the submit configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from peerlens.plans import audits, maintenance, reports, streams, transfer
from peerlens.session import build_session

MODULES = (reports, audits, maintenance, transfer, streams)
HELPERS = {"decide_requests", "read_snapshot"}
#: How a parameter is read from text, by the first type it is declared with.
READERS = {
    "str": str,
    "int": int,
    "float": float,
    "bool": lambda text: {"true": True, "false": False}[text.lower()],
    "dt.date": dt.date.fromisoformat,
}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__ and name not in HELPERS:
                found[name] = fn
    return found


def parameters(job: Callable) -> dict[str, Callable]:
    """The parameters of a job that can be given as text, with what reads them."""
    declared = list(inspect.signature(job).parameters.values())[2:]
    types = {p.name: p.annotation.split(" | ")[0] for p in declared}
    return {name: READERS[kind] for name, kind in types.items() if kind in READERS}


def settings(job: Callable, given: list[str]) -> dict:
    """The values in ``given``, each ``name=value``, as the job's parameters."""
    known, values = parameters(job), {}
    for setting in given:
        name, equals, text = setting.partition("=")
        if not equals or name not in known:
            raise ValueError(f"cannot set {setting!r}; {job.__name__} takes {', '.join(known) or 'no parameters'}")
        try:
            values[name] = known[name](text)
        except (KeyError, ValueError):
            raise ValueError(f"{text!r} is no value for {name}") from None
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="peerlens", description="Run a peerlens job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base", help="folder holding <table>.parquet (for load_dataset, the CSV files)")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; may be repeated")
    run.add_argument("--out", help="write here; without it the result is only shown")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show")
    run.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            own = " ".join(f"[{p}]" for p in parameters(fn) if p != "out")
            print(f"{name:42s} {(fn.__doc__ or '').strip().splitlines()[0]} {own}".rstrip())
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    job = available[args.job]
    try:
        values = settings(job, args.set)
    except ValueError as problem:
        parser.error(str(problem))
    publishes = "out" in parameters(job)
    if publishes and args.out:
        values["out"] = args.out
    try:
        inspect.signature(job).bind(None, args.base, **values)
    except TypeError as problem:
        parser.error(f"{args.job}: {problem}")
    result = job(build_session(args.master), args.base, **values)
    if args.out and not publishes:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

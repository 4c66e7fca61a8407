"""Command line: list the reports, or run one over a folder of Parquet tables.

    python -m quayside list
    python -m quayside describe REPORT
    python -m quayside run REPORT FOLDER [--param NAME=VALUE ...] [--show N] [--out PATH]
    python -m quayside run-all FOLDER OUT [--only REPORT ...] [--cores N]

``--param`` sets a report parameter; its value is read as JSON when it parses
(``20``, ``2.5``, ``["Air Freight"]``) and as text otherwise (``2015-07-04``).
``--out`` writes the result as Parquet, ``--explain`` prints the physical plan,
otherwise ``--show`` prints rows.
``run-all`` writes each report to ``OUT/<report>`` as Parquet and refuses to
write over an existing result.
"""

from __future__ import annotations

import argparse
import inspect
import json

from quayside.registry import REPORTS


def parse_params(pairs: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` pairs as keyword arguments, values read as JSON when possible."""
    params: dict[str, object] = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"--param needs NAME=VALUE, got {pair!r}")
        try:
            params[name] = json.loads(text)
        except json.JSONDecodeError:
            params[name] = text
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quayside")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    describe = sub.add_parser("describe", help="show a report's parameters and meaning")
    describe.add_argument("report", choices=sorted(REPORTS))
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("folder", help="folder holding <table>.parquet for each table")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="report parameter, repeatable")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--explain", action="store_true",
                     help="print the formatted physical plan instead of running")
    run.add_argument("--out", help="write the result here as Parquet instead of printing")
    run.add_argument("--cores", type=int, default=8, help="local cores when no master is set")
    every = sub.add_parser("run-all", help="write every report to its own Parquet folder")
    every.add_argument("folder", help="folder holding <table>.parquet for each table")
    every.add_argument("out", help="folder to write <report>/ results into")
    every.add_argument("--only", nargs="+", choices=sorted(REPORTS), help="reports to run")
    every.add_argument("--cores", type=int, default=8, help="local cores when no master is set")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in REPORTS.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.command == "describe":
        fn = REPORTS[args.report]
        params = list(inspect.signature(fn, eval_str=True).parameters.values())[2:]
        print(args.report + "(" + ", ".join(str(p) for p in params) + ")\n")
        print(inspect.getdoc(fn))
        return

    from pyspark.sql import SparkSession

    from quayside.session import local_session

    active = SparkSession.getActiveSession()
    spark = active or local_session(cores=args.cores)
    if args.command == "run-all":
        out = args.out.rstrip("/")
        for name in args.only or list(REPORTS):
            REPORTS[name](spark, args.folder).write.mode("errorifexists").parquet(f"{out}/{name}")
            print(f"wrote {out}/{name}")
        return
    df = REPORTS[args.report](spark, args.folder, **parse_params(args.param))
    if args.explain:
        df.explain("formatted")
    elif args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

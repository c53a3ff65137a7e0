"""Run one warehouse job from the command line.

    python -m martflow --list
    python -m martflow top_products /data/warehouse --show 20
    python -m martflow store_quarterly_growth /data/warehouse --year 2021 --limit 5
    python -m martflow seasonal_sales /data/warehouse --out /data/reports/seasonal_sales

The folder holds the warehouse tables as ``<name>.parquet``. With ``--out`` the
result is written as Parquet (a new folder); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from martflow import jobs
from martflow.operators import reports
from martflow.session import build_session


def available_jobs() -> dict:
    """Every function of ``martflow.jobs`` that takes (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and \
                list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="martflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(registry))
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--year", type=int, help="the year of a report on one year")
    parser.add_argument("--limit", type=int, help="the number of rows of a report, best first")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.folder:
        parser.error("a warehouse folder is required")
    spark = build_session(f"martflow-{args.job}", master=args.master)
    options = {name: value for name, value in (("year", args.year), ("limit", args.limit)) if value is not None}
    if options:
        report = getattr(reports, args.job, None)
        if not report or not set(options) <= set(inspect.signature(report).parameters):
            parser.error(f"{args.job} does not take {' and '.join('--' + o for o in options)}")
        facts = jobs.facts_of_year(spark, args.folder, args.year) if args.year else jobs.facts(spark, args.folder)
        result = report(facts, **options)
    else:
        result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

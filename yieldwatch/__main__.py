"""Command line: run one job over a warehouse folder and write or show its result.

    python -m yieldwatch low_revenue_alert /data/warehouse --day 2024-01-15 --show
    python -m yieldwatch requests_by_site /data/warehouse --start 2024-01-01 --end 2024-01-31 \\
        --out /shared/reports/requests_by_site --format parquet
    python -m yieldwatch run_selected_sites_report /data/warehouse --start 2024-01-01 --end 2024-01-31 \\
        --selection 1,3,8 --out /shared/reports
    python -m yieldwatch --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from yieldwatch.plans import (
    alert_jobs,
    ingest_jobs,
    reports,
    request_jobs,
    streaming_jobs,
    visitor_jobs,
    warehouse_jobs,
)
from yieldwatch.session import build_session
from yieldwatch.sinks.reports import CSV_OPTIONS

MODULES = [alert_jobs, request_jobs, visitor_jobs, warehouse_jobs, ingest_jobs, streaming_jobs, reports]


def jobs() -> dict:
    """Every job: public functions of the job modules taking ``(spark, tables_dir, ...)``.

    Those that call the analytics service are left out, as they need it as an object.
    """
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"] \
                    and "transport_factory" not in params:
                found[name] = fn
    return found


def positions(text: str) -> str | list[int]:
    """A selection: a word as it is, or a list of positions."""
    return [int(p) for p in text.split(",")] if text.replace(",", "").isdigit() else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="yieldwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--day", type=dt.date.fromisoformat)
    parser.add_argument("--start", type=dt.date.fromisoformat)
    parser.add_argument("--end", type=dt.date.fromisoformat)
    parser.add_argument("--selection", type=positions, help="all, top10, or positions in the ranking such as 1,3,8")
    parser.add_argument("--pattern", help="column names to search for")
    parser.add_argument("--max-revenue", type=float, help="revenue at which a site counts as earning nothing")
    parser.add_argument("--out", help="write the result here instead of showing it; dated reports need it")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    fn = known[args.job]
    accepted = inspect.signature(fn).parameters
    given = {k: getattr(args, k) for k in ("day", "start", "end", "selection", "pattern", "max_revenue")}
    kwargs = {k: v for k, v in given.items() if v is not None}
    unknown = [k for k in kwargs if k not in accepted and "params" not in accepted]
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(unknown)}")
    if "out_dir" in accepted and not args.out:
        parser.error(f"{args.job} writes reports: name their folder with --out")
    spark = build_session(args.master) if args.master else build_session()
    if "out_dir" in accepted:
        written = fn(spark, args.tables_dir, args.out, **kwargs)
        if isinstance(written, dict):
            for name, path in written.items():
                print(f"{name}: {path}")
        else:
            written.show(1000, truncate=False)
        return 0
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.options(**CSV_OPTIONS).csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show or not args.out:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

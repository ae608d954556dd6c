"""Command line: run one job over a landing folder.

    python -m brewline --list
    python -m brewline star_schema_refresh s3a://bucket/landing
    python -m brewline billing_cleaning_funnel /data/landing --show 20

Jobs that store tables write them through the default table store (catalog
databases ``bronze``, ``silver``, ``gold``); every job's result is printed
(``--show``) or only counted.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from brewline.jobs import extras, landings, layers, outlets, products, refresh, reports, supply
from brewline.streaming import billing, orders


def jobs() -> dict:
    """Every public job taking (spark, landing_dir), by name."""
    found = {}
    for module in (layers, reports, extras, refresh, outlets, products, supply, landings, billing, orders):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "landing_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="brewline", description="Run a brewline job over a landing folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("landing_dir", nargs="?", help="folder holding one Parquet table per raw feed")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.landing_dir:
        parser.error(f"unknown job {args.job!r} or missing landing folder")
    from brewline.session import build_session

    spark = build_session(app_name=f"brewline {args.job}", master=args.master)
    result = available[args.job](spark, args.landing_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one job over a table folder.

    python -m churnlens check_foreign_keys /data/shop --master "local[*]" --show 50
    spark-submit --py-files churnlens.zip churnlens/__main__.py revenue_by_city /data/shop --output /data/out/revenue_by_city

Jobs are the functions of :mod:`churnlens.plans` that take (spark, location);
``--list`` prints them. Without ``--output`` the result is shown.
"""

from __future__ import annotations

import argparse
import inspect

from churnlens.plans import approximate, churn, flows, quality, reports
from churnlens.session import build_session

MODULES = (reports, quality, churn, approximate, flows)


def jobs() -> dict:
    """Every job that needs only (spark, location)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "location"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.location:
        parser.error(f"unknown job {args.job!r} or missing location; see --list")
    spark = build_session(f"churnlens-{args.job}", master=args.master)
    result = available[args.job](spark, args.location)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

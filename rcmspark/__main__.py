"""Run one job from the command line.

    python -m rcmspark JOB DATA_DIR [--out PATH | --table NAME] [--show N] [--as-of YYYY-MM-DD]
        [--bounds 30,60,90] [--min-balance 0.01] [--lookback-days 90]

Writes the result as Parquet to ``--out`` or as the catalog table ``--table``,
which other sessions can query by name, replacing what was there; without either,
prints the first ``--show`` rows. Jobs that take an as-of date use today's unless one is given.
``python -m rcmspark --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from decimal import Decimal

from rcmspark.config import as_date


def _bounds(text: str) -> tuple[int, int, int]:
    first, second, third = map(int, text.split(","))
    return first, second, third


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rcmspark", description="Run a revenue-cycle job over raw extracts.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--out", help="write the result as Parquet here")
    target.add_argument("--table", help="write the result as this catalog table, such as marts.ar_aging")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--as-of", type=as_date, help="as-of date, by default today")
    parser.add_argument("--bounds", type=_bounds, help="upper bounds in days of the first three aging buckets")
    parser.add_argument("--min-balance", type=Decimal, help="balance above which a claim is aged")
    parser.add_argument("--lookback-days", type=int, help="days of denials to summarise")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    from rcmspark.plans.catalog import JOBS

    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")

    job = JOBS[args.job]
    takes = inspect.signature(job).parameters
    given = {n: getattr(args, n) for n in ("as_of", "bounds", "min_balance", "lookback_days") if getattr(args, n) is not None}
    unknown = sorted(set(given) - set(takes))
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    if "as_of" in takes:
        given.setdefault("as_of", dt.date.today())

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rcmspark-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    elif args.table:
        result.write.mode("overwrite").saveAsTable(args.table)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

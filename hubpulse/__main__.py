"""Command line: run the daily pipeline or print a report.

    python -m hubpulse daily --landing <root> --lake <root> --as-of 2026-07-13T00:00:00Z \\
        --facts-from 2026-07-01 --facts-to 2026-07-12
    python -m hubpulse report weekly_star_momentum --folder <folder with stored tables>
    python -m hubpulse list

The Spark session comes from the environment (``spark-submit`` settings or
defaults); this module sets no cluster options of its own, and keeps Spark's
web UI off unless ``--spark-ui`` is given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from hubpulse import jobs, pipeline


def _reports() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hubpulse")
    parser.add_argument("--spark-ui", action="store_true",
                        help="serve Spark's web UI while the job runs (off by default)")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="bronze ingest, silver refine and gold build")
    daily.add_argument("--landing", required=True, help="landing root of the hourly archives")
    daily.add_argument("--lake", required=True, help="root folder of the lakehouse tables")
    daily.add_argument("--as-of", required=True, help="the refine's clock, ISO 8601")
    daily.add_argument("--calendar-from", default=None, type=dt.date.fromisoformat)
    daily.add_argument("--calendar-to", default=None, type=dt.date.fromisoformat)
    daily.add_argument("--facts-from", required=True, type=dt.date.fromisoformat)
    daily.add_argument("--facts-to", required=True, type=dt.date.fromisoformat)
    daily.add_argument("--retries", default=2, type=int)
    report = sub.add_parser("report", help="print one report over a folder of stored tables")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--folder", required=True)
    report.add_argument("--rows", default=50, type=int)
    sub.add_parser("list", help="list the available reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_reports())))
        return 0
    spark = (SparkSession.builder.appName(f"hubpulse-{args.command}")
             .config("spark.ui.enabled", "true" if args.spark_ui else "false")
             .getOrCreate())
    if args.command == "daily":
        counts = pipeline.daily_run(
            spark, args.landing, pipeline.LakeLayout(args.lake), args.as_of,
            args.calendar_from or args.facts_from.replace(month=1, day=1),
            args.calendar_to or args.facts_to.replace(month=12, day=31),
            args.facts_from, args.facts_to, retries=args.retries)
        counts.show(truncate=False)
    else:
        _reports()[args.name](spark, args.folder).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

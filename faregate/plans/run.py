"""Command-line entry point for warehouse runs (for ``spark-submit`` or ``python -m``).

    python -m faregate.plans.run refresh --warehouse ROOT --landing PATH [--days D1,D2] [--runs PATH]
    python -m faregate.plans.run backfill --warehouse ROOT --first-day D1 --last-day D2
    python -m faregate.plans.run layer --warehouse ROOT --layer NAME --days D1,D2

``refresh`` merges the responses landed under PATH into the raw table and rebuilds every
layer for the given days (default: all days in the raw table); it resumes a refresh
that stopped part way. ``backfill`` rebuilds the derived layers for a day range; ``layer`` rebuilds one of them for the
given days from the table below it. All print each table's row counts.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from faregate.plans import warehouse
from faregate.streaming.taps import load_landed


def _days(text: str | None):
    return None if not text else [dt.date.fromisoformat(d) for d in text.split(",")]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faregate.plans.run")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--landing", required=True)
    r.add_argument("--days")
    r.add_argument("--runs", help="Parquet table of download runs, for the page audit")
    r.add_argument("--database", help="register the tables in this catalog database")
    b = sub.add_parser("backfill")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--first-day", required=True)
    b.add_argument("--last-day", required=True)
    one = sub.add_parser("layer")
    one.add_argument("--warehouse", required=True)
    one.add_argument("--layer", required=True, choices=warehouse.DERIVED)
    one.add_argument("--days", required=True)
    load = sub.add_parser("load", help="load what has landed since the last load")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--landing", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"faregate-{args.command}").getOrCreate()
    if args.command == "refresh":
        runs = spark.read.parquet(args.runs) if args.runs else None
        out = warehouse.refresh_landed(spark, args.warehouse, args.landing, _days(args.days), runs, args.database)
    elif args.command == "load":
        out = load_landed(spark, args.warehouse, args.landing)
    elif args.command == "layer":
        out = warehouse.rebuild_layer(spark, args.warehouse, args.layer, _days(args.days))
    else:
        out = warehouse.backfill(
            spark, args.warehouse, dt.date.fromisoformat(args.first_day), dt.date.fromisoformat(args.last_day)
        )
    out.show(200, truncate=False)


if __name__ == "__main__":
    main()

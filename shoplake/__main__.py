"""Run the export job from the command line.

    python -m shoplake --tables s3a://shop/tables --lake s3a://shop/lake --days 30 --whole-months
    python -m shoplake --database jdbc:postgresql://db/shop --database-options db.json --lake s3a://shop/lake

Prints the run's counters, summary and written keys as JSON; exits with 1
when the lookback is refused or the job fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys

from pyspark.sql import SparkSession

from shoplake.plans.database import export_from_database
from shoplake.plans.export import export_job
from shoplake.session import configure


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="shoplake", description="Export valid completed orders as monthly snapshots.")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding shop_orders.parquet and shop_customers.parquet")
    source.add_argument("--database", help="JDBC address of the database holding shop_orders and shop_customers")
    p.add_argument("--database-options", help="JSON file of Spark's JDBC options, such as user, password and driver")
    p.add_argument("--lake", required=True, help="root of the snapshot lake")
    p.add_argument("--days", type=int, default=30, help="lookback in days (default 30)")
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="current date (default: today, UTC)")
    p.add_argument("--countries", nargs="*", default=None, help="keep only these customer countries")
    p.add_argument("--whole-months", action="store_true", help="move the cutoff to the first of its month")
    p.add_argument("--dry-run", action="store_true", help="report what would be written, write nothing")
    return p.parse_args(argv)


def main(argv=None) -> int:
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    now = dt.datetime.now(dt.timezone.utc)
    spark = configure(SparkSession.builder.appName("shoplake-export")).getOrCreate()
    run = {
        "as_of": args.as_of or now.date(),
        "days_back": args.days,
        "processed_at": now,
        "countries": args.countries,
        "dry_run": args.dry_run,
        "whole_months": args.whole_months,
    }
    try:
        if args.database:
            options = {}
            if args.database_options:
                with open(args.database_options, encoding="utf-8") as file:
                    options = json.load(file)
            result = export_from_database(spark, args.database, args.lake, properties=options, **run)
        else:
            result = export_job(spark, args.tables, args.lake, **run)
    except ValueError as exc:
        logging.error("export refused: %s", exc)
        return 1
    print(json.dumps({"counters": result.counters, "summary": result.summary, "keys": result.keys,
                      "written": result.written}, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())

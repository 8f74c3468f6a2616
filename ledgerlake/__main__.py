"""Run one ledgerlake job from the command line and write its result.

    spark-submit --py-files ledgerlake.zip -m ledgerlake daily_revenue_by_feed /data/tables /data/out/daily_by_feed

or, with a local session, ``python -m ledgerlake <job> <tables folder> <output folder>``.
The output is written as Parquet (``--format`` chooses another file format) and replaces
the output folder.  ``--list`` prints the available jobs.

    python -m ledgerlake daily /data/tables/feeds.parquet /lake/landing jdbc:postgresql://db/sales --day 2025-07-01

runs the daily pipeline: it requests each active feed, cleans the sales and appends them to the
target, a Parquet folder or a database.  The database's password is read from the environment
variable ``LEDGERLAKE_DB_PASSWORD``.
"""

import argparse
import datetime as dt
import os
import sys

from ledgerlake.plans import (
    compaction,
    corrections,
    dependencies,
    history,
    ingest,
    monitoring,
    operations,
    payloads,
    reports,
    revenue_corrections,
    sales,
    tables,
)

MODULES = (sales, reports, payloads, tables, ingest, monitoring, operations, corrections, history, compaction, revenue_corrections, dependencies)


def available_jobs() -> dict:
    """Every job of the form (spark, tables folder) -> DataFrame, by name."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "tables") and code.co_argcount >= 2:
                    required = code.co_argcount - len(fn.__defaults__ or ())
                    if required == 2:
                        jobs[name] = fn
    return jobs


def run_daily(argv: list) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake daily", description="Run the daily pipeline.")
    parser.add_argument("feeds", help="Parquet table of feeds: feed_id, url, active")
    parser.add_argument("landing", help="folder of the raw responses")
    parser.add_argument("target", help="Parquet folder or JDBC URL to append to")
    parser.add_argument("--day", type=dt.date.fromisoformat, default=None, help="day to request (default yesterday)")
    parser.add_argument("--staging", help="CSV staging folder, replaced by this run")
    parser.add_argument("--table", default="sales", help="database table (default sales)")
    parser.add_argument("--user", help="database user")
    parser.add_argument("--driver", help="class name of the database's JDBC driver")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from ledgerlake.plans.pipeline import run_pipeline

    spark = SparkSession.builder.appName("ledgerlake-daily").getOrCreate()
    given = {"user": args.user, "password": os.environ.get("LEDGERLAKE_DB_PASSWORD"), "driver": args.driver}
    run_pipeline(
        spark,
        spark.read.parquet(args.feeds),
        args.day or dt.date.today() - dt.timedelta(days=1),
        args.landing,
        args.target,
        staging=args.staging,
        table=args.table,
        properties={name: value for name, value in given.items() if value is not None},
    )
    return 0


def main(argv=None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["daily"]:
        return run_daily(argv[1:])
    parser = argparse.ArgumentParser(prog="ledgerlake", description="Run a ledgerlake job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output file format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not (args.tables and args.output):
        parser.error(f"unknown job {args.job!r} or missing folders; --list shows the jobs")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one job, the standard analyses, or a load of raw export folders.

Examples (also work under ``spark-submit``, which supplies the cluster)::

    python -m aurum list
    python -m aurum job monthly_revenue --tables /data/gold --out /data/results/monthly_revenue
    python -m aurum analyses --tables /data/gold --out /data/results
    python -m aurum analyses --tables /data/gold --out /data/results --sql fees.sql
    python -m aurum load --orders /exports/orders --users /exports/users --out /data/gold
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from aurum import jobs
from aurum.session import prepare


def job_names() -> list[str]:
    """Public job functions of :mod:`aurum.jobs` taking ``(spark, folder)``."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aurum", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True, help="folder holding trades.parquet, accounts.parquet, ...")
    job.add_argument("--out", help="result folder; without it the first rows are shown")
    job.add_argument("--show", type=int, default=20)
    analyses = sub.add_parser("analyses", help="run the eight standard analyses")
    analyses.add_argument("--tables", required=True)
    analyses.add_argument("--out", required=True)
    analyses.add_argument("--sql", nargs="*", default=[], help="files with one query each over trades and accounts; missing ones are skipped")
    load = sub.add_parser("load", help="load raw CSV export folders into typed tables")
    load.add_argument("--orders", required=True, help="folder of order CSV exports")
    load.add_argument("--users", required=True, help="folder of user CSV exports")
    load.add_argument("--out", required=True, help="folder for trades.parquet and accounts.parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    spark = prepare(SparkSession.builder.appName(f"aurum-{args.command}").getOrCreate())
    if args.command == "job":
        if args.name not in job_names():
            parser.error(f"unknown job {args.name}; see 'aurum list'")
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            print(f"wrote {spark.read.parquet(args.out).count()} rows to {args.out}")
        else:
            result.show(args.show, truncate=False)
        return 0
    if args.command == "analyses":
        from aurum.plans import pipeline, reports
        from aurum.sources.tables import ACCOUNTS, TRADES, table_path

        paths = {name: table_path(args.tables, name) for name in (TRADES, ACCOUNTS)}
        status = pipeline.run_analyses(spark, paths[TRADES], paths[ACCOUNTS], args.out)
        status.show(truncate=False)
        failed = status.where("status = 'failed'").count()
        if args.sql:
            reported = reports.run_sql_reports(spark, paths, args.sql, args.out)
            reported.show(truncate=False)
            failed += reported.where("status = 'failed'").count()
        return 1 if failed else 0
    from aurum.sources import ingest
    from aurum.sources.exports import read_export_folder

    for folder, loader, name in (
        (args.orders, ingest.load_orders, "trades"),
        (args.users, ingest.load_users, "accounts"),
    ):
        report = loader(read_export_folder(spark, folder), os.path.join(args.out, f"{name}.parquet"))
        print(f"{name}: {report.rows} rows from {report.files} files, "
              f"{report.missing_timestamps} missing or unparseable timestamps")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the layer jobs or any named query.

    python -m marketlake run-lake --raw /data/raw --lake /data/lake
    python -m marketlake bronze --raw /data/raw --lake /data/lake
    python -m marketlake silver --lake /data/lake
    python -m marketlake gold --lake /data/lake
    python -m marketlake audit --lake /data/lake
    python -m marketlake query monthly_revenue_share --tables /data/marketplace [--out /data/reports/x]

The same module runs under spark-submit; the session comes from the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marketlake.plans import jobs, queries


def named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run-lake", "bronze"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True, help="folder with one headed CSV folder per table")
        p.add_argument("--lake", required=True, help="lake root")
    for name in ("silver", "gold", "audit"):
        sub.add_parser(name).add_argument("--lake", required=True, help="lake root")
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(named_queries()))
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    q.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlake-{args.command}").getOrCreate()
    if args.command == "run-lake":
        result = jobs.run_lake(spark, args.raw, args.lake)
    elif args.command == "bronze":
        result = jobs.build_bronze(spark, args.raw, args.lake)
    elif args.command == "silver":
        result = jobs.build_silver(spark, args.lake)
    elif args.command == "gold":
        result = jobs.build_gold(spark, args.lake)
    elif args.command == "audit":
        result = jobs.publish_bronze_audit(spark, args.lake)
    else:
        result = named_queries()[args.name](spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
            return 0
    result.show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: ``python -m brewbooks refresh EXPORTS_DIR [--warehouse DIR]`` or ``python -m brewbooks run JOB EXPORTS_DIR``.

``refresh`` rebuilds the raw, clean and modelled tables and publishes the report views; ``run``
prints the rows of one job (a function of ``brewbooks.plans.jobs``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from brewbooks.plans import jobs, warehouse
from brewbooks.sources import Warehouse


def main() -> None:
    parser = argparse.ArgumentParser(prog="brewbooks")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild every table and publish the report views")
    refresh.add_argument("exports_dir")
    refresh.add_argument("--warehouse", default=None, help="table root (default: the session's warehouse folder)")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the exports")
    refresh.add_argument("--no-line-breaks", action="store_true", help="no text in the CSV exports has a line break: skip the pass that looks for one")
    run = sub.add_parser("run", help="print one job's rows")
    run.add_argument("job")
    run.add_argument("exports_dir")
    run.add_argument("--rows", type=int, default=50, help="print no more than this many rows")
    args = parser.parse_args()

    spark = SparkSession.builder.appName("brewbooks").getOrCreate()
    if args.command == "refresh":
        warehouse.refresh_warehouse(spark, args.exports_dir, Warehouse(spark, args.warehouse), fmt=args.format, line_breaks=False if args.no_line_breaks else None).show(50, truncate=False)
    else:
        job = getattr(jobs, args.job)(spark, args.exports_dir)
        shown = job.limit(args.rows + 1).collect()
        spark.createDataFrame(shown[: args.rows], job.schema).show(args.rows, truncate=False)
        if len(shown) > args.rows:
            print("There are more rows; print them with --rows.")


if __name__ == "__main__":
    main()

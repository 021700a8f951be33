"""Command-line launcher for the batch jobs.

    python -m cartlens monthly-counts --input /data/till_log.parquet --output /out/counts
    python -m cartlens revenue --input /logs/2024/ --text --prices /data/price_list.parquet --output /out/rev

The session comes from the environment (``PYSPARK_SUBMIT_ARGS`` or Spark's
defaults); every job writes into an output folder that must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cartlens.plans import log_jobs as LJ
from cartlens.plans import report_jobs as J
from cartlens.plans import sales_jobs as SJ
from cartlens.plans import table_jobs as T
from cartlens.sources.saved_counts import read_report_folders


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cartlens", description="Basket analytics jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)

    def logs(name, help_text):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--input", action="append", required=True, help="till log table or text folder (repeatable)")
        s.add_argument("--text", action="store_true", help="inputs are text logs, not tables")
        return s

    logs("monthly-counts", "units per month and item as key TAB value lines").add_argument("--output", required=True)
    logs("best-sellers", "each month's best sellers as key TAB value lines").add_argument("--output", required=True)
    logs("support-counts", "item and pair counts with support (fq / rule lines)").add_argument("--output", required=True)
    rev = logs("revenue", "revenue per month and item as key TAB value lines")
    rev.add_argument("--prices", required=True, help="price list table (item, price)")
    rev.add_argument("--output", required=True)
    logs("load-baskets", "parse logs into the basket table partitioned by month").add_argument("--table", required=True)
    text = sub.add_parser("consolidate-logs", help="all till lines once, in few large text files")
    text.add_argument("--input", required=True, help="till log table")
    text.add_argument("--output", required=True)
    daily = sub.add_parser("daily-sales", help="publish receipts, units and revenue per store and day")
    daily.add_argument("--receipts", required=True, help="receipt line table")
    daily.add_argument("--prices", required=True, help="price list table (item, price)")
    daily.add_argument("--table", required=True)
    ahead = sub.add_parser("forecast", help="each item's expected units in a month")
    ahead.add_argument("--receipts", required=True, help="receipt line table")
    ahead.add_argument("--month", required=True, help="such as 2025-1")
    ahead.add_argument("--output", required=True)
    conf = sub.add_parser("saved-confidence", help="rule confidence from saved count report lines")
    conf.add_argument("--reports", required=True, help="table of report lines (report_path, line_no, value)")
    conf.add_argument("--text", action="store_true", help="--reports is a report folder, as support-counts writes it")
    conf.add_argument("--output", required=True)
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cartlens {args.job}").getOrCreate()
    fmt = "text" if getattr(args, "text", False) else "table"
    if args.job == "monthly-counts":
        J.monthly_item_count_job(spark, args.input, args.output, fmt)
    elif args.job == "best-sellers":
        J.best_seller_report_job(spark, args.input, args.output, fmt)
    elif args.job == "support-counts":
        J.support_count_job(spark, args.input, args.output, fmt)
    elif args.job == "revenue":
        J.monthly_revenue_job(spark, args.input, spark.read.parquet(args.prices), args.output, fmt)
    elif args.job == "consolidate-logs":
        LJ.log_consolidation_job(spark, spark.read.parquet(args.input), args.output)
    elif args.job == "daily-sales":
        SJ.store_daily_sales_job(spark, spark.read.parquet(args.receipts), spark.read.parquet(args.prices), args.table)
    elif args.job == "forecast":
        SJ.demand_forecast_job(spark, spark.read.parquet(args.receipts), args.output, args.month)
    elif args.job == "load-baskets":
        T.basket_table_load_job(spark, args.input, args.table, fmt)
    elif args.job == "saved-confidence":
        lines = read_report_folders(spark, args.reports) if args.text else spark.read.parquet(args.reports)
        J.saved_report_confidence_job(spark, lines, args.output)


if __name__ == "__main__":
    main()

"""Run a named rowsift query or job over a folder of tables.

    python -m rowsift check_results /data/sales
    python -m rowsift validation_run /data/sales --out /data/reports/validation

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (or CSV with ``--csv``, whitespace kept).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ["rowsift.plans.row_flagging", "rowsift.plans.audit", "rowsift.plans.jobs", "rowsift.plans.profiles",
           "rowsift.plans.customers", "rowsift.plans.shared_tables", "rowsift.plans.faults", "rowsift.plans.landing",
           "rowsift.plans.reconciliation", "rowsift.plans.sales_report",
           "rowsift.streaming.row_flags", "rowsift.streaming.dedup", "rowsift.streaming.incremental"]


def find(name: str):
    """The query function called ``name`` in the plan and streaming modules."""
    for m in MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn) and getattr(fn, "__module__", None) == m:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rowsift", description="Run a rowsift query over a folder of tables.")
    parser.add_argument("query")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--csv", action="store_true")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    fn = find(args.query)
    spark = SparkSession.builder.appName(f"rowsift {args.query}").getOrCreate()
    df = fn(spark, args.folder)
    if args.out:
        if args.csv:
            from rowsift.sources.sinks import write_csv
            write_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

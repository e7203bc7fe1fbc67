"""The rule builders work on any table: line items checked for missing keys,
discount range and shipping before their order, compared with a plain
computation over the same rows."""

import os

from pyspark.sql import functions as F

from rowsift.operators.checks import check_date_order, check_not_null, check_range
from rowsift.operators.reports import check_results
from rowsift.operators.rules import CRITICAL, WARNING, annotate
from tests.compare import data_dir


def test_rules_on_line_items(spark):
    folder = data_dir("sf0.001")
    li = spark.read.parquet(os.path.join(folder, "lineitem.parquet"))
    od = spark.read.parquet(os.path.join(folder, "orders.parquet")).select(
        F.col("o_orderkey").alias("l_orderkey"), F.to_date("o_orderdate").alias("order_day"))
    df = li.join(od, "l_orderkey", "left").withColumn("ship_day", F.to_date("l_shipdate"))
    rules = check_not_null(["l_partkey", "l_suppkey"]) + [
        check_range("l_discount", 0.0, 0.1, "DISCOUNT_RANGE", WARNING, "Discount"),
        check_date_order("order_day", "ship_day", "SHIP_EARLY", CRITICAL, "Ship Early"),
    ]
    flagged = annotate(df, rules)
    got = sorted((r["l_orderkey"], r["l_linenumber"], r["l_partkey"], r["_issues"]) for r in flagged.collect())
    want = []
    for r in df.collect():
        codes = [c for c, hit in [("NULL_L_PARTKEY", r["l_partkey"] is None), ("NULL_L_SUPPKEY", r["l_suppkey"] is None),
                                  ("DISCOUNT_RANGE", r["l_discount"] is not None and not 0.0 <= r["l_discount"] <= 0.1),
                                  ("SHIP_EARLY", r["order_day"] is not None and r["ship_day"] is not None
                                   and r["ship_day"] < r["order_day"])] if hit]
        want.append((r["l_orderkey"], r["l_linenumber"], r["l_partkey"], "|".join(codes)))
    assert got == sorted(want)
    counts = {r["check"]: r["affected"] for r in check_results(flagged, [(x.code, x.severity, x.check) for x in rules]).collect()}
    assert counts["Ship Early"] == sum(1 for *_, issues in want if "SHIP_EARLY" in issues) > 0

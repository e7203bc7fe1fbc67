"""The monthly sales report from raw, remediated and cleaned orders side by
side: how far bad rows distort it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.functions.parsing import num
from rowsift.operators.remediate import repaired_numbers
from rowsift.plans import sql_text as S
from rowsift.plans.audit import CLEAN_TABLE_SQL
from rowsift.plans.jobs import outcome_table
from rowsift.plans.row_flagging import REMEDIATED_ROWS_SQL
from rowsift.sources.tables import read_province_codes, read_raw_orders


def monthly_report(outcomes: DataFrame) -> DataFrame:
    """Rows and revenue per month and category in each of the three tables,
    from orders marked with what either rule set does with them. One pass: a
    row adds to every table that keeps it. Infinite amounts add nothing."""
    stored = num("revenue")
    clean = repaired_numbers()
    sold = clean["quantity"] * clean["unit_price"] * (1 - clean["discount_pct"] / 100)
    remediated, cleaned = F.col("flagging_outcome") == "kept", F.col("audit_outcome") == "clean"

    def total(amount: Column, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows & (F.abs(amount) < float("inf")), amount)), F.lit(0.0))
    return (outcomes.groupBy(F.trunc("_order_dt", "month").alias("month"), "category")
                    .agg(F.count("*").alias("raw_count"), F.count_if(remediated).alias("remediated_count"),
                         F.count_if(cleaned).alias("clean_count"), total(stored, F.lit(True)).alias("raw_revenue"),
                         total(stored, remediated).alias("remediated_revenue"), total(sold, cleaned).alias("clean_revenue")))


def sales_report_impact(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_report(outcome_table(read_raw_orders(spark, folder), read_province_codes(spark, folder)))


def _report(table: str, name: str, amount: str) -> str:
    """Month, category and amount of every row of ``table``."""
    return (f"SELECT '{name}' AS t, CAST(date_trunc('month', {S.day('order_date')}) AS DATE) AS month, category, "
            f"{amount} AS amount FROM {table}")


SALES_REPORT_IMPACT_SQL = f"""
WITH every AS (
  {_report('raw_orders', 'raw', S.num('revenue'))}
  UNION ALL {_report(f'({REMEDIATED_ROWS_SQL})', 'remediated', S.num('revenue'))}
  UNION ALL {_report(f'({CLEAN_TABLE_SQL})', 'clean', 'quantity * unit_price * (1 - discount_pct / 100)')})
SELECT month, category, {", ".join(f"count(*) FILTER (WHERE t = '{t}') AS {t}_count" for t in ("raw", "remediated", "clean"))},
       {", ".join(f"coalesce(sum(amount) FILTER (WHERE t = '{t}' AND isfinite(amount)), 0) AS {t}_revenue" for t in ("raw", "remediated", "clean"))}
FROM every GROUP BY ALL"""

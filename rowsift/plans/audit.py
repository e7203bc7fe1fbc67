"""Queries of the SQL audit rule set over a folder holding ``raw_orders``
and ``province_codes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.functions.parsing import strip
from rowsift.plans import sql_text as S
from rowsift.operators import audit as A
from rowsift.operators import remediate as R
from rowsift.operators.lookup import map_column
from rowsift.operators.validation import alias_table, canonical_names
from rowsift.session import job_dir
from rowsift.sources.sinks import create_table_if_absent
from rowsift.sources.tables import ARRIVAL, ARRIVAL_TOTAL, read_province_codes, read_raw_orders


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_orders(spark, folder, position=False)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.null_counts(_raw(spark, folder))


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    return A.completeness(_raw(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return A.repeated_values(_raw(spark, folder), "order_id", 20)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return A.repeated_groups(_raw(spark, folder))


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    return A.shared_values(_raw(spark, folder))


def invalid_emails_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.invalid_emails(_raw(spark, folder))


def invalid_prices_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.invalid_prices(_raw(spark, folder))


def mean_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return A.mean_outliers(_raw(spark, folder))


def invalid_quantities_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.invalid_quantities(_raw(spark, folder))


def invalid_discounts_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.invalid_discounts(_raw(spark, folder))


def ship_before_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.ship_before_order(_raw(spark, folder))


def future_dates_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.future_dates(_raw(spark, folder))


def nonstandard_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return A.nonstandard_values(_raw(spark, folder), canonical_names(read_province_codes(spark, folder)))


def revenue_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return A.revenue_mismatches(read_raw_orders(spark, folder), ARRIVAL_TOTAL)


def audit_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_dashboard(_raw(spark, folder))


def parse_audit_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return A.audit_numbers(_raw(spark, folder))


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return A.line_revenues(_raw(spark, folder))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clean table, created if there is none yet."""
    clean = R.clean_table(read_raw_orders(spark, folder), read_province_codes(spark, folder), ARRIVAL_TOTAL)
    return create_table_if_absent(clean, f"{job_dir(spark, 'clean_table', folder)}/sales_clean")


def standardize_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw province spelling is standardised by the row-flagging set
    and repaired by the audit. Rows are counted first, so the lookups run on
    distinct spellings only."""
    codes = read_province_codes(spark, folder)
    counts = _raw(spark, folder).groupBy("province").agg(F.count("*").alias("rows"))
    std = map_column(counts, strip("province"), alias_table(codes, "in_row_rules"), "flagging_std")
    rep = map_column(std, F.col("province"), alias_table(codes, "in_audit"), "_audit")
    return rep.select("province", "rows", "flagging_std",
                      F.coalesce("flagging_std", "province").alias("flagging_repaired"),
                      F.coalesce("_audit", "province").alias("audit_repaired"))


# Reference SQL (DuckDB, over views named after the tables) stating what each
# audit query returns; tests compare the Spark queries with these.
_IDS = "source_file, line_no, order_id, customer_id"

NULL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM raw_orders"
    for c in ["order_id", "customer_id", "email", "province", "unit_price", "quantity", "order_date"]
) + ") ORDER BY null_count DESC, column_name"

COMPLETENESS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {S.blank(c)}) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS total_rows, "
    f"{S.pct(f'count(*) - count(*) FILTER (WHERE {S.blank(c)})', 'count(*)', 2)} AS completeness_pct FROM raw_orders"
    for c in ["email", "phone", "province"]
) + ") ORDER BY completeness_pct NULLS FIRST, column_name"

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS duplicate_count FROM raw_orders
GROUP BY order_id HAVING count(*) > 1
ORDER BY duplicate_count DESC, order_id ASC NULLS FIRST LIMIT 20"""

DUPLICATE_GROUPS_SQL = """
SELECT order_id, customer_id, order_date, unit_price, quantity, CAST(count(*) AS BIGINT) AS occurrences
FROM raw_orders GROUP BY ALL HAVING count(*) > 1
ORDER BY occurrences DESC, order_id NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST,
         unit_price NULLS FIRST, quantity NULLS FIRST"""

SHARED_EMAILS_SQL = f"""
SELECT email, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       CAST(count(*) AS BIGINT) AS total_records
FROM raw_orders WHERE NOT {S.blank('email')}
GROUP BY email HAVING count(DISTINCT customer_id) > 1
ORDER BY distinct_customers DESC, total_records DESC, email LIMIT 20"""

INVALID_EMAILS_AUDIT_SQL = f"""
SELECT {_IDS}, email, 'INVALID_EMAIL' AS issue_type FROM raw_orders
WHERE NOT {S.blank('email')} AND NOT email LIKE '%_@__%.__%'"""

INVALID_PRICES_AUDIT_SQL = f"""
SELECT {_IDS}, unit_price, 'INVALID_PRICE' AS issue_type FROM raw_orders
WHERE unit_price IS NULL OR {S.pre('unit_price')} <= 0"""

MEAN_PRICE_OUTLIERS_SQL = f"""
WITH a AS (SELECT avg({S.pre('unit_price')}) AS avg_price FROM raw_orders WHERE {S.pre('unit_price')} > 0)
SELECT {_IDS}, unit_price, avg_price, {S.pre('unit_price')} / avg_price AS price_multiple,
       'PRICE_OUTLIER' AS issue_type
FROM raw_orders, a WHERE {S.pre('unit_price')} > 50 * avg_price
ORDER BY {S.pre('unit_price')} DESC, source_file, line_no"""

INVALID_QUANTITIES_AUDIT_SQL = f"""
SELECT {_IDS}, quantity, 'INVALID_QUANTITY' AS issue_type FROM raw_orders
WHERE quantity IS NULL OR {S.pre('quantity')} <= 0"""

INVALID_DISCOUNTS_AUDIT_SQL = f"""
SELECT {_IDS}, discount_pct, 'INVALID_DISCOUNT' AS issue_type FROM raw_orders
WHERE {S.pre('discount_pct')} < 0 OR {S.pre('discount_pct')} > 100"""

SHIP_BEFORE_ORDER_AUDIT_SQL = f"""
SELECT {_IDS}, order_date, ship_date,
       CAST({S.day('ship_date')} - {S.day('order_date')} AS BIGINT) AS days_diff,
       'SHIP_BEFORE_ORDER' AS issue_type
FROM raw_orders WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_date < order_date
ORDER BY days_diff ASC NULLS LAST, source_file, line_no"""

FUTURE_DATES_AUDIT_SQL = f"""
SELECT {_IDS}, order_date, 'FUTURE_DATE' AS issue_type FROM raw_orders
WHERE {S.day('order_date')} > DATE '2024-07-01' ORDER BY {S.day('order_date')} DESC, source_file, line_no"""

NONSTANDARD_PROVINCES_SQL = """
SELECT province, CAST(count(*) AS BIGINT) AS occurrences, 'NON_STANDARD_PROVINCE' AS issue_type
FROM raw_orders WHERE province IS NOT NULL
  AND province NOT IN (SELECT canonical FROM province_codes WHERE alias = canonical)
GROUP BY province ORDER BY occurrences DESC, province"""

_REVENUE = f"""
SELECT *, {S.revenue('quantity', 'unit_price', 'discount_pct')} AS calc, {S.dec('revenue')} AS stored
FROM raw_orders"""

LINE_REVENUE_SQL = f"""
SELECT source_file, line_no, order_id, CAST(calc AS DOUBLE) AS calculated_revenue,
       CAST(stored AS DOUBLE) AS stored_revenue, CAST(abs(calc - stored) AS DOUBLE) AS discrepancy
FROM ({_REVENUE})"""

REVENUE_MISMATCHES_SQL = f"""
WITH m AS (SELECT * FROM ({_REVENUE}) WHERE abs(calc - stored) > 0.01)
SELECT {_IDS}, CAST(calc AS DOUBLE) AS calculated_revenue, CAST(stored AS DOUBLE) AS stored_revenue,
       CAST(abs(calc - stored) AS DOUBLE) AS discrepancy, 'REVENUE_MISMATCH' AS issue_type,
       (SELECT CAST(count(*) AS BIGINT) FROM m) AS mismatch_total
FROM m ORDER BY ingested_at, source_file, line_no LIMIT 50"""

AUDIT_DASHBOARD_SQL = f"""
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE {S.blank('email')}) AS missing_emails,
         count(*) FILTER (WHERE {S.pre('unit_price')} <= 0) AS invalid_prices,
         count(*) FILTER (WHERE {S.day('order_date')} > DATE '2024-07-01') AS future_dates,
         count(*) FILTER (WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_date < order_date) AS ship_before,
         count(*) FILTER (WHERE {S.pre('discount_pct')} < 0 OR {S.pre('discount_pct')} > 100) AS bad_discount
  FROM raw_orders)
SELECT check_name, severity, CAST(affected AS BIGINT) AS affected, {S.pct('affected', 'n', 2)} AS pct_of_total
FROM (
  SELECT 'Total Records' AS check_name, 'INFO' AS severity, n AS affected, n, 3 AS r FROM c
  UNION ALL SELECT 'Missing Emails', 'CRITICAL', missing_emails, n, 1 FROM c
  UNION ALL SELECT 'Invalid Prices', 'CRITICAL', invalid_prices, n, 1 FROM c
  UNION ALL SELECT 'Future Dates', 'CRITICAL', future_dates, n, 1 FROM c
  UNION ALL SELECT 'Ship Before Order', 'CRITICAL', ship_before, n, 1 FROM c
  UNION ALL SELECT 'Invalid Discount', 'WARNING', bad_discount, n, 2 FROM c)
ORDER BY r, affected DESC, check_name"""

PARSE_AUDIT_NUMBERS_SQL = f"""
SELECT source_file, line_no, {S.pre('unit_price')} AS price_pre, {S.pre('quantity')} AS qty_pre,
       {S.ipre('quantity')} AS qty_int, {S.pre('discount_pct')} AS discount_pre, {S.pre('revenue')} AS revenue_pre
FROM raw_orders"""

# The audit's clean table: first row per key by arrival, kept when valid.
CLEAN_TABLE_SQL = f"""
WITH firsts AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, order_date
                             ORDER BY ingested_at, source_file, line_no) = 1
), amap AS (SELECT DISTINCT alias, canonical FROM province_codes WHERE in_audit OR alias = canonical)
SELECT order_id, customer_id, {S.trim_spaces('customer_name')} AS customer_name,
       translate({S.trim_spaces('email')}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email, phone, coalesce(amap.canonical, province) AS province,
       category, product_name, abs({S.ipre('quantity')}) AS quantity, abs({S.pre('unit_price')}) AS unit_price,
       CASE WHEN {S.pre('discount_pct')} BETWEEN 0 AND 100 THEN {S.pre('discount_pct')} ELSE 0.0 END AS discount_pct,
       order_date, ship_date, status, sales_rep
FROM firsts LEFT JOIN amap ON amap.alias = firsts.province
WHERE {S.pre('unit_price')} > 0 AND {S.pre('quantity')} > 0 AND {S.day('order_date')} <= DATE '2024-07-01'
  AND (ship_date IS NULL OR ship_date >= order_date) AND order_id IS NOT NULL AND customer_id IS NOT NULL"""

STANDARDIZE_PROVINCES_SQL = f"""
WITH c AS (SELECT province, CAST(count(*) AS BIGINT) AS rows FROM raw_orders GROUP BY province),
rmap AS (SELECT DISTINCT alias, canonical FROM province_codes WHERE in_row_rules OR alias = canonical),
amap AS (SELECT DISTINCT alias, canonical FROM province_codes WHERE in_audit OR alias = canonical)
SELECT c.province, c.rows, r.canonical AS flagging_std, coalesce(r.canonical, c.province) AS flagging_repaired,
       coalesce(a.canonical, c.province) AS audit_repaired
FROM c LEFT JOIN rmap r ON r.alias = {S.strip('c.province')} LEFT JOIN amap a ON a.alias = c.province
ORDER BY c.province NULLS FIRST"""


def order_status_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders seen more than once on the duplicate key with different
    statuses: how many rows and statuses, and the first and last status in
    arrival order. ``min_by`` / ``max_by`` over the arrival struct are
    partial aggregates, so a much-repeated key stays cheap."""
    from rowsift import presets as P
    df = _raw(spark, folder)
    arrival = F.struct(*ARRIVAL)
    return (df.groupBy(*P.DUPLICATE_KEY)
              .agg(F.count("*").alias("rows"),
                   F.count_distinct("status").alias("statuses"),
                   F.min_by("status", arrival).alias("first_status"),
                   F.max_by("status", arrival).alias("last_status"),
                   F.min("ingested_at").alias("first_ingested_at"),
                   F.max("ingested_at").alias("last_ingested_at"))
              .where(F.col("statuses") > 1))


ORDER_STATUS_VERSIONS_SQL = """
SELECT order_id, customer_id, order_date, unit_price, quantity, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT status) AS BIGINT) AS statuses,
       arg_min(status, struct_pack(ingested_at, source_file, line_no)) AS first_status,
       arg_max(status, struct_pack(ingested_at, source_file, line_no)) AS last_status,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_orders GROUP BY order_id, customer_id, order_date, unit_price, quantity
HAVING count(DISTINCT status) > 1"""

"""Profiles and extra checks over the order tables: value frequencies,
price distribution, lateness, phone format, duplicates of several kinds,
customer references, and approximate profiles for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.functions.parsing import num, strict_date, strip
from rowsift.operators import duplicates as D
from rowsift.operators import profile as PR
from rowsift.operators.integrity import orphans
from rowsift.operators.lookup import member_column
from rowsift.operators.validation import canonical_names
from rowsift.plans import sql_text as S
from rowsift.sources.tables import (ORDER_COLUMNS, RAW_COLUMNS, read_customer_master,
                                    read_province_codes, read_raw_orders)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_orders(spark, folder, position=False)


def top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return PR.top_values(_raw(spark, folder), "province", canonical_names(read_province_codes(spark, folder)))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return PR.histogram(_raw(spark, folder), num("unit_price"))


def price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return PR.box_stats(_raw(spark, folder), num("unit_price"))


def load_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    return PR.lag_profile(_raw(spark, folder), strict_date("order_date"), F.to_date("ingested_at"))


def phone_format_check(spark: SparkSession, folder: str) -> DataFrame:
    df = _raw(spark, folder)
    bad = F.col("phone").isNotNull() & ~strip("phone").rlike(P.PHONE_PATTERN)
    return df.where(bad).select("source_file", "line_no", "order_id", "phone",
                                F.lit("INVALID_PHONE").alias("issue_type"), F.lit("WARNING").alias("severity"))


def customer_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    df = orphans(_raw(spark, folder), read_customer_master(spark, folder), "customer_id")
    return df.select("source_file", "line_no", "order_id", "customer_id",
                     F.coalesce(F.col("customer_id").rlike(P.PLACEHOLDER_ID_PATTERN), F.lit(False)).alias("placeholder_id"))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded more than once. raw_orders rows equal on (source_file,
    line_no) are copies of each other, so the copy groups are the groups of
    that position, and the shuffle carries two columns instead of all 19
    (``duplicates.exact_copies`` groups on every column for other tables)."""
    return (_raw(spark, folder).groupBy("source_file", "line_no")
            .agg(F.any_value("ingested_at").alias("ingested_at"), F.any_value("order_id").alias("order_id"),
                 F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def near_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    normalized = {
        "order_key": F.upper(strip("order_id")),
        "customer_key": F.upper(strip("customer_id")),
        "order_day": strict_date("order_date"),
        "price": num("unit_price"),
        "qty": num("quantity"),
    }
    return D.near_duplicates(_raw(spark, folder), normalized, P.DUPLICATE_KEY)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    q = PR.approx_quantiles(_raw(spark, folder), num("unit_price"), [p / 100 for p in range(1, 100)])
    return q.select((F.col("i") + 1).cast("int").alias("pct"), "value")


def approx_price_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Rows above 3 x an approximate 99th percentile: the quantile is a
    one-row aggregate broadcast to the scan, so the job reads the prices
    twice and shuffles nothing but one row."""
    df = _raw(spark, folder).withColumn("unit_price_num", num("unit_price"))
    q = (df.where(F.col("unit_price_num").isNotNull())
           .agg((F.percentile_approx("unit_price_num", 0.99, 10_000) * 3.0).alias("threshold"))
           .where(F.col("threshold").isNotNull()))
    return (df.join(F.broadcast(q), F.col("unit_price_num") > F.col("threshold"))
              .select("source_file", "line_no", "order_id", "unit_price_num", "threshold"))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return PR.approx_distinct_profile(_raw(spark, folder), ORDER_COLUMNS)


def customer_master_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness, uniqueness and validity of the customer master, one row."""
    cm = read_customer_master(spark, folder)
    canon = canonical_names(read_province_codes(spark, folder))
    cm = member_column(cm, strip("province"), canon, "_canon")
    base = cm.agg(
        F.count("*").alias("rows"),
        F.count_distinct("customer_id").alias("distinct_ids"),
        (F.count("*") - F.count_distinct(D.whole_row([c for c in cm.columns if c != "_canon"]))).alias("repeat_rows"),
        F.count_if(F.col("email").isNull()).alias("null_emails"),
        F.count_if(F.col("email").isNotNull() & ~strip("email").rlike(P.EMAIL_PATTERN)).alias("invalid_emails"),
        F.count_if(F.col("province").isNotNull() & ~F.col("_canon")).alias("nonstandard_provinces"),
        F.count_if(F.col("updated_at").isNull()).alias("null_updated_at"))
    shared = (cm.where(F.col("email").isNotNull()).groupBy("email")
                .agg(F.count_distinct("customer_id").alias("ids")).where(F.col("ids") > 1)
                .agg(F.count("*").alias("shared_emails")))
    return base.crossJoin(shared).select("rows", "distinct_ids", "repeat_rows", "null_emails", "invalid_emails",
                                         "shared_emails", "nonstandard_provinces", "null_updated_at")


# Reference SQL (DuckDB) for the queries above that have exact answers.
_IDS = "source_file, line_no, order_id"

TOP_PROVINCES_SQL = """
SELECT province, CAST(count(*) AS BIGINT) AS rows,
       province IN (SELECT canonical FROM province_codes WHERE alias = canonical) AS is_canonical
FROM raw_orders WHERE province IS NOT NULL GROUP BY province ORDER BY rows DESC, province LIMIT 20"""

PRICE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {S.num('unit_price')} AS v FROM raw_orders),
w AS (SELECT v FROM v WHERE v > 0 AND v < 2000),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM w HAVING count(*) > 0),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor(50 * (v - lo) / (hi - lo)) AS INTEGER), 49) END AS bin,
             count(*) AS n FROM w, s GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 50 AS bin_start, lo + (g.bin + 1) * (hi - lo) / 50 AS bin_end,
       CAST(coalesce(b.n, 0) AS BIGINT) AS rows
FROM (SELECT range AS bin FROM range(50)) g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin ORDER BY g.bin"""

PRICE_BOX_STATS_SQL = f"""
WITH v AS (SELECT {S.num('unit_price')} AS v FROM raw_orders),
p AS (SELECT v FROM v WHERE v > 0),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM p HAVING count(*) > 0),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(v) FROM p WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(v) FROM p WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3, iqr, lower_whisker, upper_whisker,
       CAST((SELECT count(*) FROM p WHERE v < lower_whisker OR v > upper_whisker) AS BIGINT) AS outliers FROM w"""

LOAD_LATENCY_PROFILE_SQL = f"""
WITH l AS (SELECT CAST(CAST(ingested_at AS DATE) - {S.day('order_date')} AS BIGINT) AS lag_days FROM raw_orders
           WHERE {S.day('order_date')} IS NOT NULL),
g AS (SELECT lag_days, count(*) AS rows FROM l GROUP BY lag_days)
SELECT lag_days, CAST(rows AS BIGINT) AS rows,
       sum(rows) OVER (ORDER BY lag_days) / sum(rows) OVER () AS cumulative_share FROM g ORDER BY lag_days"""

PHONE_FORMAT_CHECK_SQL = f"""
SELECT {_IDS}, phone, 'INVALID_PHONE' AS issue_type, 'WARNING' AS severity FROM raw_orders
WHERE phone IS NOT NULL AND NOT regexp_full_match({S.strip('phone')}, '\\+1-[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}')"""

CUSTOMER_REFERENCE_CHECK_SQL = """
SELECT source_file, line_no, order_id, customer_id, regexp_full_match(customer_id, 'CUST9[0-9]{4}') AS placeholder_id
FROM raw_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT source_file, line_no, ingested_at, order_id, CAST(count(*) AS BIGINT) AS copies
FROM raw_orders GROUP BY {", ".join(RAW_COLUMNS)} HAVING count(*) > 1"""

NEAR_DUPLICATE_ORDERS_SQL = f"""
SELECT upper_order AS order_key, upper_customer AS customer_key, order_day, price, qty,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT struct_pack(order_id, customer_id, order_date, unit_price, quantity)) AS BIGINT) AS raw_variants
FROM (SELECT *, upper({S.strip('order_id')}) AS upper_order,
             upper({S.strip('customer_id')}) AS upper_customer,
             {S.day('order_date')} AS order_day, {S.num('unit_price')} AS price, {S.num('quantity')} AS qty
      FROM raw_orders)
GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT struct_pack(order_id, customer_id, order_date, unit_price, quantity)) > 1"""

CUSTOMER_MASTER_PROFILE_SQL = f"""
WITH canon AS (SELECT canonical FROM province_codes WHERE alias = canonical)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_master)) AS BIGINT) AS repeat_rows,
       CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_emails,
       CAST(count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match({S.strip('email')},
            '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}')) AS BIGINT) AS invalid_emails,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT email FROM customer_master WHERE email IS NOT NULL
                    GROUP BY email HAVING count(DISTINCT customer_id) > 1)) AS shared_emails,
       CAST(count(*) FILTER (WHERE province IS NOT NULL AND {S.strip('province')} NOT IN (SELECT canonical FROM canon)) AS BIGINT)
            AS nonstandard_provinces,
       CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_updated_at
FROM customer_master"""


def price_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each order's parsed price against the typical price of its
    product, learned from all orders of the table."""
    from rowsift.operators import anomaly
    df = _raw(spark, folder).withColumn("unit_price_num", num("unit_price"))
    orders = df.select("source_file", "line_no", "order_id", "category", "product_name", "unit_price_num")
    return anomaly.score(orders, "unit_price_num", anomaly.fit(df, "unit_price_num"))

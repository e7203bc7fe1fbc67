"""Queries of the row-flagging rule set over a folder holding ``raw_orders``
and ``province_codes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.operators import remediate as R
from rowsift.operators import reports
from rowsift.operators import validation as V
from rowsift.plans import sql_text as S
from rowsift.session import job_dir
from rowsift.sources.sinks import overwrite_table
from rowsift.sources.tables import (ARRIVAL_TOTAL, ORDER_COLUMNS, POSITION, read_province_codes,
                                    read_raw_orders)


def flagged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """raw_orders flagged by the row-flagging rule set, all columns kept."""
    return V.flag_orders(read_raw_orders(spark, folder), read_province_codes(spark, folder), ARRIVAL_TOTAL)


def parse_shadow_columns(spark: SparkSession, folder: str) -> DataFrame:
    df = V.with_shadow_columns(read_raw_orders(spark, folder, position=False), read_province_codes(spark, folder))
    return df.select("source_file", "line_no", *P.SHADOW_COLUMNS)


def flag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flagged orders, with their raw and shadow columns, and return
    each row's issue codes and severity."""
    stored = overwrite_table(flagged_orders(spark, folder).drop(*POSITION), f"{job_dir(spark, 'flag_rows', folder)}/flagged")
    return stored.select("source_file", "line_no", "order_id", "_issues", "_severity")


def duplicate_flags(spark: SparkSession, folder: str) -> DataFrame:
    df = V.mark_duplicates(read_raw_orders(spark, folder), ARRIVAL_TOTAL)
    return df.where("_duplicate").select("source_file", "line_no", "order_id", "customer_id", "order_date")


def price_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    df = read_raw_orders(spark, folder, position=False).withColumn("unit_price_num", V.num("unit_price"))
    threshold = V.outlier_threshold(df, "unit_price_num")
    if threshold is None:
        return df.where(F.lit(False)).select("source_file", "line_no", "order_id", "unit_price_num",
                                             F.lit(None).cast("double").alias("threshold"))
    return (df.where(F.col("unit_price_num") > threshold)
              .select("source_file", "line_no", "order_id", "unit_price_num", F.lit(threshold).alias("threshold")))


def check_results(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_results(flagged_orders(spark, folder))


def issue_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.issue_code_counts(flagged_orders(spark, folder))


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.severity_distribution(flagged_orders(spark, folder))


def remediated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the repaired orders and return them."""
    return overwrite_table(R.remediated_rows(flagged_orders(spark, folder)), f"{job_dir(spark, 'remediated_rows', folder)}/remediated")


def remediation_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Store the repaired orders and, beside them, the trail of every removed
    row and changed cell, which is returned."""
    out = job_dir(spark, "remediation_audit_trail", folder)
    flagged = overwrite_table(flagged_orders(spark, folder).drop(*POSITION), f"{out}/flagged")
    overwrite_table(R.remediated_rows(flagged), f"{out}/remediated")
    return overwrite_table(R.audit_trail(flagged), f"{out}/trail")


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the orders set aside for review and return them."""
    return overwrite_table(R.quarantined_rows(flagged_orders(spark, folder)), f"{job_dir(spark, 'quarantined_rows', folder)}/quarantined")


def before_after_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return R.before_after(flagged_orders(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    df = V.with_shadow_columns(read_raw_orders(spark, folder, position=False), read_province_codes(spark, folder))
    return reports.missing_profile(df, ORDER_COLUMNS + P.SHADOW_COLUMNS)


def weekly_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_trend(flagged_orders(spark, folder))


def sales_rep_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.severity_scorecard(flagged_orders(spark, folder), "sales_rep")


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw customer id (NULL is one group): volume, flags, quarantine,
    distinct orders and the order-day span. Grouping is a partial aggregate,
    so the house account's share of rows never sits in one task."""
    f = flagged_orders(spark, folder)
    return (f.groupBy("customer_id")
             .agg(F.count("*").alias("rows"),
                  F.count_if(F.col("_issues") != "").alias("flagged_rows"),
                  F.count_if(F.col("_severity") == "CRITICAL").alias("critical_rows"),
                  F.count_if(R.quarantined(f)).alias("quarantined_rows"),
                  F.count_distinct("order_id").alias("distinct_orders"),
                  F.min("_order_dt").alias("first_order_day"),
                  F.max("_order_dt").alias("last_order_day")))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, reloaded copies, duplicates and severity mix.
    Rows equal on (source_file, line_no) are copies, so copies beyond the
    first are rows minus distinct line numbers."""
    f = flagged_orders(spark, folder)
    return (f.groupBy("source_file")
             .agg(F.count("*").alias("rows"),
                  (F.count("*") - F.count_distinct("line_no")).alias("repeat_rows"),
                  F.count_if("_duplicate").alias("duplicate_rows"),
                  F.count_if(F.col("_severity") == "CRITICAL").alias("critical_rows"),
                  F.count_if(F.col("_severity") == "").alias("clean_rows"),
                  F.min("ingested_at").alias("first_ingested_at"),
                  F.max("ingested_at").alias("last_ingested_at"),
                  F.max("line_no").alias("max_line_no")))


def weighted_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    f = flagged_orders(spark, folder)
    return reports.weighted_quality_score(reports.check_results(f), f)


# Reference SQL (DuckDB, over views named after the tables) stating what each
# row-flagging query returns; tests compare the Spark queries with these.
_FLAGGED = S.flagged_cte()

PARSE_SHADOW_COLUMNS_SQL = _FLAGGED + """
SELECT source_file, line_no, _unit_price_num, _qty_num, _province_std, _order_dt, _ship_dt FROM base"""

FLAG_ROWS_SQL = _FLAGGED + """
SELECT source_file, line_no, order_id, _issues, _severity FROM flagged"""

DUPLICATE_FLAGS_SQL = _FLAGGED + """
SELECT source_file, line_no, order_id, customer_id, order_date FROM base WHERE _duplicate"""

PRICE_OUTLIER_FLAGS_SQL = _FLAGGED + """
SELECT source_file, line_no, order_id, _unit_price_num AS unit_price_num, _threshold AS threshold
FROM coded WHERE _unit_price_num > _threshold"""

_CODE_COUNTS = f"""
, per_code AS (SELECT code, count(*) AS n FROM (SELECT unnest(codes) AS code FROM flagged) GROUP BY code)
, catalog AS (SELECT * FROM (VALUES {S.codes_values()}) v(code, severity, check_name))"""

CHECK_RESULTS_SQL = _FLAGGED + _CODE_COUNTS + """
SELECT check_name AS "check", severity, CAST(coalesce(sum(n), 0) AS BIGINT) AS affected
FROM catalog LEFT JOIN per_code USING (code) GROUP BY check_name, severity
ORDER BY affected DESC, "check\""""

ISSUE_CODE_COUNTS_SQL = _FLAGGED + _CODE_COUNTS + """
SELECT code, severity, CAST(coalesce(n, 0) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM flagged f WHERE f._issues = catalog.code) AS BIGINT) AS only_code_rows
FROM catalog LEFT JOIN per_code USING (code)"""

SEVERITY_DISTRIBUTION_SQL = _FLAGGED + """
, s AS (SELECT * FROM (VALUES ('CRITICAL', 'CRITICAL'), ('WARNING', 'WARNING'), ('INFO', 'INFO'), ('CLEAN', '')) v(severity, raw))
SELECT s.severity, CAST(count(f._severity) AS BIGINT) AS rows,
       count(f._severity) / nullif((SELECT count(*) FROM flagged), 0) AS share
FROM s LEFT JOIN flagged f ON f._severity = s.raw GROUP BY s.severity"""

_KEPT = """
, marked AS (SELECT *, NOT _duplicate AND list_has_any(codes, ['INVALID_PRICE', 'FUTURE_DATE', 'SHIP_BEFORE_ORDER']) AS _quarantined
             FROM flagged)"""

REMEDIATED_ROWS_SQL = _FLAGGED + _KEPT + f"""
SELECT source_file, line_no, order_id, customer_id, {S.strip('customer_name')} AS customer_name, email, phone,
       coalesce(_province_std, province) AS province, category, product_name,
       {S.first_digits('quantity')} AS quantity, unit_price, discount_pct, order_date, ship_date, status,
       sales_rep, revenue
FROM marked WHERE NOT _duplicate AND NOT _quarantined"""

_CHANGES = {"province": "coalesce(_province_std, province)", "customer_name": S.strip("customer_name"),
            "quantity": f"CAST({S.first_digits('quantity')} AS VARCHAR)"}

REMEDIATION_AUDIT_TRAIL_SQL = _FLAGGED + _KEPT + """
SELECT source_file, line_no, 'removed' AS action, NULL::VARCHAR AS column_name, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value,
       CASE WHEN _duplicate THEN 'DUPLICATE' ELSE array_to_string(list_filter(['INVALID_PRICE', 'FUTURE_DATE', 'SHIP_BEFORE_ORDER'],
            lambda x: list_contains(codes, x)), '|') END AS reason
FROM marked WHERE _duplicate OR _quarantined""" + "".join(f"""
UNION ALL SELECT source_file, line_no, 'changed', '{c}', {c}, {new}, NULL
FROM marked WHERE NOT _duplicate AND NOT _quarantined AND {c} IS DISTINCT FROM {new}""" for c, new in _CHANGES.items())

QUARANTINED_ROWS_SQL = _FLAGGED + _KEPT + """
SELECT source_file, line_no, _issues, _severity, _unit_price_num, _qty_num, _province_std, _order_dt, _ship_dt,
       order_id, customer_id
FROM marked WHERE _quarantined"""

_NULL_CELLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in P.REQUIRED_COLUMNS)

BEFORE_AFTER_METRICS_SQL = REMEDIATED_ROWS_SQL.replace("\nSELECT source_file, line_no, order_id, customer_id, ", "\n, rem AS (SELECT source_file, line_no, order_id, customer_id, ", 1) + f""")
, b AS (SELECT count(*) AS t, {_NULL_CELLS} AS m,
               count(*) FILTER (WHERE list_contains(codes, 'DUPLICATE')) AS d,
               count(*) FILTER (WHERE list_contains(codes, 'INVALID_PRICE')) AS p,
               count(*) FILTER (WHERE list_contains(codes, 'FUTURE_DATE'))
               + count(*) FILTER (WHERE list_contains(codes, 'SHIP_BEFORE_ORDER')) AS e FROM flagged)
, a AS (SELECT count(*) AS t, {_NULL_CELLS} AS m,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, unit_price, quantity FROM rem)) AS d,
               count(*) FILTER (WHERE {S.num('unit_price')} <= 0) AS p,
               count(*) FILTER (WHERE {S.day('order_date')} > DATE '2024-07-01')
               + count(*) FILTER (WHERE {S.day('ship_date')} < {S.day('order_date')}) AS e FROM rem)
SELECT metric, CAST(bv AS BIGINT) AS before, CAST(av AS BIGINT) AS after FROM (
  SELECT 'Total Records' AS metric, b.t AS bv, a.t AS av FROM a, b
  UNION ALL SELECT 'Missing Values', b.m, a.m FROM a, b
  UNION ALL SELECT 'Duplicates', b.d, a.d FROM a, b
  UNION ALL SELECT 'Invalid Prices', b.p, a.p FROM a, b
  UNION ALL SELECT 'Date Errors', b.e, a.e FROM a, b)"""

MISSING_PROFILE_SQL = _FLAGGED + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM base"
    for c in ORDER_COLUMNS + P.SHADOW_COLUMNS
) + ") WHERE null_count > 0 ORDER BY null_count DESC, column_name"

WEEKLY_QUALITY_TREND_SQL = _FLAGGED + """
SELECT CAST(date_trunc('week', _order_dt) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE _issues <> '') AS BIGINT) AS flagged_rows,
       CAST(count(*) FILTER (WHERE _severity = 'CRITICAL') AS BIGINT) AS critical_rows,
       """ + S.pct("count(*) FILTER (WHERE _issues = '')", "count(*)", 1, even=True) + """ AS score
FROM flagged GROUP BY 1 ORDER BY 1 NULLS FIRST"""

SALES_REP_SCORECARD_SQL = _FLAGGED + """
SELECT sales_rep, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE _severity = 'CRITICAL') AS BIGINT) AS critical_rows,
       CAST(count(*) FILTER (WHERE _severity = 'WARNING') AS BIGINT) AS warning_rows,
       CAST(count(*) FILTER (WHERE _severity = 'INFO') AS BIGINT) AS info_rows,
       CAST(count(*) FILTER (WHERE _severity = '') AS BIGINT) AS clean_rows,
       """ + S.pct("count(*) FILTER (WHERE _severity = '')", "count(*)", 1, even=True) + """ AS score
FROM flagged GROUP BY sales_rep ORDER BY sales_rep NULLS FIRST"""

CUSTOMER_SCORECARD_SQL = _FLAGGED + _KEPT + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE _issues <> '') AS BIGINT) AS flagged_rows,
       CAST(count(*) FILTER (WHERE _severity = 'CRITICAL') AS BIGINT) AS critical_rows,
       CAST(count(*) FILTER (WHERE _quarantined) AS BIGINT) AS quarantined_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       min(_order_dt) AS first_order_day, max(_order_dt) AS last_order_day
FROM marked GROUP BY customer_id ORDER BY customer_id NULLS FIRST"""

FILE_QUALITY_REPORT_SQL = _FLAGGED + """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeat_rows,
       CAST(count(*) FILTER (WHERE _duplicate) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE _severity = 'CRITICAL') AS BIGINT) AS critical_rows,
       CAST(count(*) FILTER (WHERE _severity = '') AS BIGINT) AS clean_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       max(line_no) AS max_line_no
FROM flagged GROUP BY source_file ORDER BY source_file"""

WEIGHTED_QUALITY_SCORE_SQL = CHECK_RESULTS_SQL.replace(
    '\nSELECT check_name AS "check", severity', '\n, cr AS (SELECT check_name AS "check", severity', 1
).replace('ORDER BY affected DESC, "check"', ")", 1) + """
, s AS (SELECT sum(affected) FILTER (WHERE severity = 'CRITICAL') AS c, sum(affected) FILTER (WHERE severity = 'WARNING') AS w,
               sum(affected) FILTER (WHERE severity = 'INFO') AS i FROM cr)
, n AS (SELECT count(*) AS n, count(*) FILTER (WHERE _severity = '') AS clean FROM flagged)
SELECT CAST(2 * c AS DOUBLE) AS critical_points, CAST(0.5 * w AS DOUBLE) AS warning_points,
       CAST(0.1 * i AS DOUBLE) AS info_points,
       CASE WHEN n > 0 THEN greatest(round_even(100 - 100.0 * (2 * c + 0.5 * w + 0.1 * i) / n, 1), 0) END AS weighted_score,
       """ + S.pct("clean", "n", 1, even=True) + """ AS unweighted_score
FROM s, n"""


def issue_codes_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landed file and issue code, the detail behind the per-file
    report. Codes are exploded from the flags and counted with a grouped
    aggregate, combined map-side per file."""
    f = flagged_orders(spark, folder)
    codes = F.explode(F.split(F.col("_issues"), r"\|")).alias("code")
    return (f.where(F.col("_issues") != "").select("source_file", codes)
             .groupBy("source_file", "code").agg(F.count("*").alias("rows")))


ISSUE_CODES_BY_FILE_SQL = _FLAGGED + """
SELECT source_file, code, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT source_file, unnest(codes) AS code FROM flagged) GROUP BY source_file, code"""

"""Whole jobs: the row-flagging run, the SQL audit run, and the comparison
of what the two rule sets do with every row.

Jobs write their tables as Parquet under ``session.job_dir`` (shared storage,
derived from the cluster's checkpoint folder unless ``rowsift.output.dir``
is set), keyed by the input folder, and return one summary row read back
from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.operators import audit as A
from rowsift.operators import remediate as R
from rowsift.operators import reports
from rowsift.operators.firsts import mark_firsts
from rowsift.operators.validation import canonical_names, flag_orders
from rowsift.plans import sql_text as S
from rowsift.plans.audit import CLEAN_TABLE_SQL
from rowsift.plans.landing import CSV_LANDING_LOAD_SQL
from rowsift.session import job_dir
from rowsift.sources.landing import parse_landing
from rowsift.sources.sinks import create_table_if_absent, land_as_text, overwrite_table, read_csv_text, write_csv
from rowsift.sources.tables import (ARRIVAL_TOTAL, ORDER_COLUMNS, RAW_COLUMNS,
                                    read_province_codes, read_raw_orders, read_table, with_position)


def run_validation(raw: DataFrame, codes: DataFrame, out: str) -> DataFrame:
    """Flag, score, deduplicate, repair and quarantine ``raw`` (all order
    columns as text, plus total-order columns), writing the flagged,
    remediated, quarantined and check-result tables under ``out``. Reruns
    overwrite them with the same content. Returns the summary row."""
    flagged = flag_orders(raw, codes, ARRIVAL_TOTAL).drop(*[c for c in ARRIVAL_TOTAL if c.startswith("_")])
    stored = overwrite_table(flagged, f"{out}/flagged")
    overwrite_table(R.remediated_rows(stored), f"{out}/remediated")
    overwrite_table(R.quarantined_rows(stored), f"{out}/quarantined")
    overwrite_table(reports.check_results(stored), f"{out}/check_results")
    # Kept and quarantined rows are counted on the stored flags with the same
    # predicates that split them, so the summary is one scan.
    counts = stored.agg(F.count_if(F.col("_issues") != "").alias("flagged_rows"), *reports.severity_counts())
    summary = R.remediation_summary(stored)
    return counts.crossJoin(summary).select(
        "total_rows", "flagged_rows", "critical_rows", "warning_rows", "info_rows", "clean_rows",
        reports.score(F.col("clean_rows"), F.col("total_rows")).alias("quality_score"),
        "deduplicated_rows", "quarantined_rows", "kept_rows", "retention_pct")


def validation_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_validation(read_raw_orders(spark, folder), read_province_codes(spark, folder),
                          job_dir(spark, "validation_run", folder))


def run_csv_validation(lines: DataFrame, codes: DataFrame, out: str) -> DataFrame:
    """Flag, repair and quarantine the orders of landed CSV files, given as
    text lines, and write every output under ``out`` as CSV: malformed lines,
    flagged, remediated and quarantined orders, and the check results. Orders
    arrive by file name and line. Returns the flagged orders, read back."""
    ids = ["file_name", "line_no"]
    records, malformed = parse_landing(lines)
    orders = overwrite_table(records, f"{out}/orders")
    flagged = overwrite_table(flag_orders(orders, codes, ids), f"{out}/flagged")
    columns = [*ids, *ORDER_COLUMNS, "_issues", "_severity"]
    outputs = {"malformed": malformed, "flagged": flagged.select(columns), "remediated": R.remediated_rows(flagged, ids),
               "quarantined": R.quarantined_rows(flagged, ids), "check_results": reports.check_results(flagged)}
    for name, rows in outputs.items():
        write_csv(rows, f"{out}/csv/{name}")
    return read_csv_text(lines.sparkSession, f"{out}/csv/flagged", columns).withColumn("line_no", F.col("line_no").cast("long"))


def csv_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_csv_validation(read_table(spark, folder, "landing_lines"), read_province_codes(spark, folder),
                              job_dir(spark, "csv_validation_run", folder))


AUDIT_QUERIES = {
    "null_counts": A.null_counts,
    "completeness": A.completeness,
    "duplicate_order_ids": lambda df: A.repeated_values(df, "order_id", 20),
    "duplicate_groups": A.repeated_groups,
    "shared_emails": A.shared_values,
    "invalid_emails": A.invalid_emails,
    "invalid_prices": A.invalid_prices,
    "mean_price_outliers": A.mean_outliers,
    "invalid_quantities": A.invalid_quantities,
    "invalid_discounts": A.invalid_discounts,
    "ship_before_order": A.ship_before_order,
    "future_dates": A.future_dates,
    "revenue_mismatches": lambda df: A.revenue_mismatches(df, ARRIVAL_TOTAL),
    "audit_dashboard": A.audit_dashboard,
}


def run_audit(raw: DataFrame, codes: DataFrame, out: str) -> DataFrame:
    """Land ``raw`` as an all-text table unless one is stored, run the audit
    reports and dashboard over it, build the clean table once, and verify it
    against the landed row count."""
    landed_path = f"{out}/sales_raw"
    land_as_text(raw.select(*RAW_COLUMNS), landed_path, ORDER_COLUMNS)
    spark = raw.sparkSession
    landed = with_position(spark.read.parquet(landed_path))
    for name, query in AUDIT_QUERIES.items():
        overwrite_table(query(landed), f"{out}/audit/{name}")
    overwrite_table(A.nonstandard_values(landed, canonical_names(codes)), f"{out}/audit/nonstandard_provinces")
    clean = create_table_if_absent(R.clean_table(landed, codes, ARRIVAL_TOTAL), f"{out}/sales_clean")
    return R.verify_clean(clean, spark.read.parquet(landed_path))


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_audit(read_raw_orders(spark, folder, position=False), read_province_codes(spark, folder),
                     job_dir(spark, "audit_run", folder))


def outcome_table(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Each row with what the row-flagging set does with it (duplicate,
    quarantined, kept) and what the audit does (clean, dropped). Both sets
    use the same total order, so among exact copies they pick the same one
    as first."""
    marked = mark_firsts(raw, {"_audit_first": P.CLEAN_KEY, "_is_first": P.DUPLICATE_KEY}, ARRIVAL_TOTAL)
    flagged = flag_orders(marked.withColumn("_duplicate", ~F.col("_is_first")), codes, ARRIVAL_TOTAL,
                          duplicates_marked=True)
    return flagged.withColumns({
        "flagging_outcome": F.when(F.col("_duplicate"), "duplicate")
                             .when(R.quarantined(flagged), "quarantined").otherwise("kept"),
        "audit_outcome": F.when(F.col("_audit_first") & R.audit_valid(), "clean").otherwise("dropped"),
    })


def ruleset_outcome_diff(spark: SparkSession, folder: str) -> DataFrame:
    t = outcome_table(read_raw_orders(spark, folder), read_province_codes(spark, folder))
    return t.groupBy("flagging_outcome", "audit_outcome").agg(F.count("*").alias("rows"))


_FLAGGED = S.flagged_cte()

VALIDATION_RUN_SQL = _FLAGGED + f"""
, c AS (SELECT count(*) AS t, count(*) FILTER (WHERE _issues <> '') AS f,
               count(*) FILTER (WHERE _severity = 'CRITICAL') AS cr, count(*) FILTER (WHERE _severity = 'WARNING') AS wa,
               count(*) FILTER (WHERE _severity = 'INFO') AS inf, count(*) FILTER (WHERE _severity = '') AS cl,
               count(*) FILTER (WHERE _duplicate) AS d,
               count(*) FILTER (WHERE NOT _duplicate AND list_has_any(codes, ['INVALID_PRICE', 'FUTURE_DATE', 'SHIP_BEFORE_ORDER'])) AS q
        FROM flagged)
SELECT CAST(t AS BIGINT) AS total_rows, CAST(f AS BIGINT) AS flagged_rows, CAST(cr AS BIGINT) AS critical_rows,
       CAST(wa AS BIGINT) AS warning_rows, CAST(inf AS BIGINT) AS info_rows, CAST(cl AS BIGINT) AS clean_rows,
       {S.pct('cl', 't', 1, even=True)} AS quality_score, CAST(t - d AS BIGINT) AS deduplicated_rows,
       CAST(q AS BIGINT) AS quarantined_rows, CAST(t - d - q AS BIGINT) AS kept_rows,
       {S.pct('t - d - q', 't', 1, even=True)} AS retention_pct
FROM c"""

# The landed records take the place of raw_orders, in order of file and line.
CSV_VALIDATION_RUN_SQL = f"""
WITH raw_orders AS (SELECT file_name AS source_file, TIMESTAMP '2000-01-01' AS ingested_at, * EXCLUDE (file_name)
                    FROM ({CSV_LANDING_LOAD_SQL})),
{_FLAGGED.strip().removeprefix("WITH ")}
SELECT source_file AS file_name, line_no, {", ".join(ORDER_COLUMNS)}, _issues, _severity FROM flagged"""

AUDIT_RUN_SQL = "WITH clean AS (" + CLEAN_TABLE_SQL + f""")
SELECT CAST(count(*) AS BIGINT) AS clean_records,
       {S.pct('count(*)', '(SELECT count(*) FROM raw_orders)', 1)} AS retention_pct,
       sum(quantity * unit_price * (1 - discount_pct / 100.0)) AS total_revenue
FROM clean"""

RULESET_OUTCOME_DIFF_SQL = f"""
WITH d AS (SELECT *, count(*) AS m FROM raw_orders GROUP BY ALL),
f AS (SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_date, unit_price, quantity
                                   ORDER BY ingested_at, source_file, line_no) = 1 AS first5,
               row_number() OVER (PARTITION BY order_id, customer_id, order_date
                                   ORDER BY ingested_at, source_file, line_no) = 1 AS first3,
               coalesce({S.num('unit_price')} <= 0, false) OR coalesce({S.day('order_date')} > DATE '2024-07-01', false)
                 OR coalesce({S.day('ship_date')} < {S.day('order_date')}, false) AS held,
               {S.pre('unit_price')} > 0 AND {S.pre('quantity')} > 0 AND {S.day('order_date')} <= DATE '2024-07-01'
                 AND (ship_date IS NULL OR ship_date >= order_date) AND order_id IS NOT NULL
                 AND customer_id IS NOT NULL AS valid
      FROM d),
o AS (SELECT CASE WHEN NOT first5 THEN 'duplicate' WHEN held THEN 'quarantined' ELSE 'kept' END AS flagging_outcome,
             CASE WHEN first3 AND coalesce(valid, false) THEN 'clean' ELSE 'dropped' END AS audit_outcome, 1 AS w FROM f
      UNION ALL SELECT 'duplicate', 'dropped', m - 1 FROM f WHERE m > 1)
SELECT flagging_outcome, audit_outcome, CAST(sum(w) AS BIGINT) AS rows FROM o GROUP BY ALL ORDER BY 1, 2"""

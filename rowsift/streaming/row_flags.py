"""Flag orders at ingestion with the row-local checks (every check except
the duplicate and price-outlier checks, which need other rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.operators.reports import severity_counts
from rowsift.operators.validation import flag_orders_locally
from rowsift.plans import sql_text as S
from rowsift.session import job_dir
from rowsift.sources.tables import read_province_codes, table_path
from rowsift.streaming.sources import append_to_table, order_stream, run_once


def row_flags(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Per row: source_file, line_no, order_id, issues, severity."""
    return flag_orders_locally(orders, codes).select("source_file", "line_no", "order_id", "issues", "severity")


def streaming_row_flags(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "streaming_row_flags", folder)
    stream = order_stream(spark, table_path(folder, "raw_orders"))
    append_to_table(row_flags(stream, read_province_codes(spark, folder)), f"{out}/flags", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/flags")


def day_counts(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Running counts per load day by row-local severity."""
    f = flag_orders_locally(orders, codes)
    return (f.groupBy(F.to_date("ingested_at").alias("load_date"))
             .agg(F.count("*").alias("rows"), *severity_counts("severity"),
                  F.count_if(F.col("email").isNull()).alias("null_email_rows")))


def upsert_counts(counts: DataFrame, table: str, checkpoint: str) -> None:
    """Keep aggregate state in the checkpoint and write each micro-batch's
    updated rows to their own batch folder; a replayed batch rewrites its
    folder, so the table is exact after any restart."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    run_once(lambda: counts.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current count per load day: its row from the latest batch."""
    t = spark.read.parquet(table)
    cols = [c for c in t.columns if c not in ("load_date", "batch_id")]
    latest = t.groupBy("load_date").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select("load_date", *[F.col(f"r.{c}").alias(c) for c in cols])


def streaming_check_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "streaming_check_counts", folder)
    stream = order_stream(spark, table_path(folder, "raw_orders"))
    upsert_counts(day_counts(stream, read_province_codes(spark, folder)), f"{out}/counts", f"{out}/_checkpoint")
    return latest_counts(spark, f"{out}/counts")


_LOCAL = S.flagged_cte(local_only=True)

STREAMING_ROW_FLAGS_SQL = _LOCAL + """
SELECT source_file, line_no, order_id, _issues AS issues, _severity AS severity FROM flagged"""

STREAMING_CHECK_COUNTS_SQL = _LOCAL + """
SELECT CAST(ingested_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE _severity = 'CRITICAL') AS BIGINT) AS critical_rows,
       CAST(count(*) FILTER (WHERE _severity = 'WARNING') AS BIGINT) AS warning_rows,
       CAST(count(*) FILTER (WHERE _severity = 'INFO') AS BIGINT) AS info_rows,
       CAST(count(*) FILTER (WHERE _severity = '') AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_email_rows
FROM flagged GROUP BY 1 ORDER BY 1"""

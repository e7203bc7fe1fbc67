"""Publish the repaired orders of files that pass the gate; hold the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsift.operators.gate import publish_gate
from rowsift.operators.remediate import remediated_rows
from rowsift.plans.row_flagging import flagged_orders
from rowsift.plans.sql_text import flagged_cte
from rowsift.session import job_dir
from rowsift.sources.sinks import overwrite_table
from rowsift.sources.tables import POSITION


def file_publish_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Store the gate's verdict on every file, the repaired orders of published
    files as ``reporting`` and all flagged rows of held files as ``held``;
    returns the verdicts."""
    out = job_dir(spark, "file_publish_gate", folder)
    flagged = overwrite_table(flagged_orders(spark, folder).drop(*POSITION), f"{out}/flagged")
    files = overwrite_table(publish_gate(flagged), f"{out}/files")
    overwrite_table(remediated_rows(flagged).join(files.where("published"), "source_file", "left_semi"), f"{out}/reporting")
    overwrite_table(flagged.join(files.where("not published"), "source_file", "left_semi"), f"{out}/held")
    return files


FILE_PUBLISH_GATE_SQL = flagged_cte() + """
, files AS (SELECT source_file, min(ingested_at) AS first, CAST(count(*) AS BIGINT) AS rows,
                   CAST(count(*) FILTER (WHERE _severity = 'CRITICAL') AS BIGINT) AS critical_rows FROM flagged GROUP BY source_file)
, based AS (SELECT *, sum(critical_rows) OVER earlier / sum(rows) OVER earlier AS baseline FROM files
            WINDOW earlier AS (ORDER BY first, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
, limited AS (SELECT *, baseline + 3 * sqrt(baseline * (1 - baseline) / rows) AS upper_limit FROM based)
SELECT source_file, rows, critical_rows, baseline, upper_limit,
       coalesce(critical_rows / rows <= upper_limit, true) AS published FROM limited"""

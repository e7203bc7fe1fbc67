"""A gate before publishing: files with unusually many critical rows are held.

A file's share of critical rows is compared with the share over all files that
arrived earlier, give or take three standard errors at the file's own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ERRORS = 3.0


def publish_gate(flagged: DataFrame, file: str = "source_file", arrived: str = "ingested_at", errors: float = ERRORS) -> DataFrame:
    """One row per file of ``flagged``: its ``rows`` and ``critical_rows``, the
    ``baseline`` share of the files before it, the ``upper_limit`` and whether
    it is ``published``. The first file has no baseline and is published.

    What came before a file is summed in two steps, whole days and then the
    files of its own day, so no task holds all files.
    """
    files = (flagged.groupBy(file).agg(F.min(arrived).alias("_first"), F.count("*").alias("rows"),
                                       F.count_if(F.col("_severity") == "CRITICAL").alias("critical_rows"))
                    .withColumn("_day", F.to_date("_first")))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("_day").orderBy("_first", file).rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy("_day").agg(F.sum("rows").alias("_rows"), F.sum("critical_rows").alias("_critical"))
    days = days.select("_day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(c) for c in ("_rows", "_critical")])
    before = lambda total, own: F.col(total) + F.coalesce(F.sum(own).over(same_day), F.lit(0))
    share = F.try_divide(before("_critical", "critical_rows"), before("_rows", "rows"))
    limit = F.col("baseline") + errors * F.sqrt(F.col("baseline") * (1 - F.col("baseline")) / F.col("rows"))
    return (files.join(days, "_day").withColumn("baseline", share).withColumn("upper_limit", limit)
                 .select(file, "rows", "critical_rows", "baseline", "upper_limit",
                         F.coalesce(F.col("critical_rows") / F.col("rows") <= F.col("upper_limit"), F.lit(True)).alias("published")))

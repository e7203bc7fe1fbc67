"""Nightly revenue reconciliation: one alert per order whose stored revenue is
off by more than a cent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.operators.audit import revenue_columns
from rowsift.plans.audit import LINE_REVENUE_SQL
from rowsift.session import job_dir
from rowsift.sources.batches import Batches
from rowsift.sources.tables import ARRIVAL_TOTAL, read_raw_orders

TOLERANCE = 0.01
_EPOCH = dt.date(1970, 1, 1)


def _midnight_after(day: dt.date):
    return F.lit(f"{day + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")


def reconcile(raw: DataFrame, out: str, through: dt.date | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """Reconcile the orders loaded since the last run, up to the end of day
    ``through`` (by default all), and return every alert so far.

    Run each night, it reads that night's rows only; after missed nights it
    catches up in one pass, with the alerts that the nights would have raised.
    Alerts are stored as one batch per run, numbered by its last day, so a run
    that is repeated or was stopped neither loses nor doubles any.
    """
    batches = Batches(raw.sparkSession, out)
    covered = batches.last()
    rows = raw if covered is None else raw.where(F.col("ingested_at") >= _midnight_after(_EPOCH + dt.timedelta(days=covered)))
    if through is not None:
        rows = rows.where(F.col("ingested_at") < _midnight_after(through))

    # The first mismatching row of each order, found with one grouped minimum.
    found = F.struct(*ARRIVAL_TOTAL, "calculated_revenue", "stored_revenue", "discrepancy")
    alerts = (revenue_columns(rows).where(F.col("discrepancy") > tolerance).groupBy(*P.CLEAN_KEY).agg(F.min(found).alias("row"))
              .select(*P.CLEAN_KEY, F.to_date("row.ingested_at").alias("alert_date"), "row.source_file", "row.line_no",
                      "row.calculated_revenue", "row.stored_revenue", "row.discrepancy"))
    last = rows.agg(F.max(F.unix_date(F.to_date("ingested_at")))).first()[0]
    if last is None:
        return alerts if covered is None else batches.read("alerts")
    before = batches.read("alerts")
    if before is not None:
        alerts = alerts.join(before, [alerts[k].eqNullSafe(before[k]) for k in P.CLEAN_KEY], "left_anti")
    batches.write(last, "alerts", alerts)
    batches.commit(last)
    return batches.read("alerts")


def nightly_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile(read_raw_orders(spark, folder), job_dir(spark, "nightly_revenue_reconciliation", folder))


NIGHTLY_REVENUE_RECONCILIATION_SQL = f"""
SELECT r.order_id, r.customer_id, r.order_date, CAST(r.ingested_at AS DATE) AS alert_date, source_file, line_no,
       l.calculated_revenue, l.stored_revenue, l.discrepancy
FROM raw_orders r JOIN (SELECT DISTINCT * EXCLUDE (order_id) FROM ({LINE_REVENUE_SQL})) l USING (source_file, line_no)
WHERE l.discrepancy > 0.01
QUALIFY row_number() OVER (PARTITION BY r.order_id, r.customer_id, r.order_date
                           ORDER BY r.ingested_at, source_file, line_no) = 1"""

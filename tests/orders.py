"""Small order tables built by tests. Names, emails and phones here are made
up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rowsift.sources.tables import ORDER_COLUMNS

SCHEMA = ("source_file string, line_no long, ingested_at timestamp_ntz, "
          + ", ".join(f"{c} string" for c in ORDER_COLUMNS) + ", _pos long")
ORDER = ["ingested_at", "source_file", "line_no", "_pos"]


def order(i: int, **changes) -> dict:
    """A valid order row number ``i`` with some fields changed."""
    row = {
        "order_id": f"ORD{100000 + i:09d}", "customer_id": f"CUST{1000 + i:07d}", "customer_name": "Ann Lee",
        "email": f"ann{i}@example.com", "phone": "+1-416-555-0101", "province": "Ontario", "category": "Books",
        "product_name": "Books Item 001", "quantity": "2", "unit_price": f"{10 + (i % 290)}.00",
        "discount_pct": "0", "order_date": "2024-01-10", "ship_date": "2024-01-12", "status": "Completed",
        "sales_rep": "REP001", "revenue": f"{2 * (10 + (i % 290))}.00",
    }
    row.update(changes)
    return row


def table(spark: SparkSession, rows: list[dict], filler: int = 300) -> DataFrame:
    """``rows`` after ``filler`` plain valid rows, each on its own line."""
    allrows = [order(10_000 + j) for j in range(filler)] + rows
    t0 = dt.datetime(2024, 1, 10, 8, 0, 0)
    data = []
    for n, r in enumerate(allrows):
        data.append(("orders_20240110_000.csv", n + 1, t0 + dt.timedelta(seconds=n),
                     *[r[c] for c in ORDER_COLUMNS], n))
    return spark.createDataFrame(data, SCHEMA)

"""The same uniqueness and consistency checks run on the shared tables
(events, line items, orders), showing the operators are not tied to the
order schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.operators import duplicates as D
from rowsift.sources.tables import read_table


def events_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return D.key_versions(read_table(spark, folder, "events"), ["event_id"])


def lineitem_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return D.key_versions(read_table(spark, folder, "lineitem"), ["l_orderkey", "l_linenumber"])


def lineitem_ship_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Lines shipped on a calendar day before their order's day. The join is
    a plain equi-join on the order key; with adaptive execution on, Spark
    splits an order key that holds a large share of the lines."""
    li = read_table(spark, folder, "lineitem").select(
        "l_orderkey", "l_linenumber", F.to_date("l_shipdate").alias("ship_day"))
    od = read_table(spark, folder, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), F.to_date("o_orderdate").alias("order_day"))
    return (li.join(od, "l_orderkey")
              .where(F.col("ship_day") < F.col("order_day"))
              .select("l_orderkey", "l_linenumber", "ship_day", "order_day",
                      F.datediff("ship_day", "order_day").cast("long").alias("days_diff")))


EVENTS_DUPLICATE_IDS_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT e) AS BIGINT) AS versions
FROM (SELECT event_id, struct_pack(event_id, ts, user_id, event_type, value, props) AS e FROM events)
GROUP BY event_id HAVING count(*) > 1"""

LINEITEM_DUPLICATE_LINES_SQL = """
SELECT l_orderkey, l_linenumber, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT e) AS BIGINT) AS versions
FROM (SELECT l_orderkey, l_linenumber,
             struct_pack(l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount,
                         l_tax, l_returnflag, l_linestatus, l_shipdate) AS e FROM lineitem)
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1"""

LINEITEM_SHIP_BEFORE_ORDER_SQL = """
SELECT l_orderkey, l_linenumber, CAST(l_shipdate AS DATE) AS ship_day, CAST(o_orderdate AS DATE) AS order_day,
       CAST(CAST(l_shipdate AS DATE) - CAST(o_orderdate AS DATE) AS BIGINT) AS days_diff
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE CAST(l_shipdate AS DATE) < CAST(o_orderdate AS DATE)"""

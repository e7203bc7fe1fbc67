"""One key holding a third of the table: results stay exact and whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowsift.operators import remediate as R
from rowsift.operators.firsts import keep_first, mark_firsts
from rowsift.operators.integrity import orphans
from rowsift.operators.validation import flag_orders
from rowsift.sources.tables import ORDER_COLUMNS
from tests.orders import ORDER, SCHEMA, order


@pytest.fixture(scope="module")
def hot(spark):
    """600 distinct orders plus 300 rows of one house-account order: 200
    exact copies of one landed line and 100 re-sends on later lines."""
    t0 = dt.datetime(2024, 1, 10, 8, 0, 0)
    house = order(1, customer_id="CUST0000001")
    rows = []
    for n in range(600):
        r = order(1000 + n)
        rows.append(("f1.csv", n + 1, t0 + dt.timedelta(seconds=n), *[r[c] for c in ORDER_COLUMNS], n))
    for c in range(200):
        rows.append(("f2.csv", 1, t0 + dt.timedelta(hours=1), *[house[c2] for c2 in ORDER_COLUMNS], 1000 + c))
    for k in range(100):
        rows.append(("f3.csv", k + 1, t0 + dt.timedelta(hours=2, seconds=k), *[house[c2] for c2 in ORDER_COLUMNS], 2000 + k))
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def test_duplicates_on_hot_key(hot, codes):
    flagged = flag_orders(hot, codes, ORDER)
    dups = flagged.where("_duplicate")
    assert dups.count() == 299
    first = flagged.where(~F.col("_duplicate") & (F.col("customer_id") == "CUST0000001")).collect()
    assert len(first) == 1 and first[0]["source_file"] == "f2.csv"


def test_keep_first_and_marks(hot):
    key = ["order_id", "customer_id", "order_date"]
    kept = keep_first(hot, key, ORDER)
    assert kept.count() == 601
    marks = mark_firsts(hot, {"a": key, "b": ["customer_id"]}, ORDER)
    assert marks.where("a").count() == 601 and marks.where("b").count() == 601
    assert marks.count() == 900


def test_clean_table_on_hot_key(hot, codes):
    clean = R.clean_table(hot, codes, ORDER)
    assert clean.where(F.col("customer_id") == "CUST0000001").count() == 1
    assert clean.count() == 601


def test_orphans_on_hot_key(spark, hot):
    master = spark.createDataFrame([(f"CUST{1000 + 1000 + n:07d}",) for n in range(600)], "customer_id string")
    assert orphans(hot, master, "customer_id").count() == 300

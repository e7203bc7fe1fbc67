"""Files delivered again: the stored clean orders end equal to a clean table of
all last deliveries."""

import random

from pyspark.sql import functions as F

from rowsift.operators.remediate import clean_table
from rowsift.sources.batches import Batches
from rowsift.streaming.redelivery import clean_orders, deliver
from tests.orders import ORDER, SCHEMA, order, table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "source_file string")


def test_deliveries_equal_clean_table(spark, codes, tmp_path):
    """Few keys in four files, so that files often decide each other's orders."""
    rng, target = random.Random(4), str(tmp_path / "orders")
    current = {}
    for names in (["a", "b", "c", "d"], ["b"], ["a", "d"], ["c"]):
        for name in names:
            made = [order(rng.randrange(12), unit_price=rng.choice(["5.00", "-5.00", "6.00", None]), customer_id=rng.choice(["C1", "C1", None]))
                    for _ in range(rng.choice([3, 10]))]
            current[name] = table(spark, made, 0).withColumn("source_file", F.lit(name))
        new = spark.createDataFrame([r for n in names for r in current[n].collect()], SCHEMA)
        got = deliver(new, files(spark, *names), codes, target, order=ORDER)
        everything = spark.createDataFrame([r for df in current.values() for r in df.collect()], SCHEMA)
        assert rows(got) == rows(clean_table(everything, codes, ORDER)) != []


def test_withdrawn_and_unchanged_files(spark, codes, tmp_path):
    target = str(tmp_path / "orders")
    first = table(spark, [order(1, unit_price="-1"), order(2)], 0).withColumn("source_file", F.lit("a"))
    second = table(spark, [order(1), order(3)], 0).withColumn("source_file", F.lit("b"))
    ids = lambda df: sorted(r["order_id"][-1] for r in df.collect())
    assert ids(deliver(first.union(second), files(spark, "a", "b"), codes, target, order=ORDER)) == ["2", "3"]
    deliver(second, files(spark, "b"), codes, target, order=ORDER)
    assert Batches(spark, target).last() == 0  # delivered unchanged
    # Without file a, the bad first row of order 1 is gone and its second one counts.
    assert ids(deliver(first.limit(0), files(spark, "a"), codes, target, order=ORDER)) == ["1", "3"]
    # A run that stopped before its end changes nothing.
    Batches(spark, target).write(2, "keys", second.select("order_id", "customer_id", "order_date", F.lit(2).alias("delivery")))
    assert ids(clean_orders(spark, target)) == ["1", "3"]


def test_only_changed_keys_are_decided(spark, codes, tmp_path):
    """A corrected file decides the orders that it changes, adds or withdraws."""
    target = str(tmp_path / "orders")
    lines = lambda *made: table(spark, list(made), 0).withColumn("source_file", F.lit("a"))
    deliver(lines(order(1), order(2), order(3), order(4, email=None)), files(spark, "a"), codes, target, order=ORDER)
    got = deliver(lines(order(1), order(2, unit_price="7"), order(5), order(4, email=None)), files(spark, "a"), codes, target, order=ORDER)
    decided = Batches(spark, target).read("keys").where("delivery = 1")
    assert sorted(r["order_id"][-1] for r in decided.collect()) == ["2", "3", "5"]
    assert sorted((r["order_id"][-1], r["unit_price"]) for r in got.collect()) == [("1", 11.0), ("2", 7.0), ("4", 14.0), ("5", 15.0)]

"""Lookups and referential checks, with expected values written by hand."""

from pyspark.sql import functions as F

from rowsift.operators import integrity
from rowsift.operators.lookup import map_column, member_column


def test_lookups(spark):
    rows = spark.createDataFrame([(1, "ON"), (2, "XX"), (3, None), (4, "ON")], "id int, p string")
    codes = spark.createDataFrame([("ON", "Ontario"), ("QC", "Quebec")], "alias string, name string")
    assert sorted(map(tuple, map_column(rows, F.col("p"), codes, "std").collect())) == [
        (1, "ON", "Ontario"), (2, "XX", None), (3, None, None), (4, "ON", "Ontario")]
    assert [r["known"] for r in member_column(rows, F.col("p"), codes, "known").orderBy("id").collect()] == [True, False, False, True]


def test_orphans(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "b"), (5, "A")], "id int, c string")
    known = spark.createDataFrame([("a",), ("a",), (None,)], "c string")
    assert sorted(r["id"] for r in integrity.orphans(rows, known, "c").collect()) == [2, 4, 5]

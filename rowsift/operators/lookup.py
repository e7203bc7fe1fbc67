"""Lookups against dimension tables.

A lookup is a left join on the dimension's unique key. Spark sends a dimension
it has measured to be small to the rows, so they are not shuffled for it, and
splits frequent keys where it is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_column(df: DataFrame, key: Column, mapping: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = the second column of ``mapping`` whose first column equals
    ``key`` (first column unique), else NULL."""
    k, v = mapping.columns[:2]
    right = mapping.select(F.col(k).alias("_lk"), F.col(v).alias(out))
    return df.withColumn("_lk", key).join(right, on="_lk", how="left").drop("_lk")


def member_column(df: DataFrame, key: Column, values: DataFrame, out: str) -> DataFrame:
    """Add boolean ``out``: ``key`` equals a value of the single-column
    ``values`` (false for NULL keys)."""
    members = values.select(F.col(values.columns[0]).alias("_key"), F.lit(True).alias("_is")).distinct()
    found = map_column(df, key, members, out)
    return found.withColumn(out, F.coalesce(F.col(out), F.lit(False)))

"""Duplicate detection beyond the rule sets' key check: whole-row copies,
keys repeated with different contents, and near duplicates that only agree
after normalising formatting. All are grouped aggregates, which Spark
combines map-side, so a heavily repeated key costs one row per map task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(columns: Sequence[str]) -> Column:
    """A struct of every column; equal structs are equal rows, NULL equal to NULL."""
    return F.struct(*[F.col(c) for c in columns])


def exact_copies(df: DataFrame, columns: Sequence[str], show: Sequence[str], count: str = "copies") -> DataFrame:
    """Groups of rows equal in every column, with more than one row."""
    return (df.groupBy(*columns).agg(F.count("*").alias(count))
              .where(F.col(count) > 1).select(*show, count))


def key_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with how many distinct whole rows
    (versions) they show. Keys are counted first: whole rows are compared only
    where a key is repeated, and as long as the repeated keys are few enough
    for Spark to broadcast them, no other row is shuffled."""
    repeated = df.groupBy(*keys).agg(F.count("*").alias("occurrences")).where("occurrences > 1")
    wanted = repeated.select("occurrences", *[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (df.join(wanted, same).groupBy(*keys)
              .agg(F.first("occurrences").alias("occurrences"), F.count_distinct(whole_row(df.columns)).alias("versions")))


def near_duplicates(df: DataFrame, normalized: dict[str, Column], raw_key: Sequence[str]) -> DataFrame:
    """Normalised keys whose rows show more than one distinct raw key."""
    return (df.groupBy(*[c.alias(n) for n, c in normalized.items()])
              .agg(F.count("*").alias("rows"), F.count_distinct(whole_row(raw_key)).alias("raw_variants"))
              .where(F.col("raw_variants") > 1))

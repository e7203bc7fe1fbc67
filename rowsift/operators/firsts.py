"""Keep-first selection without a window over the group.

A window partitioned by a duplicate key sends every row of a key to one task,
and one key (a house account, an all-NULL key, a file loaded many times) may
hold a large share of a table. Instead, the earliest row of each key is found
with ``min`` over a struct of the ordering columns, a partial aggregate that
combines map-side, so a hot key costs one row per map task. Where only the
first rows are wanted, the struct carries their other columns along. Where all
rows are marked, the winners are matched back to them on the ordering columns,
which are unique per row, so that join has no hot key either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The ordering values of the first row of each ``keys`` group. Grouping
    treats NULL keys as equal."""
    return (df.groupBy(*keys)
              .agg(F.min(F.struct(*order)).alias("_first"))
              .select(*[F.col(f"_first.{c}").alias(c) for c in order]))


def mark_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "_is_first") -> DataFrame:
    """Add boolean ``out``: true on exactly one row per ``keys`` group, the
    earliest by ``order``. ``order`` must be non-NULL and unique per row."""
    winners = first_rows(df, keys, order).withColumn(out, F.lit(True))
    return (df.join(winners, on=list(order), how="left")
              .withColumn(out, F.coalesce(F.col(out), F.lit(False))))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Only the first row of each ``keys`` group, in one shuffle. Nothing is
    kept of a group whose first row has a NULL among its ``order`` values."""
    others = [c for c in df.columns if c not in order]
    return (df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys])
              .agg(F.min(F.struct(*order, *others)).alias("_first"))
              .select("_first.*").na.drop(subset=list(order)).select(*df.columns))


def mark_firsts(df: DataFrame, marks: dict[str, Sequence[str]], order: Sequence[str]) -> DataFrame:
    """Several keep-first marks at once: for each ``out -> keys``, add a
    boolean ``out`` true on the first row of each ``keys`` group. The winners
    of all groupings are matched back in a single join, so the rows are
    shuffled once however many marks are asked for."""
    winners = None
    for out, keys in marks.items():
        w = first_rows(df, keys, order).select(*order, *[F.lit(o == out).alias(o) for o in marks])
        winners = w if winners is None else winners.unionByName(w)
    winners = winners.groupBy(*order).agg(*[F.max(o).alias(o) for o in marks])
    joined = df.join(winners, on=list(order), how="left")
    return joined.withColumns({o: F.coalesce(F.col(o), F.lit(False)) for o in marks})

"""Column profiles: value frequencies, histograms, box-plot statistics,
lateness, and cheap approximate profiles for very large tables.

Statistics that a later step needs (minimum, maximum, quantiles) are one-row
aggregates joined back by broadcast, or exact quantiles from
``operators.quantiles`` passed as literals, so no step gathers values in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsift.operators.lookup import member_column
from rowsift.operators.quantiles import exact_quantiles


def top_values(df: DataFrame, col: str, canonical: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` (ties by value),
    each marked canonical or not. Counting runs first, so the canonical test
    touches at most ``k`` rows."""
    top = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("rows"))
             .orderBy(F.desc("rows"), col).limit(k))
    return member_column(top, F.col(col), canonical, "is_canonical").orderBy(F.desc("rows"), col)


def histogram(df: DataFrame, value: Column, bins: int = 50, lo_excl: float = 0.0, hi_excl: float = 2000.0) -> DataFrame:
    """Equal-width bins between the observed minimum and maximum of the values
    strictly inside (lo_excl, hi_excl); the last bin is closed and empty bins
    count 0. No rows when no value qualifies."""
    v = df.select(value.alias("v")).where((F.col("v") > lo_excl) & (F.col("v") < hi_excl))
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("n")).where(F.col("n") > 0)
    width = F.col("hi") - F.col("lo")
    binned = (v.crossJoin(F.broadcast(stats))
               .select(F.when(width == 0, F.lit(0))
                        .otherwise(F.least(F.floor(F.lit(float(bins)) * (F.col("v") - F.col("lo")) / width).cast("int"),
                                           F.lit(bins - 1))).alias("bin"))
               .groupBy("bin").agg(F.count("*").alias("rows")))
    frame = F.broadcast(df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(stats))
    return (frame.join(binned, "bin", "left")
                 .select("bin",
                         (F.col("lo") + F.col("bin") * width / bins).alias("bin_start"),
                         (F.col("lo") + (F.col("bin") + 1) * width / bins).alias("bin_end"),
                         F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def box_stats(df: DataFrame, value: Column, whisker: float = 1.5) -> DataFrame:
    """Quartiles (exact, linear interpolation), whiskers at the furthest
    values within ``whisker`` x IQR, and the count beyond them, for the
    positive values. No row when there is none."""
    v = df.select(value.alias("v")).where(F.col("v") > 0)
    qs = exact_quantiles(v, "v", [0.25, 0.5, 0.75])
    if qs is None:
        return v.where(F.lit(False)).select(
            *[F.lit(None).cast(t).alias(c) for c, t in [("n", "long"), ("q1", "double"), ("median", "double"),
                                                         ("q3", "double"), ("iqr", "double"),
                                                         ("lower_whisker", "double"), ("upper_whisker", "double"),
                                                         ("outliers", "long")]])
    q1, med, q3 = qs
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - whisker * iqr, q3 + whisker * iqr
    # No value lies between a fence and its whisker, so beyond the whiskers
    # is beyond the fences.
    out = v.agg(F.count("*").alias("n"),
                F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
                F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
                F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("outliers"))
    return out.select("n", F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
                      F.lit(iqr).alias("iqr"), "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("long").alias("outliers"))


def lag_profile(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Rows per whole-day lag from ``start`` to ``end`` (both dates) with the
    cumulative share. The running sum runs over the distinct lag values only,
    after the rows are counted."""
    lags = (df.select(F.datediff(end, start).cast("long").alias("lag_days")).where(F.col("lag_days").isNotNull())
              .groupBy("lag_days").agg(F.count("*").alias("rows")))
    running = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (lags.withColumn("cumulative_share",
                            F.sum("rows").over(running).cast("double") / F.sum("rows").over(everything).cast("double")))


def approx_quantiles(df: DataFrame, value: Column, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles with rank error at most 1/accuracy of the count, one pass."""
    v = df.select(value.alias("v")).where(F.col("v").isNotNull())
    return (v.agg(F.percentile_approx("v", list(probs), accuracy).alias("qs"))
             .where(F.col("qs").isNotNull())
             .select(F.posexplode("qs").alias("i", "value")))


def approx_distinct_profile(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """Exact NULL counts and HLL distinct estimates for each column in one
    pass. With 2^14 buckets the relative error is under 1%, and small
    cardinalities are counted exactly. The sketch leaves out empty text, so
    every value is counted with a character in front."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_k)), F.lit(0))
                     .cast("long").alias(f"d{i}"))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                     F.col(f"d{i}").alias("approx_distinct")) for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))

"""Price anomaly model: learn the typical price range of each product from
history, then score every order's price.

The model is robust statistics: the quartiles of a product's prices, from
``percentile_approx``, a bounded-memory sketch that Spark merges across
partitions, so a product with a huge share of the orders costs no more than
any other. They are blended with the quartiles of its category, and these with
those of all products, each counting as ``PRIOR_ROWS`` further orders: a
product sold often is judged by its own prices, a new one mostly by its
category's. A price is anomalous when it is not positive or lies outside the
far-out fences [q1 - k x IQR, q3 + k x IQR].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_ROWS = 20
K = 3.0
QUARTILES = ("q1", "median", "q3")


def fit(history: DataFrame, price: str, groups: Sequence[str] = ("category", "product_name"),
        prior_rows: int = PRIOR_ROWS, accuracy: int = 1000) -> DataFrame:
    """The typical prices of every group of ``groups``, widest first: one row
    per group with its positive prices counted as ``n`` and its blended
    quartiles. One more row, marked ``everything``, is for groups not seen."""
    positive = F.when(F.col(price) > 0, F.col(price))

    def own(keys: Sequence[str]) -> DataFrame:
        found = history.groupBy(*keys).agg(F.count(positive).alias("n"), F.percentile_approx(positive, [0.25, 0.5, 0.75], accuracy).alias("q"))
        return found.select(*keys, "n", *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(QUARTILES)])

    overall = model = own([])
    for depth in range(1, len(groups) + 1):
        keys = list(groups[:depth])
        wider = model.select(*[F.col(k).alias(f"_{k}") for k in keys[:-1]], *[F.col(q).alias(f"_{q}") for q in QUARTILES])
        narrow = own(keys)
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
        joined = narrow.join(wider, same) if same else narrow.crossJoin(F.broadcast(wider))
        blend = lambda q: (F.col("n") * F.coalesce(F.col(q), F.lit(0.0)) + prior_rows * F.col(f"_{q}")) / (F.col("n") + prior_rows)
        model = joined.select(*keys, "n", *[blend(q).alias(q) for q in QUARTILES])
    unseen = overall.select(*[F.lit(None).cast(history.schema[k].dataType).alias(k) for k in groups], "n", *QUARTILES)
    return model.withColumn("everything", F.lit(False)).union(unseen.withColumn("everything", F.lit(True)))


def score(df: DataFrame, price: str, model: DataFrame, groups: Sequence[str] = ("category", "product_name"), k: float = K) -> DataFrame:
    """Add how many orders the product's model has seen, expected_price (typical
    median), low and high fences, a robust z-score and ``anomalous``, which is
    NULL only where the price is, or where no price was ever positive."""
    names = ["n", *QUARTILES]
    seen = model.where("not everything").select(*[F.col(g).alias(f"_{g}") for g in groups], *[F.col(c).alias(f"_own_{c}") for c in names])
    rest = model.where("everything").select(*[F.col(c).alias(f"_all_{c}") for c in names])
    scored = df.join(seen, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups], "left").crossJoin(F.broadcast(rest))
    q1, median, q3 = (F.coalesce(f"_own_{q}", f"_all_{q}") for q in QUARTILES)
    iqr, p = q3 - q1, F.col(price)
    low, high = q1 - k * iqr, q3 + k * iqr
    verdict: Column = F.when(p <= 0, True).otherwise((p < low) | (p > high))
    return scored.select(*df.columns, F.coalesce("_own_n", F.lit(0)).alias("model_rows"), median.alias("expected_price"), low.alias("low"), high.alias("high"),
                         F.try_divide(p - median, iqr / 1.349).alias("z"), F.when(p.isNotNull(), verdict).alias("anomalous"))

"""The price anomaly model, learned on training orders, catches faults
injected into held-out orders and leaves their clean prices alone."""

import numpy as np
from pyspark.sql import functions as F

from rowsift.operators import anomaly
from rowsift.operators.faults import inject_price_faults


def test_held_out_accuracy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(20_000):
        product = int(rng.integers(0, 40))
        base = 20 + 10 * product
        rows.append((f"f{i % 50}", i, f"Cat{product % 5}", f"Cat{product % 5} Item {product:03d}",
                     f"{rng.uniform(0.8 * base, 1.2 * base):.2f}"))
    df = spark.createDataFrame(rows, "source_file string, line_no long, category string, product_name string, unit_price string")
    df = df.withColumn("held_out", F.col("line_no") % 5 == 0)
    train = df.where(~F.col("held_out")).withColumn("p", F.col("unit_price").cast("double"))
    test = inject_price_faults(df.where("held_out"), 11, negative_rate=0.05, huge_rate=0.05) \
        .withColumn("p", F.col("unit_price").cast("double"))
    scored = anomaly.score(test, "p", anomaly.fit(train, "p"))
    faulty = scored.where(F.col("price_fault").isNotNull())
    clean = scored.where(F.col("price_fault").isNull())
    assert faulty.count() > 200
    assert faulty.where("anomalous").count() == faulty.count()
    assert clean.where("anomalous").count() <= 0.01 * clean.count()


def test_rare_products_and_categories_get_verdicts(spark):
    """A wild price stands out however few orders its product and category have."""
    # Made-up prices: one common category, one of five orders, one unseen product.
    rows = [("Common", f"Item {i % 7}", 20.0 + i % 13) for i in range(500)]
    rare = [("Rare", f"Rare {i}", price) for i, price in enumerate([21.0, 25.0, 24.0, 90_000.0, 30.0])]
    odd = [("Rare", None, 22.0), (None, None, 23.0), ("Common", "Item 1", None), ("Common", "Free", -1.0)]
    schema = "category string, product_name string, price double"
    history = spark.createDataFrame(rows + rare + odd, schema)
    model = anomaly.fit(history, "price")
    scored = anomaly.score(history.union(spark.createDataFrame([("New", "New", 22.0), ("New", "New", 9_000.0)], schema)), "price", model).collect()
    assert len(scored) == len(rows + rare + odd) + 2
    assert all((r["anomalous"] is None) == (r["price"] is None) for r in scored)
    assert sorted(r["price"] for r in scored if r["anomalous"]) == [-1.0, 9_000.0, 90_000.0]

"""Fault injectors: reproducible under any partitioning, copies treated
alike, rates met, and only the intended cells changed."""

import pytest
from pyspark.sql import functions as F

from rowsift.operators import faults as FI
from rowsift.sources.tables import RAW_COLUMNS, read_raw_orders
from tests.compare import data_dir

INJECTORS = {
    "nulls": (lambda df, c: FI.inject_nulls(df, 7), "nulled_column"),
    "duplicates": (lambda df, c: FI.inject_duplicates(df, 7), "injected"),
    "bad_values": (lambda df, c: FI.inject_bad_values(df, 7), "injected_columns"),
    "variants": (lambda df, c: FI.inject_province_variants(df, c, 7), "injected"),
    "prices": (lambda df, c: FI.inject_price_faults(df, 7), "price_fault"),
    "dates": (lambda df, c: FI.inject_date_shifts(df, 7), "date_fault"),
    "affixes": (lambda df, c: FI.inject_affixes(df, 7), "injected_columns"),
    "orphans": (lambda df, c: FI.inject_orphan_customers(df, 7), "injected"),
    "shuffle": (lambda df, c: FI.shuffle_rows(df, 7), "shuffle_key"),
}


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_orders(spark, data_dir("sf0.1"), position=False).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", list(INJECTORS))
def test_same_output_on_any_partitioning(spark, raw, codes, name):
    fn, _ = INJECTORS[name]
    small = raw.limit(3000).cache()
    assert rows(fn(small.repartition(7), codes)) == rows(fn(small.coalesce(1), codes))


@pytest.mark.parametrize("name,column,rate,tol", [
    ("nulls", "email", 0.03, 0.003), ("nulls", "phone", 0.026, 0.003), ("nulls", "province", 0.014, 0.003),
    ("nulls", "customer_id", 0.01, 0.003), ("bad_values", "email", 0.04, 0.003),
    ("bad_values", "phone", 0.036, 0.003), ("bad_values", "quantity", 0.01, 0.003),
    ("bad_values", "discount_pct", 0.014, 0.003), ("prices", "HUGE", 0.006, 0.003),
    ("affixes", "customer_name", 0.03, 0.003), ("orphans", True, 0.018, 0.003),
])
def test_rates(raw, codes, name, column, rate, tol):
    fn, marker = INJECTORS[name]
    out = fn(raw, codes)
    n = out.count()
    if isinstance(column, bool):
        hits = out.where(F.col(marker)).count()
    elif marker == "injected_columns":
        hits = out.where(F.array_contains(F.split(marker, r"\|"), column)).count()
    elif marker == "price_fault":
        hits = out.where(F.col(marker) == column).count()
    else:
        hits = out.where(F.col(marker) == column).count()
    if name == "affixes":
        n = out.where(F.col("customer_name").isNotNull()).count()
    assert abs(hits / n - rate) <= tol


def test_duplicates_are_exact_copies(raw):
    out = FI.inject_duplicates(raw, 7)
    copies = out.where("injected").drop("injected")
    assert copies.count() > 0
    assert copies.select(*RAW_COLUMNS).subtract(raw).count() == 0
    assert abs(copies.count() / raw.count() / 2 - 0.015) <= 0.003


def test_only_hit_cells_change(raw, codes):
    out = FI.inject_price_faults(raw, 7)
    changed = out.join(raw.withColumnRenamed("unit_price", "_old"), ["source_file", "line_no", "ingested_at"]) \
                 .where(~F.col("unit_price").eqNullSafe(F.col("_old")))
    assert changed.where(F.col("price_fault").isNull()).count() == 0
    neg = out.where(F.col("price_fault") == "NEGATIVE").select(F.col("unit_price").cast("double").alias("p"))
    assert neg.agg(F.min("p"), F.max("p")).first() >= (-500.0, -1.0)
    assert neg.where(~F.col("p").between(-500, -1)).count() == 0


def test_variants_are_known_aliases(raw, codes):
    out = FI.inject_province_variants(raw, codes, 7).where("injected")
    aliases = {r["alias"] for r in codes.where("in_row_rules AND alias <> canonical").collect()}
    assert {r["province"] for r in out.select("province").distinct().collect()} <= aliases


def test_every_surviving_fault_is_caught(spark, codes):
    """Faults that later ones overwrite are not held against the rules."""
    from rowsift.operators.validation import flag_orders
    from rowsift.plans.faults import rule_recall
    from rowsift.sources.tables import ARRIVAL_TOTAL
    flagged = flag_orders(read_raw_orders(spark, data_dir("sf0.01")), codes, ARRIVAL_TOTAL)
    found = {r["fault"]: r for r in rule_recall(flagged.where("_issues = ''").select(*RAW_COLUMNS), codes).collect()}
    assert {name for name, code in FI.FAULT_CODES if code} == {name for name, r in found.items() if r["recall"] == 1.0}
    assert min(r["injected_rows"] for r in found.values()) > 0

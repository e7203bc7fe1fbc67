"""Remediation for both rule sets.

Row-flagging: drop duplicates, set aside rows with a bad price or bad dates
(quarantine), and repair the rest (standard province, stripped name, whole
quantity). Audit: keep the first row per order key, keep it only if valid,
and normalise text and numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.functions.parsing import (ascii_lower, first_digits, leading_integer, leading_number,
                                       num, strict_date, strip, trim_spaces)
from rowsift.operators.firsts import keep_first
from rowsift.operators.lookup import map_column
from rowsift.operators.rules import has_code
from rowsift.functions.numbers import half_up_pct
from rowsift.operators.validation import alias_table
from rowsift.sources.tables import ORDER_COLUMNS


def quarantined(flagged: DataFrame, codes: Sequence[str] = P.QUARANTINE_CODES) -> Column:
    """A non-duplicate row carrying any of the quarantine codes."""
    hit = F.lit(False)
    for c in codes:
        hit = hit | has_code("_issues", c)
    return ~F.col("_duplicate") & hit


def kept(flagged: DataFrame) -> Column:
    return ~F.col("_duplicate") & ~quarantined(flagged)


def quarantined_rows(flagged: DataFrame, ids: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Rows set aside for review, with their flags and shadow values."""
    return flagged.where(quarantined(flagged)).select(
        *ids, "_issues", "_severity", *P.SHADOW_COLUMNS, "order_id", "customer_id")


def repairs() -> dict[str, Column]:
    """The repaired columns of a flagged row: province standardised where
    possible, name stripped, quantity as its first run of digits."""
    return {
        "province": F.coalesce(F.col("_province_std"), F.col("province")),
        "customer_name": strip("customer_name"),
        "quantity": first_digits("quantity"),
    }


def remediated_rows(flagged: DataFrame, ids: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Kept rows, repaired. Other values unchanged."""
    return flagged.where(kept(flagged)).withColumns(repairs()).select(*ids, *ORDER_COLUMNS)


def audit_trail(flagged: DataFrame, ids: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """What remediation does to ``flagged`` rows: one row per removed row, with
    the ``reason`` (issue codes), and one per changed cell of a kept row, with
    its ``column_name``, ``old_value`` and ``new_value``."""
    reasons = F.concat_ws("|", *[F.when(has_code("_issues", c), c) for c in P.QUARANTINE_CODES])
    nothing = F.lit(None).cast("string")
    entry = lambda *values: F.struct(*[v.alias(n) for v, n in zip(values, ("action", "column_name", "old_value", "new_value", "reason"))])
    removed = entry(F.lit("removed"), nothing, nothing, nothing, F.when(F.col("_duplicate"), "DUPLICATE").otherwise(reasons))
    cells = [(c, F.col(c), new.cast("string")) for c, new in repairs().items()]
    changed = [F.when(~old.eqNullSafe(new), entry(F.lit("changed"), F.lit(c), old, new, nothing)) for c, old, new in cells]
    entries = F.when(kept(flagged), F.array_compact(F.array(*changed))).otherwise(F.array(removed))
    return flagged.select(*ids, F.inline(entries))


def remediation_summary(flagged: DataFrame) -> DataFrame:
    """One row: rows in, after deduplication, quarantined and kept, with the
    retention percentage (half to even). Kept and quarantined are counted
    with the predicates that split them, so the numbers always add up."""
    from rowsift.operators.reports import score
    agg = flagged.agg(F.count("*").alias("total_rows"),
                      F.count_if(~F.col("_duplicate")).alias("deduplicated_rows"),
                      F.count_if(quarantined(flagged)).alias("quarantined_rows"),
                      F.count_if(kept(flagged)).alias("kept_rows"))
    return agg.withColumn("retention_pct", score(F.col("kept_rows"), F.col("total_rows")))


def before_after(flagged: DataFrame) -> DataFrame:
    """Five quality measures before and after remediation, both measured, in
    one aggregate: what remediation leaves is the kept rows with their repairs."""
    stays, fixed = kept(flagged), repairs()
    repaired = {c: fixed.get(c, F.col(c)) for c in P.REQUIRED_COLUMNS + P.DUPLICATE_KEY}
    price, od, sd = num("unit_price"), strict_date("order_date"), strict_date("ship_date")
    count = lambda conditions: sum(map(F.count_if, conditions), F.lit(0))
    both = flagged.agg(
        F.count("*").alias("b0"), count(F.col(c).isNull() for c in P.REQUIRED_COLUMNS).alias("b1"),
        F.count_if(has_code("_issues", "DUPLICATE")).alias("b2"),
        F.count_if(has_code("_issues", "INVALID_PRICE")).alias("b3"),
        count(has_code("_issues", code) for code in ("FUTURE_DATE", "SHIP_BEFORE_ORDER")).alias("b4"),
        F.count_if(stays).alias("a0"), count(stays & repaired[c].isNull() for c in P.REQUIRED_COLUMNS).alias("a1"),
        F.count_distinct(F.when(stays, F.struct(*[repaired[c].cast("string") for c in P.DUPLICATE_KEY]))).alias("_keys"),
        F.count_if(stays & (price <= 0)).alias("a3"), count((stays & (od > F.lit(P.CUTOFF)), stays & (sd < od))).alias("a4"))
    both = both.withColumn("a2", F.col("a0") - F.col("_keys"))
    names = ["Total Records", "Missing Values", "Duplicates", "Invalid Prices", "Date Errors"]
    rows = [F.struct(F.lit(m).alias("metric"), F.col(f"b{i}").cast("long").alias("before"),
                     F.col(f"a{i}").cast("long").alias("after")) for i, m in enumerate(names)]
    return both.select(F.inline(F.array(*rows)))


def audit_valid(cutoff: str = P.CUTOFF_TEXT) -> Column:
    """The audit's validity test for a first row of a key."""
    od = strict_date("order_date")
    return (F.coalesce(leading_number("unit_price") > 0, F.lit(False))
            & F.coalesce(leading_number("quantity") > 0, F.lit(False))
            & F.coalesce(od <= F.lit(cutoff).cast("date"), F.lit(False))
            & (F.col("ship_date").isNull() | F.coalesce(F.col("ship_date") >= F.col("order_date"), F.lit(False)))
            & F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())


def repaired_numbers() -> dict[str, Column]:
    """Quantity, price and discount of an order as the clean table holds them."""
    disc = leading_number("discount_pct")
    return {"quantity": F.abs(leading_integer("quantity")), "unit_price": F.abs(leading_number("unit_price")),
            "discount_pct": F.when(disc.between(0, 100), disc).otherwise(F.lit(0.0))}


def audit_repair(df: DataFrame, codes: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """The audit's cleaning of text and numbers; drops ``revenue`` and keeps
    the columns ``ids`` beside the order's own."""
    df = map_column(df, F.col("province"), alias_table(codes, "in_audit"), "_audit_province")
    return df.withColumns({
        "customer_name": trim_spaces("customer_name"),
        "email": ascii_lower(trim_spaces("email")),
        "province": F.coalesce(F.col("_audit_province"), F.col("province")),
        **repaired_numbers(),
    }).select(*ids, *[c for c in ORDER_COLUMNS if c != "revenue"])


def clean_table(df: DataFrame, codes: DataFrame, order: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """First row per (order_id, customer_id, order_date) in ``order``, kept
    only if valid, then repaired. A key whose first row is invalid yields
    nothing, even if a later row is valid."""
    wanted = dict.fromkeys([*order, *ids, *[c for c in ORDER_COLUMNS if c != "revenue"]])
    firsts = keep_first(df.select(*wanted), P.CLEAN_KEY, order)
    return audit_repair(firsts.where(audit_valid()), codes, ids)


def verify_clean(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """clean_records, retention against the raw row count (half up, one
    place) and total revenue from the clean table's own values."""
    n = raw.agg(F.count("*").alias("_raw"))
    rev = F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("discount_pct") / 100.0)
    agg = clean.agg(F.count("*").alias("clean_records"), F.sum(rev).alias("total_revenue"))
    return agg.crossJoin(n).select(
        "clean_records",
        half_up_pct(F.col("clean_records"), F.col("_raw"), 1).alias("retention_pct"),
        F.col("total_revenue").cast("double").alias("total_revenue"))

"""Fault injection: corrupt a table reproducibly so that rules can be tested.

Every injector keeps all input rows and adds one column saying what it did.
Hits are decided per row by ``functions.selectors`` from the row key, the
seed and the fault name, so an injector is a single pass with no shuffle, and
its output does not depend on partitioning. Rates are shares of rows, met within sampling error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.functions.parsing import ISO_DAY
from rowsift.functions.selectors import integer_between, pick, shuffle_key, uniform
from rowsift.operators.lookup import map_column

KEY = ("source_file", "line_no")

# Default out-of-range discounts for inject_bad_values.
BAD_DISCOUNTS = ["-10", "101", "150", "999", "-5"]
# Provinces whose names get aliases and misspellings.
VARIANT_PROVINCES = ["Ontario", "Quebec", "British Columbia", "Alberta"]


def _options(values: Sequence[str | Column]) -> Column:
    return F.array(*[v if isinstance(v, Column) else F.lit(v) for v in values])


def malformed_emails() -> list[Column]:
    """Ways to break a row's own email; a missing one becomes text without @."""
    email = F.coalesce("email", F.lit("missing"))
    return [F.replace(email, F.lit("@"), F.lit("")), F.concat(F.substring_index(email, "@", 1), F.lit("@")),
            F.concat(F.lit(" "), F.replace(email, F.lit("@"), F.lit(" ")))]


def malformed_phones() -> list[Column]:
    """Ways to break a row's own phone number: cut, doubled or spelt out."""
    phone = F.coalesce("phone", F.lit("missing"))
    return [F.substring(phone, 1, 6), F.concat(phone, phone), F.concat(F.lit("call "), phone)]


def inject_nulls(df: DataFrame, seed: int, rates: dict[str, float] | None = None,
                 key: Sequence[str] = KEY) -> DataFrame:
    """Set one column to NULL on disjoint row sets: each row draws one
    uniform value and the rates are consecutive bands of [0, 1)."""
    rates = rates or {"email": 0.03, "phone": 0.026, "province": 0.014, "customer_id": 0.01}
    u = uniform(seed, "nulls", key)
    chosen = F.lit(None).cast("string")
    for (col, lo), rate in _bands(rates):
        chosen = F.when((u >= lo) & (u < lo + rate), F.lit(col)).otherwise(chosen)
    out = df.withColumn("nulled_column", chosen)
    return out.withColumns({c: F.when(F.col("nulled_column") == c, F.lit(None).cast("string")).otherwise(F.col(c))
                            for c in rates})


def _bands(rates: dict[str, float]):
    lo = 0.0
    for col, rate in rates.items():
        yield (col, lo), rate
        lo += rate


def inject_duplicates(df: DataFrame, seed: int, rate: float = 0.015, samples: int = 2,
                      key: Sequence[str] = KEY, copy_column: str | None = None) -> DataFrame:
    """Append, for each of ``samples`` independent samples, one exact copy of
    every sampled row; originals carry ``injected`` false. With
    ``copy_column``, also number the copies by sample (0 for originals)."""
    number = copy_column or "_copy_number"
    hits = [F.when(uniform(seed, f"duplicate{s}", key) < rate, s) for s in range(1, samples + 1)]
    out = df.select("*", F.explode(F.array_compact(F.array(F.lit(0), *hits))).alias(number))
    out = out.select(*df.columns, (F.col(number) > 0).alias("injected"), number)
    return out if copy_column else out.drop(number)


def inject_bad_values(df: DataFrame, seed: int, specs: dict[str, tuple[float, Sequence[str | Column]]] | None = None,
                      key: Sequence[str] = KEY) -> DataFrame:
    """Overwrite cells with values from per-column lists, independently per
    column; ``injected_columns`` names the hit columns in ``specs`` order."""
    specs = specs or {"email": (0.04, malformed_emails()), "phone": (0.036, malformed_phones()),
                      "quantity": (0.01, ["0"]), "discount_pct": (0.014, BAD_DISCOUNTS)}
    hits = {c: uniform(seed, f"bad_{c}", key) < rate for c, (rate, _) in specs.items()}
    out = df.withColumns({f"_hit_{c}": h for c, h in hits.items()})
    out = out.withColumns({c: F.when(F.col(f"_hit_{c}"), pick(_options(vals), seed, f"bad_{c}_value", key))
                               .otherwise(F.col(c)) for c, (_, vals) in specs.items()})
    names = F.array_compact(F.array(*[F.when(F.col(f"_hit_{c}"), F.lit(c)) for c in specs]))
    return out.withColumn("injected_columns", F.array_join(names, "|")).drop(*[f"_hit_{c}" for c in specs])


def inject_province_variants(df: DataFrame, codes: DataFrame, seed: int, rate: float = 0.12,
                             key: Sequence[str] = KEY, provinces: Sequence[str] = VARIANT_PROVINCES) -> DataFrame:
    """On picked rows whose province is one of ``provinces``, replace it with
    one of its known aliases and misspellings."""
    known = (codes.where(F.col("in_row_rules") & (F.col("alias") != F.col("canonical")) & F.col("canonical").isin(list(provinces)))
                  .groupBy("canonical").agg(F.array_sort(F.collect_list("alias")).alias("aliases")))
    out = map_column(df, F.col("province"), known, "_aliases")
    hit = (uniform(seed, "province", key) < rate) & F.col("_aliases").isNotNull()
    out = out.withColumn("injected", F.coalesce(hit, F.lit(False)))
    return out.withColumn("province", F.when(F.col("injected"), pick(F.col("_aliases"), seed, "province_value", key))
                                       .otherwise(F.col("province"))).drop("_aliases")


def _money(cents: Column, negative: bool = False) -> Column:
    return F.format_string(("-" if negative else "") + "%d.%02d", F.floor(cents / 100).cast("long"), F.pmod(cents, F.lit(100)))


def inject_price_faults(df: DataFrame, seed: int, negative_rate: float = 0.016, huge_rate: float = 0.006,
                        key: Sequence[str] = KEY) -> DataFrame:
    """Negative prices in [-500.00, -1.00] and huge ones in [50000.00,
    999999.00]; a huge hit overrides a negative one."""
    neg = uniform(seed, "negative_price", key) < negative_rate
    huge = uniform(seed, "huge_price", key) < huge_rate
    neg_value = _money(integer_between(seed, "negative_amount", key, 100, 50_000), negative=True)
    huge_value = _money(integer_between(seed, "huge_amount", key, 5_000_000, 99_999_900))
    return df.withColumns({
        "unit_price": F.when(huge, huge_value).when(neg, neg_value).otherwise(F.col("unit_price")),
        "price_fault": F.when(huge, F.lit("HUGE")).when(neg, F.lit("NEGATIVE")),
    })


def inject_date_shifts(df: DataFrame, seed: int, ship_rate: float = 0.024, future_rate: float = 0.012,
                       anchor: str = "2024-06-30", key: Sequence[str] = KEY) -> DataFrame:
    """Ship dates 1-30 days before a real order date; then order dates 1-365
    days after ``anchor``."""
    order_day = F.when(F.col("order_date").rlike(ISO_DAY), F.try_to_date("order_date", "yyyy-MM-dd"))
    ship = (uniform(seed, "ship_early", key) < ship_rate) & order_day.isNotNull()
    future = uniform(seed, "future_order", key) < future_rate
    early = F.date_format(F.date_sub(order_day, integer_between(seed, "ship_days", key, 1, 30).cast("int")), "yyyy-MM-dd")
    later = F.date_format(F.date_add(F.lit(anchor).cast("date"),
                                     integer_between(seed, "future_days", key, 1, 365).cast("int")), "yyyy-MM-dd")
    ship = F.coalesce(ship, F.lit(False))
    return df.withColumns({
        "ship_date": F.when(ship, early).otherwise(F.col("ship_date")),
        "order_date": F.when(future, later).otherwise(F.col("order_date")),
        "date_fault": F.when(ship & future, "BOTH").when(ship, "SHIP_EARLY").when(future, "FUTURE_ORDER"),
    })


def inject_affixes(df: DataFrame, seed: int, quantity_rate: float = 0.02, name_rate: float = 0.03,
                   key: Sequence[str] = KEY) -> DataFrame:
    """Append ' units' to quantities and pad names with two spaces each side."""
    q = (uniform(seed, "units", key) < quantity_rate) & F.col("quantity").isNotNull()
    n = (uniform(seed, "padding", key) < name_rate) & F.col("customer_name").isNotNull()
    names = F.array_compact(F.array(F.when(q, F.lit("quantity")), F.when(n, F.lit("customer_name"))))
    return df.withColumns({
        "quantity": F.when(q, F.concat(F.col("quantity"), F.lit(" units"))).otherwise(F.col("quantity")),
        "customer_name": F.when(n, F.concat(F.lit("  "), F.col("customer_name"), F.lit("  "))).otherwise(F.col("customer_name")),
        "injected_columns": F.array_join(names, "|"),
    })


def inject_orphan_customers(df: DataFrame, seed: int, rate: float = 0.018, key: Sequence[str] = KEY) -> DataFrame:
    """Replace customer ids with placeholder ids CUST99000 to CUST99999."""
    hit = uniform(seed, "orphan", key) < rate
    value = F.format_string("CUST99%03d", integer_between(seed, "orphan_id", key, 0, 999))
    return df.withColumns({"customer_id": F.when(hit, value).otherwise(F.col("customer_id")), "injected": hit})


def shuffle_rows(df: DataFrame, seed: int, key: Sequence[str] = KEY) -> DataFrame:
    """Add ``shuffle_key``; ordering by (shuffle_key, key) is a seeded
    permutation. Nothing is sorted here: consumers order by it when they need to."""
    return df.withColumn("shuffle_key", shuffle_key(seed, key))


# Which issue code should catch each fault, for recall measurement.
FAULT_CODES = [
    ("null_email", "NULL_EMAIL"), ("null_customer_id", "NULL_CUSTOMER_ID"),
    ("null_phone", None), ("null_province", None),
    ("duplicate_copy", "DUPLICATE"), ("bad_email", "INVALID_EMAIL"), ("bad_phone", None),
    ("province_variant", None), ("negative_price", "INVALID_PRICE"),
    ("huge_price", "PRICE_OUTLIER"), ("zero_quantity", "INVALID_QTY"), ("units_quantity", "INVALID_QTY"),
    ("ship_early", "SHIP_BEFORE_ORDER"), ("future_order", "FUTURE_DATE"), ("padded_name", "WHITESPACE"),
    ("orphan_customer", "REF_INTEGRITY"), ("bad_discount", "INVALID_DISCOUNT"),
]


def corrupt_orders(clean: DataFrame, codes: DataFrame, seed: int = 42, key: Sequence[str] = KEY) -> DataFrame:
    """Apply every injector in a fixed corruption order: NULLs, copies
    (later faults touch originals only), bad emails and phones, province
    variants, price faults, zero quantities, early ships, ' units', future
    orders, padded names, placeholder customers, bad discounts, and a seeded
    order. Adds ``_copy`` (0 for originals) and one boolean column per fault
    in ``FAULT_CODES`` named ``fault_<name>``: true where the fault was made and
    no later one undid it."""
    cols = clean.columns
    df = inject_nulls(clean, seed, key=key)
    df = inject_duplicates(df, seed, key=key, copy_column="_copy").drop("injected")
    orig = F.col("_copy") == 0

    def only_originals(injected: DataFrame, touched: Sequence[str], before: DataFrame) -> DataFrame:
        return injected.withColumns({c: F.when(orig, F.col(c)).otherwise(F.col(f"_was_{c}")) for c in touched})

    def keep(d: DataFrame, touched: Sequence[str]) -> DataFrame:
        return d.withColumns({f"_was_{c}": F.col(c) for c in touched})

    touched = ["email", "phone", "quantity", "discount_pct", "province", "unit_price", "ship_date",
               "order_date", "customer_name", "customer_id"]
    df = keep(df, touched)
    df = inject_bad_values(df, seed, {"email": (0.04, malformed_emails()), "phone": (0.036, malformed_phones())}, key=key) \
        .withColumnRenamed("injected_columns", "_values")
    df = inject_province_variants(df, codes, seed, key=key).withColumnRenamed("injected", "_variant")
    df = inject_price_faults(df, seed, key=key)
    df = inject_bad_values(df, seed, {"quantity": (0.01, ["0"])}, key=key).withColumnRenamed("injected_columns", "_zero")
    df = inject_date_shifts(df, seed, key=key)
    df = inject_affixes(df, seed, key=key).withColumnRenamed("injected_columns", "_affix")
    df = inject_orphan_customers(df, seed, key=key).withColumnRenamed("injected", "_orphan")
    df = inject_bad_values(df, seed, {"discount_pct": (0.014, BAD_DISCOUNTS)}, key=key) \
        .withColumnRenamed("injected_columns", "_discount")
    # A copy meets the faults of its original, so it shows whether these made
    # the original another order.
    parted = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_was_{c}")) for c in touched if c in P.DUPLICATE_KEY])
    df = only_originals(df.withColumn("_parted", parted), touched, df)
    # Later faults may overwrite a cell: a mark needs its own value to be there.
    nulled = lambda c: (F.col("nulled_column") == c) & F.col(c).isNull()
    marks = {
        "null_email": nulled("email"),
        "null_customer_id": nulled("customer_id"),
        "null_phone": nulled("phone"),
        "null_province": nulled("province"),
        "duplicate_copy": (F.col("_copy") > 0) & ~F.col("_parted"),
        "bad_email": orig & F.col("_values").contains("email"),
        "bad_phone": orig & F.col("_values").contains("phone"),
        "province_variant": orig & F.col("_variant"),
        "negative_price": orig & (F.col("price_fault") == "NEGATIVE"),
        "huge_price": orig & (F.col("price_fault") == "HUGE"),
        "zero_quantity": orig & (F.col("_zero") != "") & (F.col("quantity") == "0"),
        "units_quantity": orig & F.col("_affix").contains("quantity"),
        "ship_early": orig & F.col("date_fault").isin("SHIP_EARLY", "BOTH"),
        "future_order": orig & F.col("date_fault").isin("FUTURE_ORDER", "BOTH"),
        "padded_name": orig & F.col("_affix").contains("customer_name"),
        "orphan_customer": orig & F.col("_orphan"),
        "bad_discount": orig & (F.col("_discount") != ""),
    }
    df = df.withColumns({f"fault_{k}": F.coalesce(v, F.lit(False)) for k, v in marks.items()})
    df = shuffle_rows(df, seed, key)
    return df.select(*cols, "_copy", "shuffle_key", *[f"fault_{k}" for k in marks])


def fault_counts(dirty: DataFrame) -> DataFrame:
    """Rows per injected fault, in one aggregate."""
    names = [n for n, _ in FAULT_CODES]
    agg = dirty.agg(F.count("*").alias("_rows"), *[F.count_if(f"fault_{n}").alias(n) for n in names])
    rows = [F.struct(F.lit(n).alias("fault"), F.col(n).alias("rows")) for n in names]
    return agg.select(F.inline(F.array(F.struct(F.lit("all_rows").alias("fault"), F.col("_rows").alias("rows")), *rows)))


def recall_report(flagged: DataFrame) -> DataFrame:
    """Per fault: injected rows, rows carrying the code meant to catch it,
    and recall (NULL where no rule is meant to). ``flagged`` is a corrupted
    table run through the row-flagging rules."""
    from rowsift.operators.rules import has_code
    aggs, rows = [], []
    for i, (name, code) in enumerate(FAULT_CODES):
        hit = F.col(f"fault_{name}")
        aggs.append(F.count_if(hit).alias(f"n{i}"))
        if code:
            aggs.append(F.count_if(hit & has_code("_issues", code)).alias(f"d{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"d{i}"))
        rows.append(F.struct(F.lit(name).alias("fault"), F.lit(code).cast("string").alias("expected_code"),
                             F.col(f"n{i}").alias("injected_rows"), F.col(f"d{i}").alias("detected_rows"),
                             F.try_divide(F.col(f"d{i}").cast("double"), F.col(f"n{i}").cast("double")).alias("recall")))
    return flagged.agg(*aggs).select(F.inline(F.array(*rows)))

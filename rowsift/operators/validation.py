"""The row-flagging rule set: parse, check, annotate.

``flag_orders`` keeps every row and adds the typed shadow columns, the issue
codes in rule order (``_issues``) and the worst severity (``_severity``). The
two checks that need other rows are computed first and joined in as plain
columns: the duplicate mark (keep-first on the duplicate key, see
``operators.firsts``) and the price-outlier threshold (an exact quantile,
turned into a literal). Everything else is one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.functions.parsing import num, strict_date, strip
from rowsift.operators.firsts import mark_first
from rowsift.operators.lookup import map_column
from rowsift.operators.quantiles import exact_quantiles
from rowsift.operators.checks import (check_above, check_date_order, check_domain, check_duplicates,
                                      check_forbidden_pattern, check_not_after, check_not_null, check_pattern,
                                      check_positive, check_positive_number, check_range, check_whitespace)
from rowsift.operators.rules import Rule, annotate


def alias_table(codes: DataFrame, use: str) -> DataFrame:
    """(alias, canonical) pairs for one rule set (``in_row_rules`` or
    ``in_audit``), canonical names included as their own aliases."""
    return (codes.where(F.col(use) | (F.col("alias") == F.col("canonical")))
                 .select("alias", "canonical").distinct())


def canonical_names(codes: DataFrame) -> DataFrame:
    return codes.where(F.col("alias") == F.col("canonical")).select(F.col("canonical").alias("name")).distinct()


def with_shadow_columns(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the typed shadow values the row rules test: strict numbers for
    price and quantity, the standardised province, strict dates."""
    df = map_column(df, strip("province"), alias_table(codes, "in_row_rules"), "_province_std")
    return df.withColumns({
        "_unit_price_num": num("unit_price"),
        "_qty_num": num("quantity"),
        "_order_dt": strict_date("order_date"),
        "_ship_dt": strict_date("ship_date"),
    })


def outlier_threshold(df: DataFrame, price: Column | str = "_unit_price_num",
                      q: float = P.OUTLIER_QUANTILE, factor: float = P.OUTLIER_FACTOR) -> float | None:
    """factor x the exact q-quantile of the parsed prices, or None without prices."""
    res = exact_quantiles(df, price, [q])
    return None if res is None else factor * res[0]


def row_rules(threshold: float | None, local_only: bool = False) -> list[Rule]:
    """The twelve checks, in order, over a frame with shadow columns and a
    ``_duplicate`` column. ``local_only`` leaves out the checks that need
    other rows."""
    sev = {code: severity for code, severity, _ in P.ROW_CODES}
    name = {code: check for code, _, check in P.ROW_CODES}

    def args(code: str) -> dict:
        return {"code": code, "severity": sev[code], "check": name[code]}
    rules = check_not_null(P.REQUIRED_COLUMNS, sev["NULL_ORDER_ID"], name["NULL_ORDER_ID"])
    if not local_only:
        rules.append(check_duplicates("_duplicate", **args("DUPLICATE")))
    rules += [
        check_pattern("email", P.EMAIL_PATTERN, **args("INVALID_EMAIL")),
        check_positive("_unit_price_num", **args("INVALID_PRICE")),
    ]
    if not local_only:
        rules.append(check_above("_unit_price_num", threshold, **args("PRICE_OUTLIER")))
    rules += [
        check_positive_number("_qty_num", **args("INVALID_QTY")),
        check_domain("province", "_province_std", **args("INVALID_PROVINCE")),
        check_not_after("_order_dt", P.CUTOFF, **args("FUTURE_DATE")),
        check_date_order("_order_dt", "_ship_dt", **args("SHIP_BEFORE_ORDER")),
        check_range(num("discount_pct"), 0, 100, **args("INVALID_DISCOUNT")),
        check_whitespace("customer_name", **args("WHITESPACE")),
        check_forbidden_pattern("customer_id", P.PLACEHOLDER_ID_PATTERN, **args("REF_INTEGRITY")),
    ]
    return rules


def mark_duplicates(df: DataFrame, order: Sequence[str], key: Sequence[str] = P.DUPLICATE_KEY) -> DataFrame:
    """Add ``_duplicate``: the row is not the first arrival of its key."""
    return (mark_first(df, key, order, out="_is_first")
              .withColumn("_duplicate", ~F.col("_is_first")).drop("_is_first"))


def flag_orders(df: DataFrame, codes: DataFrame, order: Sequence[str],
                threshold: float | None | str = "exact", duplicates_marked: bool = False) -> DataFrame:
    """Flag every row of ``df`` (the 16 order columns as text plus the
    ``order`` columns, which must order rows totally). Adds the shadow
    columns, ``_duplicate``, ``_issues`` and ``_severity``.

    ``threshold`` is the price-outlier threshold; by default it is computed
    exactly from ``df``. With ``duplicates_marked``, ``df`` already carries
    ``_duplicate`` (for instance from ``firsts.mark_firsts``).
    """
    if threshold == "exact":
        threshold = outlier_threshold(df.select(num("unit_price").alias("_unit_price_num")))
    # Parse after the duplicate join, so its shuffle carries only raw columns.
    marked = df if duplicates_marked else mark_duplicates(df, order)
    return annotate(with_shadow_columns(marked, codes), row_rules(threshold))


def flag_orders_locally(df: DataFrame, codes: DataFrame, issues: str = "issues", severity: str = "severity") -> DataFrame:
    """The row-local checks only (no duplicate or outlier check), for rows
    seen one at a time, such as a stream."""
    return annotate(with_shadow_columns(df, codes), row_rules(None, local_only=True), issues, severity)

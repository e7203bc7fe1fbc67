"""The SQL audit rule set: completeness, uniqueness, validity and consistency
reports over the all-text order table.

Numbers are read the audit's way (leading numeric prefix, 0 when none, see
``functions.parsing.leading_number``). Listing reports are filters and carry
no ordering unless the report defines one; aggregate reports are single
``agg`` calls unpivoted with ``inline``, so several counts share one scan.
Top-k reports end in ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k with a k-row merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.functions.numbers import half_up_pct
from rowsift.functions import exact
from rowsift.functions.parsing import is_blank, leading_number, line_revenue, line_revenue_float, revenue_gap, strict_date, usual_number, usual_revenue
from rowsift.operators.lookup import member_column

IDS = ["source_file", "line_no", "order_id", "customer_id"]


def _issue(code: str) -> Column:
    return F.lit(code).alias("issue_type")


def null_counts(df: DataFrame, columns: Sequence[str] = P.AUDIT_NULL_COLUMNS) -> DataFrame:
    """SQL NULLs per column, most first."""
    agg = df.agg(*[(F.count(F.lit(1)) - F.count(c)).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"))
            for i, c in enumerate(columns)]
    return agg.select(F.inline(F.array(*rows))).orderBy(F.desc("null_count"), "column_name")


def completeness(df: DataFrame, columns: Sequence[str] = P.CONTACT_COLUMNS) -> DataFrame:
    """NULL-or-blank count and percent filled per column, lowest first."""
    agg = df.agg(F.count("*").alias("_n"), *[F.count_if(is_blank(c)).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                     F.col("_n").alias("total_rows"),
                     half_up_pct(F.col("_n") - F.col(f"n{i}"), F.col("_n"), 2).alias("completeness_pct"))
            for i, c in enumerate(columns)]
    return agg.select(F.inline(F.array(*rows))).orderBy(F.asc_nulls_first("completeness_pct"), "column_name")


def repeated_values(df: DataFrame, key: str = "order_id", limit: int = 20, count: str = "duplicate_count") -> DataFrame:
    """The ``limit`` most repeated values of ``key`` (NULL is a value)."""
    return (df.groupBy(key).agg(F.count("*").alias(count))
              .where(F.col(count) > 1)
              .orderBy(F.desc(count), F.asc_nulls_first(key))
              .limit(limit))


def repeated_groups(df: DataFrame, keys: Sequence[str] = P.DUPLICATE_KEY, count: str = "occurrences") -> DataFrame:
    """Every group of rows repeating ``keys`` (NULL equal to NULL), largest first."""
    return (df.groupBy(*keys).agg(F.count("*").alias(count))
              .where(F.col(count) > 1)
              .orderBy(F.desc(count), *[F.asc_nulls_first(k) for k in keys]))


def shared_values(df: DataFrame, value: str = "email", entity: str = "customer_id", limit: int = 20) -> DataFrame:
    """Non-blank values held by more than one entity, top ``limit``."""
    return (df.where(~is_blank(value))
              .groupBy(value)
              .agg(F.count_distinct(entity).alias("distinct_customers"), F.count("*").alias("total_records"))
              .where(F.col("distinct_customers") > 1)
              .orderBy(F.desc("distinct_customers"), F.desc("total_records"), value)
              .limit(limit))


def invalid_emails(df: DataFrame, col: str = "email") -> DataFrame:
    """Non-blank values failing the loose LIKE shape."""
    c = F.col(col)
    return df.where(~is_blank(col) & ~c.like(P.AUDIT_EMAIL_LIKE)).select(*IDS, col, _issue("INVALID_EMAIL"))


def invalid_prices(df: DataFrame, col: str = "unit_price") -> DataFrame:
    """Missing prices and prices that read as zero or less."""
    return (df.where(F.col(col).isNull() | (leading_number(col) <= 0))
              .select(*IDS, col, _issue("INVALID_PRICE")))


def mean_outliers(df: DataFrame, col: str = "unit_price", factor: float = P.AUDIT_OUTLIER_FACTOR) -> DataFrame:
    """Prices above ``factor`` x the mean positive price, highest first. The
    mean is a one-row aggregate joined by broadcast."""
    price = leading_number(col)
    stats = (df.where(price > 0).agg(F.avg(price).alias("avg_price"))
               .where(F.col("avg_price").isNotNull()))
    return (df.withColumn("_p", price)
              .join(F.broadcast(stats), F.col("_p") > F.lit(factor) * F.col("avg_price"), "inner")
              .select(*IDS, col, "avg_price", (F.col("_p") / F.col("avg_price")).alias("price_multiple"),
                      _issue("PRICE_OUTLIER"), "_p")
              .orderBy(F.desc("_p"), "source_file", "line_no")
              .drop("_p"))


def invalid_quantities(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Missing quantities and quantities that read as zero or less."""
    return (df.where(F.col(col).isNull() | (leading_number(col) <= 0))
              .select(*IDS, col, _issue("INVALID_QUANTITY")))


def invalid_discounts(df: DataFrame, col: str = "discount_pct", lo: float = 0, hi: float = 100) -> DataFrame:
    """Discounts that read outside [lo, hi]; NULL is not listed."""
    d = leading_number(col)
    return df.where((d < lo) | (d > hi)).select(*IDS, col, _issue("INVALID_DISCOUNT"))


def ship_before_order(df: DataFrame, start: str = "order_date", end: str = "ship_date") -> DataFrame:
    """Rows whose end sorts before their start as text, with the gap in days
    when both are real days; most negative gap first."""
    diff = F.datediff(strict_date(end), strict_date(start)).cast("long")
    return (df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) < F.col(start)))
              .select(*IDS, start, end, diff.alias("days_diff"), _issue("SHIP_BEFORE_ORDER"))
              .orderBy(F.asc_nulls_last("days_diff"), "source_file", "line_no"))


def future_dates(df: DataFrame, col: str = "order_date", cutoff=P.CUTOFF) -> DataFrame:
    """Rows dated after the cutoff, latest first."""
    d = strict_date(col)
    return (df.withColumn("_d", d).where(F.col("_d") > F.lit(cutoff))
              .select(*IDS, col, _issue("FUTURE_DATE"), "_d")
              .orderBy(F.desc("_d"), "source_file", "line_no").drop("_d"))


def nonstandard_values(df: DataFrame, canonical: DataFrame, col: str = "province") -> DataFrame:
    """Frequency of every non-NULL raw value that is not exactly canonical."""
    marked = member_column(df.select(col).where(F.col(col).isNotNull()), F.col(col), canonical, "_canon")
    return (marked.where(~F.col("_canon")).groupBy(col).agg(F.count("*").alias("occurrences"))
                  .withColumn("issue_type", F.lit("NON_STANDARD_PROVINCE"))
                  .orderBy(F.desc("occurrences"), col))


def audit_numbers(df: DataFrame) -> DataFrame:
    """The audit's reading of the five numeric columns."""
    from rowsift.functions.parsing import leading_integer
    return df.select("source_file", "line_no",
                     leading_number("unit_price").alias("price_pre"),
                     leading_number("quantity").alias("qty_pre"),
                     leading_integer("quantity").alias("qty_int"),
                     leading_number("discount_pct").alias("discount_pre"),
                     leading_number("revenue").alias("revenue_pre"))


def revenue_columns(df: DataFrame) -> DataFrame:
    """Add ``calculated_revenue``, ``stored_revenue`` and ``discrepancy``. They
    are exact: plain decimals hold numbers of usual length, and exact numbers
    the others. A row with too many digits even for these is computed in doubles."""
    inputs = ("quantity", "unit_price", "discount_pct")
    usual, longer, rough = usual_revenue(*inputs), line_revenue(*inputs), line_revenue_float(*inputs)
    return df.withColumns({
        "calculated_revenue": F.coalesce(usual.cast("double"), exact.to(longer, "double"), rough),
        "stored_revenue": leading_number("revenue"),
        "discrepancy": F.coalesce(F.abs(usual - usual_number("revenue")).cast("double"), revenue_gap(longer, "revenue"),
                                  F.abs(rough - leading_number("revenue")))})


def line_revenues(df: DataFrame) -> DataFrame:
    """Recomputed line revenue beside the stored figure."""
    return revenue_columns(df).select("source_file", "line_no", "order_id", "calculated_revenue", "stored_revenue", "discrepancy")


def revenue_mismatches(df: DataFrame, order: Sequence[str], tolerance: float = 0.01, limit: int = 50) -> DataFrame:
    """The first ``limit`` rows in ``order`` whose stored revenue is off by
    more than ``tolerance``, with the table-wide mismatch count."""
    mism = revenue_columns(df).where(F.col("discrepancy") > tolerance)
    total = mism.agg(F.count("*").alias("mismatch_total"))
    top = mism.orderBy(*order).limit(limit)
    return top.crossJoin(F.broadcast(total)).select(
        *IDS, "calculated_revenue", "stored_revenue", "discrepancy", _issue("REVENUE_MISMATCH"), "mismatch_total")


def audit_dashboard(df: DataFrame, cutoff=P.CUTOFF) -> DataFrame:
    """Six summary rows with severity, count and percent of all rows."""
    agg = df.agg(
        F.count("*").alias("n0"),
        F.count_if(is_blank("email")).alias("n1"),
        F.count_if(leading_number("unit_price") <= 0).alias("n2"),
        F.count_if(strict_date("order_date") > F.lit(cutoff)).alias("n3"),
        F.count_if(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
                   & (F.col("ship_date") < F.col("order_date"))).alias("n4"),
        F.count_if((leading_number("discount_pct") < 0) | (leading_number("discount_pct") > 100)).alias("n5"))
    checks = [("Total Records", "INFO"), ("Missing Emails", "CRITICAL"), ("Invalid Prices", "CRITICAL"),
              ("Future Dates", "CRITICAL"), ("Ship Before Order", "CRITICAL"), ("Invalid Discount", "WARNING")]
    rank = {"CRITICAL": 1, "WARNING": 2, "INFO": 3}
    rows = [F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                     F.col(f"n{i}").alias("affected"),
                     half_up_pct(F.col(f"n{i}"), F.col("n0"), 2).alias("pct_of_total"),
                     F.lit(rank[sev]).alias("_rank"))
            for i, (name, sev) in enumerate(checks)]
    return (agg.select(F.inline(F.array(*rows)))
               .orderBy("_rank", F.desc("affected"), "check_name").drop("_rank"))

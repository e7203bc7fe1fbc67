"""Numbers too large for decimals or doubles still give rows."""

import math
import random
from fractions import Fraction

from rowsift.operators.audit import revenue_mismatches, line_revenues
from rowsift.operators.profile import approx_distinct_profile
from rowsift.operators.quantiles import exact_quantiles

SCHEMA = ("source_file string, line_no long, order_id string, customer_id string, ingested_at timestamp_ntz,"
          "quantity string, unit_price string, discount_pct string, revenue string")


def test_revenue_of_any_size(spark):
    # Made-up order lines: quantity, price, discount, stored revenue.
    values = [("1", "1e20", "0", "1e20"), ("1e17", "1e17", "0", "5"), ("3", "0.335", "0", "1.00"), ("2", "5", "10", "9.01"), ("1", "x", None, None)]
    df = spark.createDataFrame([("f", i, "o", "c", None, *v) for i, v in enumerate(values)], SCHEMA)
    got = {r["line_no"]: (r["calculated_revenue"], r["stored_revenue"], r["discrepancy"]) for r in line_revenues(df).collect()}
    assert got[0] == (1e20, 1e20, 0.0)
    assert math.isclose(got[1][0], 1e34) and math.isclose(got[1][2], 1e34)
    assert got[2] == (1.01, 1.0, 0.01) and got[3] == (9.0, 9.01, 0.01) and got[4][0] is None
    assert [r["line_no"] for r in revenue_mismatches(df, ["line_no"]).collect()] == [1]


def test_revenue_equals_exact_fractions(spark):
    """Revenue is rounded once, at the end, whatever the numbers' sizes."""
    rng = random.Random(4)
    # Made-up numbers from very small to very large, in several spellings.
    number = lambda: rng.choice(["", "-", "+"]) + rng.choice([
        f"{rng.randrange(10 ** rng.randint(1, 9))}", f"{rng.randrange(1000)}.{rng.randrange(10 ** 8):08d}", f".{rng.randrange(10 ** 7):07d}000",
        f"{rng.randrange(100)}.", f"{rng.randrange(1, 99)}e{rng.randint(-9, 5)}", "0.000", "0.5", "0.005"])
    values = [("10000000", "0.0000001", "0", "1"), ("1", "0.0049999999", "0", "0"), ("1", "0.005", "0", "0.0200000001"), ("1e-40", "1e-300", "0", "0"),
              ("1", "2." + "0" * 60, "0", "2"), *[tuple(number() for _ in range(4)) for _ in range(400)]]
    df = spark.createDataFrame([("f", i, "o", "c", None, *v) for i, v in enumerate(values)], SCHEMA)
    for r in line_revenues(df).collect():
        q, p, d, stored = map(Fraction, (v.rstrip(".") for v in values[r["line_no"]]))
        cents = q * p * (100 - d)
        revenue = Fraction(math.floor(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1), 100)
        assert (r["calculated_revenue"], r["discrepancy"]) == (float(revenue), float(abs(revenue - stored)))


def test_infinite_values_have_ranks(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, math.inf, -math.inf, 3.0)], "v double")
    assert exact_quantiles(df, "v", [0, 0.25, 0.5, 1]) == [-math.inf, 1.0, 2.0, math.inf]


def test_quantiles_of_wide_tables(spark):
    df = spark.range(10).selectExpr(*[f"cast(id - {10 * c} as double) as c{c}" for c in range(30)])
    assert [exact_quantiles(df, f"c{c}", [1.0])[0] for c in (0, 1, 29)] == [9.0, -1.0, -281.0]


def test_empty_text_is_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert tuple(approx_distinct_profile(df, ["t"]).first()) == ("t", 1, 3)

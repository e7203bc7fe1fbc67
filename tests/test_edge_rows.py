"""One field changed on an otherwise valid order, and what each rule set
does with it: its row-flagging codes, whether it is kept or quarantined and
how it is repaired, and whether and how it reaches the audit's clean table."""

import pytest
from pyspark.sql import functions as F

from rowsift.operators import audit as A
from rowsift.operators import remediate as R
from rowsift.operators.validation import flag_orders
from tests.orders import ORDER, order, table

CASES = {
    "null_order_id": (dict(order_id=None), "NULL_ORDER_ID", "kept", None),
    "null_order_date": (dict(order_date=None), "NULL_ORDER_DATE", "kept", None),
    "null_quantity": (dict(quantity=None), "NULL_QUANTITY|INVALID_QTY", "kept", None),
    "fraction_quantity": (dict(quantity="2.5"), "", "kept", {"quantity": 2}),
    "worded_quantity": (dict(quantity="about 5"), "INVALID_QTY", "kept", None),
    "units_quantity": (dict(quantity="5 units"), "INVALID_QTY", "kept", {"quantity": 5}),
    "zero_quantity": (dict(quantity="0"), "INVALID_QTY", "kept", None),
    "negative_quantity": (dict(quantity="-3"), "INVALID_QTY", "kept", None),
    "zero_price": (dict(unit_price="0"), "INVALID_PRICE", "quarantined", None),
    "null_price": (dict(unit_price=None), "NULL_UNIT_PRICE", "kept", None),
    "text_price": (dict(unit_price="abc"), "", "kept", None),
    "zero_discount": (dict(discount_pct="0"), "", "kept", {"discount_pct": 0.0}),
    "full_discount": (dict(discount_pct="100"), "", "kept", {"discount_pct": 100.0}),
    "null_discount": (dict(discount_pct=None), "", "kept", {"discount_pct": 0.0}),
    "big_discount": (dict(discount_pct="150"), "INVALID_DISCOUNT", "kept", {"discount_pct": 0.0}),
    "cutoff_day": (dict(order_date="2024-07-01", ship_date="2024-07-01"), "", "kept", {}),
    "after_cutoff": (dict(order_date="2024-07-02", ship_date="2024-07-02"), "FUTURE_DATE", "quarantined", None),
    "null_ship": (dict(ship_date=None), "", "kept", {}),
    "padded_alias": (dict(province=" ON "), "", "kept", {"province": " ON "}),
    "lower_code": (dict(province="on"), "INVALID_PROVINCE", "kept", {"province": "on"}),
    "abbreviation": (dict(province="Ont."), "", "kept", {"province": "Ontario"}),
    "accented": (dict(province="Québec"), "", "kept", {"province": "Québec"}),
    "tab_name": (dict(customer_name="\tAnn"), "WHITESPACE", "kept", {"customer_name": "\tAnn"}),
    "high_customer": (dict(customer_id="CUST50000"), "", "kept", {}),
    "placeholder_customer": (dict(customer_id="CUST99123"), "REF_INTEGRITY", "kept", {}),
    "spaced_email": (dict(email="user@ gmail.com"), "INVALID_EMAIL", "kept", {"email": "user@ gmail.com"}),
    "blank_email": (dict(email="   "), "INVALID_EMAIL", "kept", {"email": ""}),
    "bad_date": (dict(order_date="not-a-date"), "", "kept", None),
    "ship_early": (dict(ship_date="2024-01-09"), "SHIP_BEFORE_ORDER", "quarantined", None),
    "null_customer": (dict(customer_id=None), "NULL_CUSTOMER_ID", "kept", None),
}


@pytest.fixture(scope="module")
def outcome(spark, codes):
    rows = [order(i, **changes) for i, (changes, _, _, _) in enumerate(CASES.values())]
    df = table(spark, rows)
    flagged = flag_orders(df, codes, ORDER).cache()
    clean = {r["order_id"]: r.asDict() for r in R.clean_table(df, codes, ORDER).collect()}
    kept = {r["order_id"]: r.asDict() for r in R.remediated_rows(flagged, ids=["_pos"]).collect()}
    held = {r["order_id"] for r in R.quarantined_rows(flagged, ids=["_pos"]).collect()}
    issues = {r["_pos"]: r["_issues"] for r in flagged.select("_pos", "_issues").collect()}
    return df, issues, kept, held, clean, {r["_pos"]: r["order_id"] for r in flagged.select("_pos", "order_id").collect()}


@pytest.mark.parametrize("case", list(CASES))
def test_edge_row(outcome, case):
    df, issues, kept, held, clean, ids = outcome
    i = list(CASES).index(case)
    changes, codes_expected, fate, in_clean = CASES[case]
    pos = 300 + i
    assert issues[pos] == codes_expected
    oid = ids[pos]
    if fate == "kept":
        if oid is not None:
            assert oid in kept and oid not in held
    else:
        assert oid in held and oid not in kept
    if in_clean is None:
        assert oid not in clean
    else:
        got = clean[oid]
        for k, v in in_clean.items():
            assert got[k] == v


def test_repairs_of_kept_rows(outcome):
    _, _, kept, _, _, _ = outcome
    assert kept[order(list(CASES).index("units_quantity"))["order_id"]]["quantity"] == 5
    assert kept[order(list(CASES).index("negative_quantity"))["order_id"]]["quantity"] == 3
    assert kept[order(list(CASES).index("fraction_quantity"))["order_id"]]["quantity"] == 2
    assert kept[order(list(CASES).index("worded_quantity"))["order_id"]]["quantity"] == 5
    assert kept[order(list(CASES).index("abbreviation"))["order_id"]]["province"] == "Ontario"
    assert kept[order(list(CASES).index("accented"))["order_id"]]["province"] == "Quebec"
    assert kept[order(list(CASES).index("tab_name"))["order_id"]]["customer_name"] == "Ann"
    assert kept[order(list(CASES).index("big_discount"))["order_id"]]["discount_pct"] == "150"


def test_equal_rows_with_null_customer(spark, codes):
    twin = order(1, customer_id=None)
    flagged = flag_orders(table(spark, [twin, twin]), codes, ORDER)
    got = [r["_issues"] for r in flagged.where(F.col("_pos") >= 300).orderBy("_pos").collect()]
    assert got == ["NULL_CUSTOMER_ID", "NULL_CUSTOMER_ID|DUPLICATE"]
    assert R.clean_table(table(spark, [twin, twin]), codes, ORDER).where(F.col("customer_id").isNull()).count() == 0


def test_first_row_invalid_blocks_the_key(spark, codes):
    first = order(1, unit_price="-5.00")
    second = order(1, unit_price="12.00")
    df = table(spark, [first, second])
    flagged = flag_orders(df, codes, ORDER)
    got = [r["_issues"] for r in flagged.where(F.col("_pos") >= 300).orderBy("_pos").collect()]
    assert got == ["INVALID_PRICE", ""]
    assert R.clean_table(df, codes, ORDER).where(F.col("order_id") == first["order_id"]).count() == 0


def test_audit_readings(spark):
    df = table(spark, [order(1, quantity="5 units"), order(2, unit_price="abc"), order(3, email="USER@@GMAIL.COM"),
                       order(4, email="   "), order(5, revenue="999.99"), order(6, province="Ont.")], filler=0)
    assert A.invalid_quantities(df).count() == 0
    assert [r["unit_price"] for r in A.invalid_prices(df).collect()] == ["abc"]
    assert A.invalid_emails(df).count() == 0
    assert {r["column_name"]: r["null_count"] for r in A.completeness(df).collect()}["email"] == 1
    # Changing quantity or price leaves the stored revenue stale as well.
    assert [r["order_id"] for r in A.revenue_mismatches(df, ORDER).collect()] == [order(i)["order_id"] for i in (1, 2, 5)]
    assert [r["province"] for r in A.nonstandard_values(df, df.sparkSession.createDataFrame([("Ontario",)], "name string")).collect()] == ["Ont."]

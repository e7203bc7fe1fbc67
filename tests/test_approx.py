"""Approximate queries stay within their stated error: quantile ranks within
one percentage point, distinct counts within 5% and exact below 100."""

import bisect

import pytest

from rowsift.plans import profiles
from rowsift.plans import sql_text as S
from tests.compare import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = data_dir(request.param)
    con = duck(folder)
    values = sorted(r[0] for r in con.execute(
        f"SELECT {S.num('unit_price')} AS v FROM raw_orders WHERE v IS NOT NULL").fetchall())
    return folder, con, values


def within_rank(values, q, p):
    n = len(values)
    return (bisect.bisect_right(values, q) >= (p - 0.01) * n
            and bisect.bisect_left(values, q) <= (p + 0.01) * n
            and values[bisect.bisect_left(values, q)] == q)


def test_price_quantiles(spark, case):
    folder, _, values = case
    rows = profiles.approx_price_quantiles(spark, folder).orderBy("pct").collect()
    assert [r["pct"] for r in rows] == list(range(1, 100))
    assert all(within_rank(values, r["value"], r["pct"] / 100) for r in rows)
    assert all(a["value"] <= b["value"] for a, b in zip(rows, rows[1:]))


def test_price_outlier_flags(spark, case):
    folder, _, values = case
    rows = profiles.approx_price_outlier_flags(spark, folder).collect()
    threshold = rows[0]["threshold"]
    q = min(values, key=lambda v: abs(3 * v - threshold))
    assert abs(3 * q - threshold) < 1e-6 and within_rank(values, q, 0.99)
    assert len(rows) == sum(1 for v in values if v > threshold)


def test_distinct_profile(spark, case):
    folder, con, _ = case
    for r in profiles.approx_distinct_profile(spark, folder).collect():
        c = r["column_name"]
        nulls, exact = con.execute(f"SELECT count(*) - count({c}), count(DISTINCT {c}) FROM raw_orders").fetchone()
        assert r["null_count"] == nulls
        if exact < 100:
            assert r["approx_distinct"] == exact
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact

"""Distributed exact quantiles equal numpy's linear-interpolation percentiles."""

import numpy as np
import pytest

from rowsift.operators.quantiles import exact_quantiles, values_at_ranks

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("kind", ["spread", "ties", "negative", "single", "extreme"])
def test_exact_quantiles(spark, kind):
    rng = np.random.default_rng(7)
    values = {
        "spread": rng.uniform(5, 500, 5000).round(2),
        "ties": rng.integers(0, 5, 3000).astype(float),
        "negative": np.concatenate([rng.uniform(-500, -1, 200), rng.uniform(5, 1e6, 3000)]).round(2),
        "single": np.array([42.0]),
        "extreme": np.array([-1e300, 1e300, 0.0, 1.0, 2.0, 3.0, 5e-324, 8.0, 7.999999999999999, 8.000000000000002]),
    }[kind]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = exact_quantiles(df, "v", PROBS)
    assert got == pytest.approx(list(np.percentile(values, [p * 100 for p in PROBS])), rel=1e-12, abs=1e-9)


def test_narrowing_passes(spark):
    """Tiny buckets force several narrowing passes and still hit every rank."""
    values = [float(x) for x in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranks = [0, 1, 17, 500, 998, 999]
    state = {r: (0.0, 999.0, 0) for r in ranks}
    assert values_at_ranks(df, state, buckets=4, small=3) == {r: float(r) for r in ranks}
    assert exact_quantiles(df, "v", [0.5, 0.9], buckets=4, small=3) == [499.5, pytest.approx(899.1)]


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]) is None

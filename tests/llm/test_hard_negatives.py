import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsift.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score int, place string"


def brute(rows, every):
    """(anchor, positive, rank, negative, scores) by comparing all rows."""
    kept = [(i, label, [math.floor(256 * x) for x in np.asarray(v, np.float32).astype(float)]) for i, v, label in rows]
    dot = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = []
    for a in (r for r in kept if r[0] % every == 0):
        others = sorted(((-dot(a, r), r[0], r[1]) for r in kept if r is not a))
        for score, positive, _ in [o for o in others if o[2] == a[1]][:5]:
            fits = [o for o in others if o[2] != a[1] and 80 * -score <= 100 * -o[0] <= 100 * -score][:5]
            found += [(a[0], positive, n + 1, o[1], -score, -o[0]) for n, o in enumerate(fits)]
    return sorted(found)


def mined(spark, rows, every):
    vectors = spark.createDataFrame([(*r, 0, "other") for r in rows], SCHEMA)
    return sorted(map(tuple, hn.hard_negatives(vectors, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("width, size", [(6, 1.0), (3, 0.01), (5, 1000.0)])
def test_equals_comparing_all_rows(spark, monkeypatch, width, size):
    # Few distinct small vectors give many ties.
    monkeypatch.setattr(hn, "ROWS_A_BLOCK", 40)
    monkeypatch.setattr(hn, "ANCHORS_A_BLOCK", 5)
    rng = random.Random(width)
    rows = [(i, [size * rng.choice([rng.gauss(0.5, 1), 1.0]) for _ in range(width)], rng.randrange(3)) for i in range(150)]
    expected = brute(rows, 9)
    assert expected and mined(spark, rows, 9) == expected


def test_scores_are_exact():
    rng = np.random.default_rng(3)
    for width, largest in ((1, 3), (64, 1 << 8), (300, 1 << 20), (1000, 1 << 22)):
        a, b = (rng.integers(-largest, largest + 1, (7, width)) for _ in range(2))
        a[0], b[0] = largest, -largest
        primes = hn.small_primes(width, width * largest ** 2)
        got = hn.exact_scores([hn.remainders(a, p) for p in primes], [hn.remainders(b, p) for p in primes], primes)
        assert (got == a @ b.T).all()


def test_odd_rows(spark):
    good = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.5], 2), (3, [0.9, 0.5], 2)]
    bad = [(4, None, 1), (5, [1.0, None], 2), (6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [1.0, 0.5], None), (9, [1e30, 0.0], 2)]
    assert mined(spark, good + bad, 2) == brute(good, 2)
    assert mined(spark, bad, 2) == [] == mined(spark, [], 2)
    ragged = mined(spark, [*good, (10, [1.0], 2), (11, [], 2), (None, [0.9, 0.4], 2)], 2)
    assert {r[:2] for r in ragged if r[0] == 0} == {(0, 1)} and {r[3] for r in ragged if r[0] == 0} == {2, 3, 10, None}

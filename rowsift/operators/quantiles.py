"""Exact quantiles that scale.

Spark's exact ``percentile`` aggregate buffers every distinct value and merges
them in a single task. Here the value at a given rank is found by bucket
counting instead. The first pass groups values by their binary exponent and
leading mantissa bits (a monotone bucket that needs no prior minimum or
maximum) and returns count, minimum and maximum per occupied bucket, at most
some tens of thousands of rows. The bucket holding a rank is then either
resolved (one distinct value), collected (at most ``small`` values, all
targets in one job), or narrowed by further passes of ``buckets``
equal-width cells until it is. Each pass is one scan with a grouped count; no step
gathers an unbounded set of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
SMALL = 20_000
MANTISSA_BITS = 4


def _values(df: DataFrame, value: Column | str) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return df.select(v.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def _coarse_bucket(bits: int = MANTISSA_BITS) -> Column:
    """A long that never decreases as the value grows: sign, binary exponent
    and the leading ``bits`` of the mantissa. The infinities, which have no
    exponent, are the outermost buckets."""
    v = F.col("v")
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = a / F.pow(F.lit(2.0), e)
    sub = F.least(F.greatest(F.floor((m - 1) * (1 << bits)), F.lit(0)), F.lit((1 << bits) - 1))
    b = F.lit(1) + (e + 1100) * (1 << bits) + sub
    end = F.lit(1 << 40)
    return (F.when(v == float("inf"), end).when(v == float("-inf"), -end)
             .when(v > 0, b).when(v < 0, -b).otherwise(F.lit(0)).cast("long"))


def _bucket(lo: float, hi: float, buckets: int) -> Column:
    if hi <= lo:
        return F.lit(0)
    # Halve before subtracting so that extreme ranges cannot overflow.
    scaled = (F.col("v") / 2 - F.lit(lo / 2)) / F.lit(hi / 2 - lo / 2) * F.lit(buckets)
    return F.least(F.floor(scaled).cast("int"), F.lit(buckets - 1))


def _locate(cells: list, rank: int, below: int):
    """The cell (sorted by bucket) holding ``rank`` and the count before it."""
    seen = below
    for s in cells:
        if seen + s["n"] > rank:
            return s, seen
        seen += s["n"]
    raise RuntimeError(f"rank {rank} is outside the data")


def _collect_cells(values: DataFrame, jobs: dict[int, tuple[float, float, int]]) -> dict[int, float]:
    """Resolve ranks whose cells are small by collecting those cells together."""
    if not jobs:
        return {}
    cond = F.lit(False)
    for lo, hi, _ in set(jobs.values()):
        cond = cond | ((F.col("v") >= lo) & (F.col("v") <= hi))
    inside = sorted(r["v"] for r in values.where(cond).collect())
    out = {}
    for rank, (lo, hi, seen) in jobs.items():
        cell = [x for x in inside if lo <= x <= hi]
        out[rank] = cell[rank - seen]
    return out


def _settle(rank: int, s, seen: int, small: int, found: dict, collect: dict, state: dict) -> None:
    if s["lo"] == s["hi"]:
        found[rank] = s["lo"]
    elif s["n"] <= small:
        collect[rank] = (s["lo"], s["hi"], seen)
    else:
        state[rank] = (s["lo"], s["hi"], seen)


def values_at_ranks(values: DataFrame, state: dict[int, tuple[float, float, int]],
                    buckets: int = BUCKETS, small: int = SMALL) -> dict[int, float]:
    """Values at 0-based ranks of the ``v`` column of ``values``. ``state``
    maps each rank to an interval [lo, hi] known to hold it and the number of
    values below ``lo``."""
    state = dict(state)
    found: dict[int, float] = {}
    # Each pass keeps one cell of an interval whose ends fall in the first
    # and last cells, so the values left to search shrink every pass and the
    # loop ends.
    while state:
        intervals = sorted({s[:2] for s in state.values()})
        index = {iv: i for i, iv in enumerate(intervals)}
        cells = F.array_compact(F.array(*[
            F.when((F.col("v") >= a) & (F.col("v") <= b),
                   F.struct(F.lit(i).alias("i"), _bucket(a, b, buckets).alias("b")))
            for i, (a, b) in enumerate(intervals)
        ]))
        stats = (values.select("v", F.explode(cells).alias("c"))
                       .groupBy("c.i", "c.b")
                       .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                       .collect())
        by_interval: dict[int, list] = {}
        for s in stats:
            by_interval.setdefault(s["i"], []).append(s)
        collect: dict[int, tuple[float, float, int]] = {}
        nxt: dict[int, tuple[float, float, int]] = {}
        for r, (a, b, below) in state.items():
            cell, seen = _locate(sorted(by_interval.get(index[(a, b)], []), key=lambda s: s["b"]), r, below)
            _settle(r, cell, seen, small, found, collect, nxt)
        found.update(_collect_cells(values, collect))
        state = nxt
    return found


def exact_quantiles(df: DataFrame, value: Column | str, probs: Sequence[float],
                    buckets: int = BUCKETS, small: int = SMALL) -> list[float] | None:
    """Quantiles with linear interpolation between closest ranks (position
    p x (n - 1) in ascending order), the definition of the exact percentile.
    Returns None when there is no value."""
    return _exact_quantiles(_values(df, value), probs, buckets, small)


def _exact_quantiles(values: DataFrame, probs: Sequence[float], buckets: int, small: int) -> list[float] | None:
    coarse = sorted(values.groupBy(_coarse_bucket().alias("b"))
                          .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                          .collect(), key=lambda s: s["b"])
    n = sum(s["n"] for s in coarse)
    if not n:
        return None
    plan, ranks = [], set()
    for p in probs:
        h = p * (n - 1)
        k = min(int(math.floor(h)), n - 1)
        k1 = min(k + 1, n - 1)
        plan.append((h, k, k1))
        ranks.update((k, k1))
    found: dict[int, float] = {}
    collect: dict[int, tuple[float, float, int]] = {}
    state: dict[int, tuple[float, float, int]] = {}
    for r in sorted(ranks):
        cell, seen = _locate(coarse, r, 0)
        _settle(r, cell, seen, small, found, collect, state)
    found.update(_collect_cells(values, collect))
    found.update(values_at_ranks(values, state, buckets, small))
    return [found[k] if h == k or found[k] == found[k1] else found[k] + (h - k) * (found[k1] - found[k]) for h, k, k1 in plan]

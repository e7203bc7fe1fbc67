"""Seeded, reproducible row selection.

A choice is a hash of the row's identifying columns, the seed and the name of
the decision, so it depends on nothing but the row: the same seed picks the
same rows on any partitioning, after any retry, and exact copies of a row are
picked together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 1 << 53


def _hash(seed: int, name: str, keys: Sequence[str | Column]) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(name), *cols)


def uniform(seed: int, name: str, keys: Sequence[str | Column]) -> Column:
    """A value in [0, 1), uniform over rows, fixed by (keys, seed, name)."""
    return F.pmod(_hash(seed, name, keys), F.lit(_SPAN)).cast("double") / float(_SPAN)


def integer_between(seed: int, name: str, keys: Sequence[str | Column], lo: int, hi: int) -> Column:
    """An integer in [lo, hi], fixed by (keys, seed, name)."""
    return F.lit(lo) + F.pmod(_hash(seed, name, keys), F.lit(hi - lo + 1))


def pick(values: Column, seed: int, name: str, keys: Sequence[str | Column]) -> Column:
    """One element of the array ``values``, fixed by (keys, seed, name)."""
    return F.element_at(values, (F.pmod(_hash(seed, name, keys), F.size(values)) + 1).cast("int"))


def shuffle_key(seed: int, keys: Sequence[str | Column]) -> Column:
    """A 64-bit sort key giving a seeded permutation of the rows."""
    return _hash(seed, "shuffle", keys)

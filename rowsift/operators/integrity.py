"""Referential checks.

Order rows are not shuffled by a possibly skewed foreign key to find orphans:
the distinct keys are matched with the dimension first, and only the orphan
keys, usually few, are joined with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphans(df: DataFrame, dimension: DataFrame, col: str, dim_col: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``col`` has no match in ``dimension`` (exact text)."""
    used = df.select(col).where(F.col(col).isNotNull()).distinct()
    known = dimension.select(F.col(dim_col or col).alias(col)).distinct()
    return df.join(used.join(known, on=col, how="left_anti"), on=col, how="left_semi")

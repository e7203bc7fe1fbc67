"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rowsift.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs one reread and not a recompute,
    evaluates ``df`` once however often the result is used, and gives Spark the
    measured size to choose join strategies by. Each application writes below
    its own id, which an operator of the cluster can expire when it has ended.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/rowsift-work/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

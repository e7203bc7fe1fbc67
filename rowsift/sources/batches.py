"""Tables that grow by numbered batches and survive a run stopped midway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.session import is_directory


class Batches:
    """Tables under ``root``, each partitioned by batch number.

    A batch counts once ``commit`` has written its marker, after all of its
    tables. Until then readers don't see it, and a later run may write it anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def last(self) -> int | None:
        """Number of the last committed batch."""
        path = f"{self.root}/_commits"
        if not is_directory(self.spark, path):
            return None
        return self.spark.read.schema("id long, batch int").parquet(path).agg(F.max("batch")).first()[0]

    def read(self, name: str) -> DataFrame | None:
        """The rows of table ``name`` in committed batches; None before the first.

        Batches are committed in turn, so the later ones, which a run may write
        anew at any time, are left out of the scan by their number alone."""
        last = self.last()
        if last is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("batch") <= last).drop("batch")

    def write(self, batch: int, name: str, rows: DataFrame) -> DataFrame:
        """Write the batch's part of table ``name`` and read it back."""
        path = f"{self.root}/{name}/batch={batch}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, batch: int) -> None:
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.root}/_commits/batch={batch}")

"""Streaming reads of landed order tables and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsift.session import is_directory
from rowsift.sources.tables import ORDER_COLUMNS, RAW_COLUMNS


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``path`` (a directory of files, or
    one file). Files are taken oldest first; ``max_files`` bounds each
    micro-batch."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def order_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """``table_stream`` of order files, with the order columns as text."""
    return table_stream(spark, path, max_files).select(*RAW_COLUMNS).withColumns({c: F.col(c).cast("string") for c in ORDER_COLUMNS})


def run_once(query_start: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes what is available and stops, and wait
    for it; progress lives in the query's checkpoint, so a rerun resumes."""
    q = query_start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def append_to_table(df: DataFrame, table: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table exactly once (the file sink logs
    committed files; readers see only those)."""
    run_once(lambda: df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", table)
             .trigger(availableNow=True).start())

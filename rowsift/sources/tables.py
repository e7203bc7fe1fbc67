"""Read the order tables.

Every order field is read as text on purpose, so that bad values survive
loading and each rule set can read them its own way. Rows that are exact
copies of each other (a file loaded twice) are told apart by their physical
position in the Parquet files, which Spark exposes as hidden file metadata;
that position is deterministic, so recomputing a lost partition gives the
same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The sixteen order columns, in file order.
ORDER_COLUMNS = [
    "order_id", "customer_id", "customer_name", "email", "phone", "province",
    "category", "product_name", "quantity", "unit_price", "discount_pct",
    "order_date", "ship_date", "status", "sales_rep", "revenue",
]
# Landing metadata that precedes the order columns in raw_orders.
LOAD_COLUMNS = ["source_file", "line_no", "ingested_at"]
RAW_COLUMNS = LOAD_COLUMNS + ORDER_COLUMNS
# A row's arrival order; rows equal on the last two are copies.
ARRIVAL = ["ingested_at", "source_file", "line_no"]
# Physical position columns added by ``read_raw_orders``.
POSITION = ["_part", "_pos"]
# The columns that order rows totally: arrival, then physical position.
ARRIVAL_TOTAL = ARRIVAL + POSITION


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_part`` (hash of the data file path) and ``_pos`` (row index in
    that file). Call directly on a Parquet scan."""
    return df.withColumns({
        "_part": F.xxhash64(F.col("_metadata.file_path")),
        "_pos": F.col("_metadata.row_index"),
    })


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the given columns to string, leaving the others as they are."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def read_raw_orders(spark: SparkSession, folder: str, position: bool = True) -> DataFrame:
    """raw_orders with every order column as text, plus the physical
    position columns unless ``position`` is false."""
    df = read_table(spark, folder, "raw_orders")
    if position:
        df = with_position(df)
    df = as_text(df, ORDER_COLUMNS)
    return df.select(*RAW_COLUMNS, *(POSITION if position else []))


def read_province_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "province_codes")


def read_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_master")

"""One clean order table from every source of orders: rows landed before, CSV
files with the standard header, and partner files read by their own headers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.operators.remediate import clean_table
from rowsift.plans.audit import CLEAN_TABLE_SQL
from rowsift.plans.landing import CSV_LANDING_LOAD_SQL, LANDING_HEADER_MISMATCH_SQL
from rowsift.session import job_dir
from rowsift.sources.headers import land_by_header
from rowsift.sources.landing import land
from rowsift.sources.sinks import overwrite_table
from rowsift.sources.tables import ARRIVAL_TOTAL, ORDER_COLUMNS, read_province_codes, read_raw_orders, read_table

IDS = ["source", "source_file", "line_no"]


def combined_orders(sources: dict[str, DataFrame]) -> DataFrame:
    """The orders of all ``sources``, by name and in their order of arrival.
    ``_turn`` numbers the sources. Records of files have no arrival time and
    no position in a table, so file name and line number order them."""
    missing = {"ingested_at": F.lit("1970-01-01").cast("timestamp_ntz"), "_part": F.lit(0).cast("long"), "_pos": F.lit(0).cast("long")}
    parts = []
    for turn, (name, rows) in enumerate(sources.items()):
        rows = rows.withColumns({c: value for c, value in missing.items() if c not in rows.columns})
        parts.append(rows.select(F.lit(name).alias("source"), F.lit(turn).alias("_turn"), *ARRIVAL_TOTAL, *ORDER_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def multi_source_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land both kinds of files, with their malformed lines and faulty headers
    set aside, and store the clean orders of all sources. Per order key the
    first row over all sources decides."""
    out = job_dir(spark, "multi_source_clean_table", folder)
    records = {name: load(read_table(spark, folder, name), f"{out}/{name}").withColumnRenamed("file_name", "source_file")
               for name, load in (("landing_lines", land), ("partner_lines", lambda lines, path: land_by_header(lines, path, standard=True)))}
    orders = combined_orders({"raw_orders": read_raw_orders(spark, folder), **records})
    clean = clean_table(orders, read_province_codes(spark, folder), ["_turn", *ARRIVAL_TOTAL], IDS)
    # A line that a file table holds twice has one place in the order of arrival.
    return overwrite_table(clean.dropDuplicates(P.CLEAN_KEY), f"{out}/clean")


_COLUMNS = ", ".join(ORDER_COLUMNS)
_ANY_HEADER = LANDING_HEADER_MISMATCH_SQL.replace(f" AND f <> {ORDER_COLUMNS}", "")

MULTI_SOURCE_CLEAN_TABLE_SQL = CLEAN_TABLE_SQL.replace("WITH firsts AS", f"""
WITH orders AS (
  SELECT 'raw_orders' AS source, 0 AS turn, ingested_at, source_file, line_no, {_COLUMNS} FROM raw_orders
  UNION ALL SELECT 'landing_lines', 1, NULL, file_name, line_no, {_COLUMNS} FROM ({CSV_LANDING_LOAD_SQL})
  UNION ALL SELECT 'partner_lines', 2, NULL, file_name, line_no, {_COLUMNS} FROM ({_ANY_HEADER})
), firsts AS""").replace("SELECT * FROM raw_orders\n", "SELECT * FROM orders\n").replace(
    "ORDER BY ingested_at,", "ORDER BY turn, ingested_at,").replace(
    "\nSELECT order_id,", "\nSELECT source, source_file, line_no, order_id,")

"""Read landed CSV files by the names in their headers.

Partner files name the order columns in an order of their own and may add
columns. A file's header gives the position of every order column, and its
records are read by these positions. Files whose header is absent, malformed,
or lacks or repeats an order column are reported and not read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsift.sources.landing import NULL_TOKENS, land_files, landed, line_fields, text_or_null
from rowsift.sources.tables import ORDER_COLUMNS


def read_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and ``names``, the fields of its first
    line, null if that is absent or malformed."""
    first = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("line"))
    parsed = line_fields(first.withColumn("line", F.regexp_replace("line", "^﻿", "")))
    return parsed.select("file_name", F.when(F.col("_ok"), F.col("_fields")).alias("names"))


def header_columns(headers: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Where and how often each header names each column: ``file_name``,
    ``column``, ``position`` (from 1; 0 if absent) and ``times``."""
    found = [F.struct(F.lit(c).alias("column"), F.coalesce(F.array_position("names", c), F.lit(0)).alias("position"),
                      F.coalesce(F.size(F.filter("names", lambda name: name == c)), F.lit(0)).alias("times")) for c in columns]
    return headers.select("file_name", F.inline(F.array(*found)))


def parse_by_header(lines: DataFrame, headers: DataFrame, columns: Sequence[str] = ORDER_COLUMNS,
                    null_tokens: Sequence[str] = NULL_TOKENS, standard: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) of the files that name every column once, but not
    in the standard way: with further columns, or in another order. With
    ``standard``, files with the standard header count too."""
    once = reduce(and_, [F.size(F.filter("names", lambda name: name == c)) == 1 for c in columns])
    mapped = headers.where(once if standard else once & (F.col("names") != F.array(*map(F.lit, columns))))
    body = line_fields(lines.where("line_no > 1")).where("_text != ''").join(mapped, "file_name")
    ok = F.col("_ok") & (F.size("_fields") == F.size("names"))
    field = lambda c: F.get("_fields", (F.array_position("names", c) - 1).cast("int"))
    records = body.where(ok).select("file_name", "line_no", *[text_or_null(field(c), null_tokens).alias(c) for c in columns])
    return records, body.where(~ok).select("file_name", "line_no", F.col("line").alias("text"))


def land_by_header(lines: DataFrame, out: str, standard: bool = False) -> DataFrame:
    """Land the records of ``lines`` as ``orders`` and malformed lines as
    ``quarantine`` under ``out``, with the columns of every header as
    ``header_columns`` and those it lacks or repeats as ``header_faults``.
    ``standard`` as in ``parse_by_header``.
    Returns the records, read back."""
    def parse(new: DataFrame) -> dict[str, DataFrame]:
        headers = read_headers(new)
        named = header_columns(headers)
        records, malformed = parse_by_header(new, headers, standard=standard)
        return {"header_columns": named.where("times = 1"), "header_faults": named.where("times != 1"),
                "orders": records, "quarantine": malformed}

    land_files(lines, out, parse)
    return landed(lines.sparkSession, out, "orders").join(lines.select("file_name").distinct(), "file_name", "left_semi")

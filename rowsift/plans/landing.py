"""Landing: parse raw CSV order files held as text lines into order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsift.session import job_dir
from rowsift.sources.headers import land_by_header
from rowsift.sources.landing import NULL_TOKENS, land
from rowsift.sources.tables import ORDER_COLUMNS, read_table


def csv_landing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every landed file in ``landing_lines``, store records and
    malformed lines by load day, and return the records."""
    return land(read_table(spark, folder, "landing_lines"), job_dir(spark, "csv_landing_load", folder))


def landing_header_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Land the files of ``partner_lines`` that name the order columns in
    another order or among further ones, and return their records."""
    return land_by_header(read_table(spark, folder, "partner_lines"), job_dir(spark, "landing_header_mismatch", folder))


_FIELD = r'"(?:[^"]|"")*"|[^,"]*'
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NAMES = ORDER_COLUMNS

# Reference SQL: every line but the header, one trailing CR removed, empty
# lines skipped; a comma put in front of the line makes each field one
# non-empty match of ',field'.
CSV_LANDING_LOAD_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM landing_lines WHERE line_no > 1),
p AS (SELECT file_name, line_no, regexp_full_match(t, '({_FIELD})(,({_FIELD}))*') AS ok,
             regexp_extract_all(',' || t, ',({_FIELD})', 1) AS raw
      FROM l WHERE t <> ''),
u AS (SELECT file_name, line_no,
             list_transform(raw, lambda x: CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
      FROM p WHERE ok AND len(raw) = {len(_NAMES)})
SELECT file_name, line_no, {", ".join(f"CASE WHEN f[{i + 1}] IN ({_TOKENS}) THEN NULL ELSE f[{i + 1}] END AS {c}" for i, c in enumerate(_NAMES))}
FROM u"""


_LIST = "[" + ", ".join(f"'{c}'" for c in _NAMES) + "]"
_AT = "f[list_position(names, '{c}')]"

# Reference SQL: the header's fields are read like any others.
LANDING_HEADER_MISMATCH_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(CASE WHEN line_no = 1 THEN ltrim(line, '﻿') ELSE line END, '\\r$', '') AS t
           FROM partner_lines),
p AS (SELECT file_name, line_no, regexp_extract_all(',' || t, ',({_FIELD})', 1) AS raw
      FROM l WHERE t <> '' AND regexp_full_match(t, '({_FIELD})(,({_FIELD}))*')),
u AS (SELECT file_name, line_no,
             list_transform(raw, lambda x: CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f FROM p),
h AS (SELECT file_name, f AS names FROM u WHERE line_no = 1 AND f <> {_LIST}
      AND len(list_filter(f, lambda x: list_contains({_LIST}, x))) = {len(_NAMES)} AND list_has_all(f, {_LIST}))
SELECT file_name, line_no, {", ".join(f"CASE WHEN {_AT.format(c=c)} IN ({_TOKENS}) THEN NULL ELSE {_AT.format(c=c)} END AS {c}" for c in _NAMES)}
FROM u JOIN h USING (file_name) WHERE line_no > 1 AND len(f) = len(names)"""

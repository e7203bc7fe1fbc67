"""Writers. Tables are Parquet folders, so they live on shared storage and
survive the loss of any executor; CSV keeps whitespace so that padded values
stay evidence."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowsift.session import exists


CSV_ROWS = 1_000_000  # rows in a CSV file, which one task reads as a whole


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` replacing what is there, and return the
    written table read back, which cuts the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_table_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` only if no finished table is stored at ``path`` yet, then
    return the stored table (``CREATE TABLE IF NOT EXISTS ... AS``). What a
    stopped write left behind, which lacks the success marker, is rewritten."""
    if not exists(df.sparkSession, f"{path}/_SUCCESS"):
        return overwrite_table(df, path)
    return df.sparkSession.read.parquet(path)


def land_as_text(df: DataFrame, path: str, text_columns: list[str]) -> DataFrame:
    """Store ``df`` at ``path`` with ``text_columns`` cast to text, unless a
    table is already stored there; return the stored table. Keeping every
    field as text lets bad values survive loading."""
    from pyspark.sql import functions as F
    return create_table_if_absent(df.withColumns({c: F.col(c).cast("string") for c in text_columns}), path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV with doubled quotes, and leading and trailing whitespace kept."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("maxRecordsPerFile", CSV_ROWS)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV with an explicit all-text schema (no inference),
    keeping whitespace; an empty field is NULL, a quoted empty field is ''."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    # The writer leaves NULL unquoted-empty and quotes an empty string; a
    # null marker that no field holds keeps the two apart on reading.
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", uuid.uuid4().hex)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_csv(spark: SparkSession, path: str, columns: list[str], null_tokens: list[str] | None = None) -> DataFrame:
    """Read a headed CSV as text and turn the given missing-value markers
    into NULL (by default the markers a pandas reader treats as missing;
    'none', '-' and all-space text stay text)."""
    from pyspark.sql import functions as F
    from rowsift.sources.landing import NULL_TOKENS
    tokens = list(NULL_TOKENS if null_tokens is None else null_tokens)
    df = read_csv_text(spark, path, columns)
    return df.withColumns({c: F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c))
                           for c in columns})

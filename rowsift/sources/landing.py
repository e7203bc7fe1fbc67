"""Read landed CSV order files from their text lines.

Each file arrives as rows of (file_name, line_no, line). Parsing is a Spark
projection: one regular expression validates the whole line, and
``regexp_extract_all`` takes the fields, so no row leaves the JVM. A field is
either unquoted and free of double quotes, or wholly quoted with inner quotes
doubled; any other shape, or a field count other than the schema's, makes the
line malformed, and malformed lines are kept aside with their text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rowsift.sources.batches import Batches
from rowsift.sources.tables import ORDER_COLUMNS

# Field texts read as missing: the default missing-value markers of the
# pandas CSV reader. 'none', '-' and all-space text stay text.
NULL_TOKENS = ["", "N/A", "NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "#N/A", "#N/A N/A", "#NA",
               "<NA>", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", "n/a", "None"]

# Possessive, so that long fields and long lines need no backtracking.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*'
RECORD = rf"^(?:{FIELD})(?:,(?:{FIELD}))*+\z"
# A field starts at the beginning of the line or right after a comma.
FIELDS = rf"(?:^|(?<=,))({FIELD})"


def _unquote(f):
    quoted = f.startswith('"')
    return F.when(quoted, F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)


def line_fields(lines: DataFrame) -> DataFrame:
    """Add ``_text`` (the line without one trailing CR), ``_fields`` (unquoted
    field texts) and ``_ok`` (whether every field is well formed)."""
    raw = F.regexp_extract_all("_text", F.lit(FIELDS), 1)
    return (lines.withColumn("_text", F.regexp_replace("line", "\r\\z", ""))
                 .withColumns({"_ok": F.col("_text").rlike(RECORD), "_fields": F.transform(raw, _unquote)}))


def text_or_null(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """A field's text; NULL where it is one of the ``null_tokens``."""
    return F.when(field.isin(list(null_tokens)), F.lit(None).cast("string")).otherwise(field)


def parse_landing(lines: DataFrame, columns: Sequence[str] = ORDER_COLUMNS,
                  null_tokens: Sequence[str] = NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """(records, malformed): records carry file_name, line_no and one text
    column per schema column, NULL tokens made NULL; malformed lines carry
    file_name, line_no and the line text. Headers and empty lines are skipped."""
    body = line_fields(lines.where(F.col("line_no") > 1)).where("_text != ''")
    ok = F.col("_ok") & (F.size("_fields") == len(columns))
    records = body.where(ok).select(
        "file_name", "line_no", *[text_or_null(F.col("_fields")[i], null_tokens).alias(c) for i, c in enumerate(columns)])
    return records, body.where(~ok).select("file_name", "line_no", F.col("line").alias("text"))


def load_date(file_name: str = "file_name"):
    """The load day encoded in a landing path ``.../yyyy/MM/dd/...``."""
    ymd = F.regexp_extract(F.col(file_name), r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.try_to_date(F.nullif(ymd, F.lit("")), "yyyy/MM/dd")


def _landings(batches: Batches) -> DataFrame | None:
    """The last landing of every file: ``file_name``, ``landing`` and a digest
    of its lines. None before the first one."""
    files = batches.read("files")
    if files is None:
        return None
    last = F.max_by(F.struct("landing", "lines", "total", "mixed"), "landing")
    return files.groupBy("file_name").agg(last.alias("_last")).select("file_name", "_last.*")


def landed(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The rows of landed table ``name`` under ``out``, of each file only those
    of its last landing."""
    batches = Batches(spark, out)
    schema = spark.read.parquet(f"{out}/_schemas/{name}").schema
    stored = spark.read.schema(StructType([*schema, StructField("batch", IntegerType())])).parquet(f"{out}/{name}")
    last = _landings(batches).select("file_name", F.col("landing").alias("batch"))
    return stored.join(last, ["file_name", "batch"], "left_semi").select(schema.names)


def land_files(lines: DataFrame, out: str, parse: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Land the files in ``lines`` in the tables that ``parse`` makes of them,
    each by load day under ``out``.

    Every landing is a batch of its own and counts once all of its tables are
    written. Readers see a file as it was landed last, also if nothing but
    malformed lines or no line at all came of it then. Files whose lines are
    those of their last landing are left as they are.
    """
    spark = lines.sparkSession
    batches = Batches(spark, out)
    last = batches.last()
    number = 0 if last is None else last + 1
    line = F.xxhash64("line_no", "line")
    files = lines.groupBy("file_name").agg(F.count("*").alias("lines"), F.sum(line.cast("decimal(20,0)")).alias("total"), F.bit_xor(line).alias("mixed"))
    known = _landings(batches)
    if known is not None:
        files = files.join(known, ["file_name", "lines", "total", "mixed"], "left_anti")
    files = batches.write(number, "files", files.withColumn("landing", F.lit(number)))
    if known is not None and files.isEmpty():
        return
    for name, rows in parse(lines.join(files, "file_name", "left_semi")).items():
        rows.limit(0).write.mode("overwrite").parquet(f"{out}/_schemas/{name}")
        # Days are spread over as many tasks as their size asks for.
        (rows.withColumn("load_date", load_date()).hint("rebalance", "load_date")
             .write.mode("overwrite").partitionBy("load_date").parquet(f"{out}/{name}/batch={number}"))
    batches.commit(number)


def land(lines: DataFrame, out: str) -> DataFrame:
    """Parse ``lines`` and land records as ``orders`` and malformed lines as
    ``quarantine`` under ``out``. Returns the records of the files in ``lines``,
    read back."""
    land_files(lines, out, lambda new: dict(zip(("orders", "quarantine"), parse_landing(new))))
    return landed(lines.sparkSession, out, "orders").join(lines.select("file_name").distinct(), "file_name", "left_semi")

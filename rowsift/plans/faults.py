"""Fault injection over raw_orders, one query per injector, and the whole
corruption and recall jobs over a given clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsift.operators import faults as FI
from rowsift.operators.validation import flag_orders
from rowsift.session import ensure_checkpoint_dir
from rowsift.sources.sinks import overwrite_table
from rowsift.sources.tables import read_province_codes, read_raw_orders

SEED = 42


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_orders(spark, folder, position=False)


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return FI.inject_nulls(_raw(spark, folder), SEED)


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return FI.inject_duplicates(_raw(spark, folder), SEED)


def inject_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    return FI.inject_bad_values(_raw(spark, folder), SEED)


def inject_province_variants(spark: SparkSession, folder: str) -> DataFrame:
    return FI.inject_province_variants(_raw(spark, folder), read_province_codes(spark, folder), SEED)


def inject_price_faults(spark: SparkSession, folder: str) -> DataFrame:
    return FI.inject_price_faults(_raw(spark, folder), SEED)


def inject_date_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return FI.inject_date_shifts(_raw(spark, folder), SEED)


def inject_affixes(spark: SparkSession, folder: str) -> DataFrame:
    return FI.inject_affixes(_raw(spark, folder), SEED)


def inject_orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    return FI.inject_orphan_customers(_raw(spark, folder), SEED)


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    return FI.shuffle_rows(_raw(spark, folder), SEED)


DIRTY_ORDER = ["ingested_at", "source_file", "line_no", "_copy"]


def run_fault_injection(clean: DataFrame, codes: DataFrame, out: str, seed: int = SEED) -> DataFrame:
    """Write ``clean`` and its corrupted copy under ``out`` (Parquet; the
    dirty table carries ``shuffle_key`` for its seeded order and one flag per
    fault) and return rows per fault, read back from the dirty table."""
    stored = overwrite_table(clean, f"{out}/clean")
    dirty = overwrite_table(FI.corrupt_orders(stored, codes, seed), f"{out}/dirty")
    return FI.fault_counts(dirty)


def rule_recall(clean: DataFrame, codes: DataFrame, seed: int = SEED) -> DataFrame:
    """Corrupt ``clean`` with every injector, flag the result with the
    row-flagging rules, and report how many injected rows each rule caught.
    The corrupted table is checkpointed to the shared checkpoint folder
    before flagging, which scans it several times."""
    ensure_checkpoint_dir(clean.sparkSession)
    dirty = FI.corrupt_orders(clean, codes, seed).checkpoint()
    return FI.recall_report(flag_orders(dirty, codes, DIRTY_ORDER))

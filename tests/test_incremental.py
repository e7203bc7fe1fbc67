"""Tables kept by batches: the clean merge ends equal to the one-shot clean
table and the nightly alerts equal those of one pass, however the files or
nights are dealt to runs, and after a run stopped midway."""

import datetime as dt

from pyspark.sql import functions as F

from rowsift.operators.remediate import clean_table
from rowsift.plans.reconciliation import reconcile
from rowsift.sources.batches import Batches
from rowsift.sources.tables import ARRIVAL_TOTAL, read_raw_orders
from rowsift.streaming.incremental import merge_new_files
from tests.compare import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_equals_clean_table(spark, codes, tmp_path):
    raw, target = read_raw_orders(spark, data_dir("sf0.001")), str(tmp_path / "target")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for part in (3, 2, 1, 1):  # the last run finds no new file
        got = merge_new_files(raw.where(F.col("source_file") <= files[len(files) // part - 1]), codes, target)
    assert rows(got) == rows(clean_table(raw, codes, ARRIVAL_TOTAL))
    assert Batches(spark, target).last() == 2


def test_restart_after_partial_batch(spark, codes, tmp_path):
    raw, target = read_raw_orders(spark, data_dir("sf0.001")), str(tmp_path / "target")
    # A run that stopped before committing its first batch: some output, no marker.
    stopped = Batches(spark, target)
    stopped.write(0, "files", raw.select("source_file").distinct())
    stopped.write(0, "rows", raw.limit(3).select("order_id"))
    assert stopped.last() is None
    assert rows(merge_new_files(raw, codes, target)) == rows(clean_table(raw, codes, ARRIVAL_TOTAL))


def test_nights_alert_once(spark, tmp_path):
    raw = read_raw_orders(spark, data_dir("sf0.001"))
    whole, nightly = rows(reconcile(raw, str(tmp_path / "whole"))), str(tmp_path / "nightly")
    assert whole
    for through in (dt.date(2022, 9, 1), dt.date(2023, 7, 1), dt.date(2023, 7, 1), None, None):
        got = reconcile(raw, nightly, through)
    assert rows(got) == whole

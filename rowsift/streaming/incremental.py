"""Keep the audit's clean order table current as landing files arrive.

Each run takes all files not merged yet in one pass. Per order key only the
first-arriving row is ever considered, so a run contributes the first row of
each key it has not seen before, and that row enters the target only if it
passes the audit's validity test. The files, the first rows and the clean rows
of a run are one batch, committed last: a run cut off midway is redone under
the same number. Rerunning with no new files changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowsift import presets as P
from rowsift.operators.firsts import keep_first
from rowsift.operators.remediate import audit_repair, audit_valid
from rowsift.session import job_dir
from rowsift.sources.batches import Batches
from rowsift.sources.tables import ARRIVAL_TOTAL, read_province_codes, read_raw_orders


def merge_new_files(raw: DataFrame, codes: DataFrame, target: str, key: Sequence[str] = P.CLEAN_KEY,
                    order: Sequence[str] = ARRIVAL_TOTAL) -> DataFrame:
    """Merge every unmerged file of ``raw`` into the clean target at
    ``target``; returns the target's rows. Files must be merged in the order
    in which they arrived."""
    batches = Batches(raw.sparkSession, target)
    done, last = batches.read("files"), batches.last()
    rows = raw if done is None else raw.join(done, "source_file", "left_anti")
    batch = 0 if last is None else last + 1
    files = batches.write(batch, "files", rows.select("source_file").distinct())
    if last is None or not files.isEmpty():
        new, seen = keep_first(rows, key, order), batches.read("firsts")
        if seen is not None:
            new = new.join(seen, [new[k].eqNullSafe(seen[k]) for k in key], "left_anti")
        firsts = batches.write(batch, "firsts", new)
        batches.write(batch, "rows", audit_repair(firsts.where(audit_valid()), codes))
        batches.commit(batch)
    return batches.read("rows")


def incremental_clean_merge(spark: SparkSession, folder: str) -> DataFrame:
    return merge_new_files(read_raw_orders(spark, folder), read_province_codes(spark, folder),
                           job_dir(spark, "incremental_clean_merge", folder))

"""Files delivered again with corrections.

A shop may deliver an order file more than once, and its last delivery replaces
the earlier ones as a whole: orders that it no longer holds are withdrawn, and a
row that only a withdrawn one kept out of the clean table comes in.

The clean table isn't built anew for that. A delivery can only change the clean
orders of keys whose rows in its files are no longer those of the last delivery,
so those keys alone are cleaned again, from the stored rows of all files. They
are few, as a corrected file mostly repeats itself. Each delivery adds the keys
that it decided and their clean orders; readers take every key from the last
delivery that decided it. What a run stopped midway has written doesn't count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.operators.remediate import clean_table
from rowsift.sources.batches import Batches
from rowsift.sources.tables import ARRIVAL_TOTAL

FILE = "source_file"


def _last_deliveries(batches: Batches) -> DataFrame | None:
    """The last delivery of every file, with a digest of its rows."""
    files = batches.read("files")
    if files is None:
        return None
    last = F.max_by(F.struct("delivery", "rows", "total", "mixed"), "delivery")
    return files.groupBy(FILE).agg(last.alias("_last")).select(FILE, "_last.*")


def _digest(columns: Sequence[str]) -> Column:
    """Hash of a row. Hashes skip nulls, so the places of the nulls are hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _digests(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Number and order-free hash of each file's rows; zeros for an empty file."""
    row = _digest(rows.columns)
    found = rows.groupBy(FILE).agg(F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("total"), F.bit_xor(row).alias("mixed"))
    return files.join(found, FILE, "left").na.fill(0, ["rows", "mixed"]).withColumn("total", F.coalesce("total", F.lit(0).cast("decimal(30,0)")))


def _changed_keys(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys whose rows differ between ``before`` and ``after``."""
    sides = [side.select(*key, _digest(after.columns).alias("_row"), F.lit(n).alias("_n")) for side, n in ((before, -1), (after, 1))]
    return sides[0].union(sides[1]).groupBy(*key, "_row").agg(F.sum("_n").alias("_n")).where("_n != 0").select(*key).distinct()


def deliver(rows: DataFrame, files: DataFrame, codes: DataFrame, target: str, key: Sequence[str] = P.CLEAN_KEY,
            order: Sequence[str] = ARRIVAL_TOTAL) -> DataFrame:
    """Deliver the files named in ``files``, whose orders are those of ``rows``,
    to the tables under ``target``, and return the clean orders.

    A file without rows withdraws all that it held. Files delivered with the
    rows of their last delivery are left as they are. ``order`` must tell all
    rows apart.
    """
    batches, key = Batches(rows.sparkSession, target), list(key)
    last, known = batches.last(), _last_deliveries(batches)
    number = 0 if last is None else last + 1
    changed = _digests(files.select(FILE).distinct(), rows)
    if known is not None:
        changed = changed.join(known, [FILE, "rows", "total", "mixed"], "left_anti")
    changed = batches.write(number, "files", changed.withColumn("delivery", F.lit(number)))
    if known is not None and changed.isEmpty():
        return clean_orders(rows.sparkSession, target, key)
    new = batches.write(number, "orders", rows.join(changed, FILE, "left_semi").withColumn("delivery", F.lit(number)))
    # Clean orders have no null in their key, so rows with one decide nothing.
    current, decided = new.na.drop(subset=key), new.select(*key).limit(0)
    if known is not None:
        stored = batches.read("orders").na.drop(subset=key).join(known, [FILE, "delivery"], "left_semi").select(*new.columns)
        before = stored.join(changed, FILE, "left_semi")
        decided = _changed_keys(before.select(*rows.columns), current.select(*rows.columns), key)
        current = stored.join(changed, FILE, "left_anti").union(current)
    decided = batches.write(number, "keys", decided.withColumn("delivery", F.lit(number)))
    if known is not None:
        current = current.join(decided, key, "left_semi")
    batches.write(number, "clean", clean_table(current, codes, order).withColumn("delivery", F.lit(number)))
    batches.commit(number)
    return clean_orders(rows.sparkSession, target, key)


def clean_orders(spark: SparkSession, target: str, key: Sequence[str] = P.CLEAN_KEY) -> DataFrame:
    """The clean orders under ``target``, as the last deliveries leave them."""
    batches = Batches(spark, target)
    decided = batches.read("keys").groupBy(*key).agg(F.max("delivery").alias("_decided"))
    clean = batches.read("clean")
    return (clean.join(decided, list(key), "left").where("_decided is null or delivery = _decided")
                 .select(*[c for c in clean.columns if c != "delivery"]))

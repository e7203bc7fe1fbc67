"""Drop re-sent orders at ingestion.

Walking rows in arrival order, a row is kept unless a kept row with the same
duplicate key arrived at most ``window`` earlier. The stream runs in
micro-batches; the state carried between them is, per key, the arrival time
of its last kept row, held in a Parquet state table and pruned to keys kept
within the last window.

A row's successor is the first row of its key more than ``window`` later; the
kept rows are those reached from a key's first one by going from successor to
successor. Keys that arrive at one instant only have no successors to look up,
and whole rows are shuffled once, at the end. All successors are looked up at once, within short stretches of
time, so an order that is sent without pause is spread over many tasks. Then
every round doubles the length of the jumps: a key with 30 kept rows in a
micro-batch takes five rounds, however many rows it has.
Outputs and state are written under the batch number and a commit marker last,
so a replayed batch rewrites exactly the same folders and readers see committed
batches only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.session import ensure_checkpoint_dir, is_directory, job_dir
from rowsift.sources.tables import ARRIVAL, RAW_COLUMNS, table_path
from rowsift.streaming.sources import order_stream, run_once, table_stream

WEEK_SECONDS = 7 * 24 * 3600
STRETCHES = 256     # parts of a window in which successors are looked up
_EPOCH = dt.datetime(1970, 1, 1)


def arrival_micros(col: str = "ingested_at") -> Column:
    """Microseconds from 1970-01-01 on the wall clock of a timestamp without
    time zone, so differences never depend on the session's zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(col))


def successors(nodes: DataFrame, window_us: int) -> DataFrame:
    """For each of the distinct ``nodes`` (``_key``, ``_us``) the time ``_next``
    of its key's first node more than ``window_us`` later, where there is one."""
    stretch = lambda at: F.floor(at / F.lit(max(1, window_us // STRETCHES))).alias("_stretch")
    own = nodes.select("_key", "_us", F.col("_us").alias("_at"), F.lit(True).alias("_real"))
    ends = nodes.select("_key", "_us", (F.col("_us") + window_us).alias("_at"), F.lit(False).alias("_real"))
    placed = own.union(ends).select("*", stretch(F.col("_at")))
    real = F.when(F.col("_real"), F.col("_at"))

    # From the latest backwards: the last real node seen is the next one.
    backwards = Window.partitionBy("_key", "_stretch").orderBy(F.desc("_at"), "_real").rowsBetween(Window.unboundedPreceding, 0)
    within = placed.withColumn("_next", F.min(real).over(backwards)).where("not _real")
    later = Window.partitionBy("_key").orderBy(F.desc("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = placed.groupBy("_key", "_stretch").agg(F.min(real).alias("_first")).withColumn("_beyond", F.min("_first").over(later))
    return (within.join(beyond, ["_key", "_stretch"]).select("_key", "_us", F.coalesce("_next", "_beyond").alias("_next"))
                  .where("_next is not null"))


def reached(starts: DataFrame, jumps: DataFrame) -> DataFrame:
    """All nodes on the way from ``starts`` (``_key``, ``_us``) along ``jumps``
    (``_key``, ``_us``, ``_next``), which get twice as long every round."""
    found, on_the_way = starts, starts
    while True:
        jumps = jumps.checkpoint()
        new = on_the_way.join(jumps, ["_key", "_us"]).select("_key", F.col("_next").alias("_us")).checkpoint()
        if new.isEmpty():
            return found
        found, on_the_way = found.union(new), on_the_way.union(new)
        onwards = jumps.select("_key", F.col("_us").alias("_next"), F.col("_next").alias("_far"))
        jumps = jumps.join(onwards, ["_key", "_next"]).select("_key", "_us", F.col("_far").alias("_next"))


def dedup_batch(batch: DataFrame, state: DataFrame | None, key: Sequence[str] = P.DUPLICATE_KEY,
                window_seconds: int = WEEK_SECONDS, order: Sequence[str] = ARRIVAL) -> tuple[DataFrame, DataFrame]:
    """(kept rows, new state) for one micro-batch given the previous state
    (``key`` columns and ``last_us``). Rows arrive in ``order``, time first. An
    empty batch leaves the state as it is."""
    columns, window_us = batch.columns, window_seconds * 1_000_000
    ensure_checkpoint_dir(batch.sparkSession)
    rows = batch.withColumns({"_key": F.struct(*key), "_us": arrival_micros(order[0])}).where("_us is not null")
    arrivals = rows.select("_key", "_us", F.lit(False).alias("_past"))
    if state is not None:
        arrivals = arrivals.union(state.select(F.struct(*key), "last_us", F.lit(True)))
    past, new = (F.max(F.when(c, F.col("_us"))) for c in (F.col("_past"), ~F.col("_past")))
    keys = arrivals.groupBy("_key").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                                        past.alias("_kept"), new.alias("_new")).checkpoint()

    # Most keys come at a single instant; only the others are walked.
    several = F.col("_new").isNotNull() & (F.col("_kept").isNotNull() | (F.col("_first") < F.col("_last")))
    walked = keys.where(several).select("_key", F.coalesce("_kept", "_first").alias("_us")).checkpoint()
    # Stored before they are grouped, so that Spark can split a key that many rows share.
    repeated = arrivals.join(walked.select("_key"), "_key", "left_semi").checkpoint()
    nodes = repeated.groupBy("_key", "_us").agg(F.max("_past").alias("_past")).checkpoint()
    on_the_way = reached(walked, successors(nodes.select("_key", "_us"), window_us))
    dropped = nodes.join(on_the_way.withColumn("_reached", F.lit(True)), ["_key", "_us"], "left").where("_past or _reached is null")

    # Of the rows of one instant only the first can be kept.
    whole = [*order, *[c for c in columns if c not in order and c not in key]]
    kept = (rows.groupBy("_key", "_us").agg(F.min(F.struct(*whole)).alias("_row")).join(dropped, ["_key", "_us"], "left_anti")
                .select(*[F.col(f"_row.{c}" if c in whole else f"_key.{c}").alias(c) for c in columns]))
    last = keys.where(~several).select("_key", F.col("_last").alias("last_us")).union(
        on_the_way.groupBy("_key").agg(F.max("_us").alias("last_us")))
    last = (last.crossJoin(F.broadcast(keys.agg(F.max("_new").alias("_max"))))
                .where(F.col("_max").isNull() | (F.col("last_us") >= F.col("_max") - window_us)))
    return kept, last.select("_key.*", "last_us")


class DedupSink:
    """Batch-numbered kept rows and state under ``table``; commit markers last."""

    def __init__(self, table: str, key: Sequence[str] = P.DUPLICATE_KEY, window_seconds: int = WEEK_SECONDS,
                 order: Sequence[str] = ARRIVAL):
        self.table, self.key, self.window, self.order = table, list(key), window_seconds, list(order)

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        path = f"{self.table}/_commits"
        return spark.read.parquet(path) if is_directory(spark, path) else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = self._commits(spark)
        before = None
        if commits is not None:
            before = commits.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        state = spark.read.parquet(f"{self.table}/state/batch_id={before}") if before is not None else None
        kept, new_state = dedup_batch(batch, state, self.key, self.window, self.order)
        kept.write.mode("overwrite").parquet(f"{self.table}/kept/batch_id={batch_id}")
        new_state.write.mode("overwrite").parquet(f"{self.table}/state/batch_id={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite") \
            .parquet(f"{self.table}/_commits/batch_id={batch_id}")

    def kept(self, spark: SparkSession) -> DataFrame:
        """Kept rows of committed batches (a semi join with the commit markers)."""
        commits = self._commits(spark)
        kept = spark.read.parquet(f"{self.table}/kept")
        if commits is None:
            return kept.where(F.lit(False)).drop("batch_id")
        return kept.join(commits.select("batch_id").distinct(), "batch_id", "left_semi").drop("batch_id")


def dedup_stream(orders: DataFrame, table: str, checkpoint: str, key: Sequence[str] = P.DUPLICATE_KEY,
                 window_seconds: int = WEEK_SECONDS, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Run the dedup over a stream of orders until caught up; return the kept rows."""
    sink = DedupSink(table, key, window_seconds, order)
    run_once(lambda: orders.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return sink.kept(orders.sparkSession)


def streaming_dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "streaming_dedup_orders", folder)
    stream = order_stream(spark, table_path(folder, "raw_orders"))
    return dedup_stream(stream.select(*RAW_COLUMNS), f"{out}/dedup", f"{out}/_checkpoint")


def streaming_dedup_orders_skew(spark: SparkSession, folder: str) -> DataFrame:
    """The order messages of shops without re-sent ones. A stuck sender's order
    may be any share of them."""
    out = job_dir(spark, "streaming_dedup_orders_skew", folder)
    return dedup_stream(table_stream(spark, table_path(folder, "order_feed")), f"{out}/dedup", f"{out}/_checkpoint",
                        order=("received_at", "message_id"))


_KEY = P.DUPLICATE_KEY
_SAME_KEY = " AND ".join(f"r.{k} IS NOT DISTINCT FROM w.{k}" for k in _KEY)



def _walk_sql(table: str, time: str, place: str, columns: Sequence[str]) -> str:
    """Walk each key's rows in arrival order, carrying the last kept arrival; a
    row is kept when it comes more than a week after it."""
    late = f"epoch_us(r.{time}) - epoch_us(w.last_kept) > {WEEK_SECONDS * 1_000_000}"
    return f"""
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(_KEY)} ORDER BY {time}, {place}) AS rn FROM {table}),
walk AS (
  SELECT {", ".join(_KEY)}, rn, {time} AS last_kept, true AS kept FROM r WHERE rn = 1
  UNION ALL
  SELECT {", ".join("r." + k for k in _KEY)}, r.rn, CASE WHEN {late} THEN r.{time} ELSE w.last_kept END, {late}
  FROM walk w JOIN r ON {_SAME_KEY} AND r.rn = w.rn + 1)
SELECT {", ".join("r." + c for c in columns)} FROM r JOIN walk w ON {_SAME_KEY} AND r.rn = w.rn WHERE w.kept"""


STREAMING_DEDUP_ORDERS_SQL = _walk_sql("raw_orders", "ingested_at", "source_file, line_no", RAW_COLUMNS)
STREAMING_DEDUP_ORDERS_SKEW_SQL = _walk_sql("order_feed", "received_at", "message_id", [
    "message_id", "received_at", "order_id", "customer_id", "order_date", "unit_price", "quantity", "status"])

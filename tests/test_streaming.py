"""Streaming jobs give the batch answer whatever the batch boundaries, and
resume from their checkpoints without losing or repeating rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rowsift.streaming import dedup
from rowsift.streaming.dedup import WEEK_SECONDS, dedup_stream
from rowsift.streaming.row_flags import day_counts, latest_counts, upsert_counts
from rowsift.streaming.sources import order_stream
from rowsift.sources.tables import ARRIVAL, RAW_COLUMNS
from tests.compare import data_dir


def walk(rows):
    """Sequential reference: keep a row unless a kept row of its key arrived
    at most a week earlier."""
    last, kept = {}, []
    key = ("order_id", "customer_id", "order_date", "unit_price", "quantity")
    for r in sorted(rows, key=lambda r: tuple(r[c] for c in ARRIVAL)):
        k = tuple(r[c] for c in key)
        t = r["ingested_at"]
        if k not in last or (t - last[k]) > dt.timedelta(seconds=WEEK_SECONDS):
            last[k] = t
            kept.append(tuple(r[c] for c in RAW_COLUMNS))
    return sorted(kept, key=repr)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """raw_orders split into one Parquet file per quarter, as a landing folder."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "raw_orders.parquet"))
    folder = str(tmp_path_factory.mktemp("landing"))
    for i, (lo, hi) in enumerate([("2000-01-01", "2022-07-01"), ("2022-07-01", "2023-04-01"),
                                  ("2023-04-01", "2024-01-01"), ("2024-01-01", "2100-01-01")]):
        part = src.where((F.col("ingested_at") >= F.lit(lo).cast("timestamp_ntz"))
                         & (F.col("ingested_at") < F.lit(hi).cast("timestamp_ntz")))
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return src, folder


def test_dedup_stream_matches_sequential_walk(spark, landing, tmp_path):
    src, folder = landing
    want = walk([r.asDict() for r in src.collect()])
    for batches, path in ((None, f"{folder}/part*"), (1, None)):
        out = str(tmp_path / f"kept{batches}")
        if path:
            stream = order_stream(spark, os.path.join(data_dir("sf0.001"), "raw_orders.parquet"))
        else:
            stream = (spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1)
                      .option("recursiveFileLookup", True).parquet(folder).select(*RAW_COLUMNS))
        kept = dedup_stream(stream, out, out + "_ckpt")
        got = sorted((tuple(r) for r in kept.select(*RAW_COLUMNS).collect()), key=repr)
        assert got == want
        again = dedup_stream(stream, out, out + "_ckpt")
        assert sorted((tuple(r) for r in again.select(*RAW_COLUMNS).collect()), key=repr) == want


def test_frequent_keys_and_empty_batches(spark, tmp_path):
    """Keys repeated all the time are kept once a week, and a batch without
    rows forgets nothing."""
    # Made-up re-sends of two orders over five weeks, one with exact copies.
    t0 = dt.datetime(2024, 1, 1)
    base = {c: "x" for c in RAW_COLUMNS}
    rows = []
    for i in range(120):
        for key in ("A", "B"):
            r = dict(base, source_file=f"f{i // 7}.csv", line_no=i, order_id=key,
                     ingested_at=t0 + dt.timedelta(hours=7 * i), customer_id=None)
            rows.append(r)
            if key == "A" and i % 10 == 0:
                rows.append(dict(r))
    for i in range(30):
        rows.append(dict(base, source_file="g.csv", line_no=i, order_id=f"C{i}", ingested_at=t0, customer_id=None))
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'timestamp_ntz' if c == 'ingested_at' else 'string'}"
                       for c in RAW_COLUMNS)
    df = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], schema)
    from rowsift.streaming.dedup import dedup_batch
    kept, state = dedup_batch(df, None)
    got = sorted((tuple(r) for r in kept.select(*RAW_COLUMNS).collect()), key=repr)
    assert got == walk(rows)
    # Only keys kept within the last week of the batch stay in the state.
    assert state.count() == 2
    none, after = dedup_batch(df.limit(0), state)
    assert none.count() == 0 and sorted(after.collect()) == sorted(state.collect())


def test_only_repeated_keys_are_walked(spark, monkeypatch):
    # Made-up orders, of which only A arrives at two instants.
    t0 = dt.datetime(2024, 1, 1)
    rows = [("A", t0, 1), ("A", t0 + dt.timedelta(days=1), 2), ("B", t0, 3), ("B", t0, 4), ("C", t0, 5), (None, t0, 6)]
    looked_up, successors = [], dedup.successors
    monkeypatch.setattr(dedup, "successors", lambda nodes, window: looked_up.append(nodes.count()) or successors(nodes, window))
    orders = spark.createDataFrame(rows, "order_id string, at timestamp_ntz, line_no int")
    kept, _ = dedup.dedup_batch(orders, None, key=["order_id"], order=("at", "line_no"))
    assert sorted(r["line_no"] for r in kept.collect()) == [1, 3, 5, 6]
    assert looked_up == [2]


def _parts(src):
    """raw_orders split by load time into four chronological slices."""
    bounds = [("2000-01-01", "2022-07-01"), ("2022-07-01", "2023-04-01"),
              ("2023-04-01", "2024-01-01"), ("2024-01-01", "2100-01-01")]
    return [src.where((F.col("ingested_at") >= F.lit(lo).cast("timestamp_ntz"))
                      & (F.col("ingested_at") < F.lit(hi).cast("timestamp_ntz"))) for lo, hi in bounds]


def _stream(spark, schema, folder):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(folder).select(*RAW_COLUMNS))


def test_day_counts_resume_after_stop(spark, landing, tmp_path, codes):
    src, _ = landing
    folder, table, ckpt = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    parts = _parts(src)
    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(f"{folder}/part{i}")
    upsert_counts(day_counts(_stream(spark, src.schema, folder), codes), table, ckpt)
    # New files land while the job is stopped; the restart resumes from the checkpoint.
    for i in (2, 3):
        parts[i].coalesce(1).write.parquet(f"{folder}/part{i}")
    upsert_counts(day_counts(_stream(spark, src.schema, folder), codes), table, ckpt)
    got = {r["load_date"]: r["rows"] for r in latest_counts(spark, table).collect()}
    want = {r["d"]: r["n"] for r in src.groupBy(F.to_date("ingested_at").alias("d")).agg(F.count("*").alias("n")).collect()}
    assert got == want
    assert spark.read.parquet(table).select("batch_id").distinct().count() == 4


def test_dedup_resumes_with_state(spark, landing, tmp_path):
    src, _ = landing
    folder, table, ckpt = str(tmp_path / "in"), str(tmp_path / "kept"), str(tmp_path / "ckpt")
    parts = _parts(src)
    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(f"{folder}/part{i}")
    dedup_stream(_stream(spark, src.schema, folder), table, ckpt)
    for i in (2, 3):
        parts[i].coalesce(1).write.parquet(f"{folder}/part{i}")
    kept = dedup_stream(_stream(spark, src.schema, folder), table, ckpt)
    got = sorted((tuple(r) for r in kept.select(*RAW_COLUMNS).collect()), key=repr)
    assert got == walk([r.asDict() for r in src.collect()])

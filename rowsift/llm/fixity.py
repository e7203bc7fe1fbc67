"""Fixity audit of WARC replicas with Merkle trees.

Each record of an archive file is hashed. A leaf of the file's tree covers a
range of offsets and hashes its records in order; every node above covers
``FANOUT`` ranges. Equal roots prove equal replicas. Where roots differ, only
the differing branches are followed down, to the offset ranges and at last to
the records that were changed, lost or added.

Trees are keyed by file and range, so a file of any size is built by many
tasks, and no group has more members than a range has records or a node has
branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsift.llm.storage import stored

RANGE_BYTES = 1 << 20   # offsets under one leaf
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """SHA-256 of every record: ``file``, ``offset``, ``hash``. ``records`` has
    ``file``, ``offset`` and ``record`` (binary or text; a null record differs
    from an empty one)."""
    return records.select("file", "offset", F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null")).alias("hash"))


def merkle_tree(hashes: DataFrame, height: int) -> DataFrame:
    """All nodes above the records: ``file``, ``level`` (0 for leaves),
    ``node`` (place among its level) and ``hash``. Level ``height`` is the root."""
    def joined(rows: DataFrame, node, place: str) -> DataFrame:
        members = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), "hash")))
        listed = F.array_join(F.transform(members, lambda m: F.concat_ws(":", m["place"], m["hash"])), ",")
        return rows.groupBy("file", node.alias("node")).agg(F.sha2(listed, 256).alias("hash"))

    level = stored(joined(hashes, F.floor(F.col("offset") / RANGE_BYTES), "offset"), "merkle-leaves")
    tree = level.withColumn("level", F.lit(0))
    for height_ in range(1, height + 1):
        level = stored(joined(level, F.floor(F.col("node") / FANOUT), "node"), "merkle-level")
        tree = tree.unionByName(level.withColumn("level", F.lit(height_)))
    return tree


def compare_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """One row per record that differs: ``file``, ``offset`` and ``fault``
    (``changed``, ``missing`` or ``added`` in the replica).

    Both have ``file``, ``offset`` and ``record``. Repeated rows are records
    too: a replica that repeats one differs. Null files or offsets are places
    like any other. Empty replicas miss everything; two empty ones agree.
    """
    hashes = [stored(record_hashes(r), "record-hashes") for r in (original, replica)]
    last = max((h.agg(F.max("offset")).first()[0] or 0) for h in hashes)
    height = 0
    while last // RANGE_BYTES >= FANOUT ** height:
        height += 1
    trees = [merkle_tree(h, height) for h in hashes]

    def differing(level: int, branches: DataFrame | None) -> DataFrame:
        a, b = (t.where(F.col("level") == level).select("file", "node", "hash") for t in trees)
        if branches is not None:
            a, b = (_under(t, branches, F.floor(F.col("node") / FANOUT)) for t in (a, b))
        return stored(_unequal(a, b, "node").select("file", "node"), "differing")

    branches = None
    for level in range(height, -1, -1):
        branches = differing(level, branches)
    a, b = (_under(h, branches, F.floor(F.col("offset") / RANGE_BYTES)) for h in hashes)
    return _unequal(a, b, "offset").select("file", "offset", F.when(F.col("b").isNull(), "missing")
                                           .when(F.col("a").isNull(), "added").otherwise("changed").alias("fault"))


def _under(rows: DataFrame, branches: DataFrame, parent) -> DataFrame:
    """The ``rows`` below differing ``branches``."""
    keyed = rows.withColumn("_parent", parent)
    return keyed.join(branches, keyed["file"].eqNullSafe(branches["file"]) & keyed["_parent"].eqNullSafe(branches["node"]), "left_semi").drop("_parent")


def _unequal(a: DataFrame, b: DataFrame, place: str) -> DataFrame:
    """Places of ``a`` and ``b`` whose hashes differ, with both as ``a``, ``b``."""
    sides = a.select("file", place, F.col("hash").alias("a"), F.lit(None).cast("string").alias("b")).union(
        b.select("file", place, F.lit(None), "hash"))
    own = lambda side: F.array_join(F.array_sort(F.collect_list(side)), ",")
    both = sides.groupBy("file", place).agg(F.count("a").alias("n_a"), F.count("b").alias("n_b"), own("a").alias("a"), own("b").alias("b"))
    return both.where("a != b").select("file", place, F.when(F.col("n_a") > 0, F.col("a")).alias("a"), F.when(F.col("n_b") > 0, F.col("b")).alias("b"))

"""Merkle manifest of a table, with a proof for every row.

Rows are hashed to leaves and ranked within their group. Every node covers an
interval of leaf ranks and hashes the nodes below it; groups' roots are the
leaves of one last tree, whose root stands for the whole table. A row's proof
are the siblings on its way to that root: whoever has them and the root can
tell whether a copy of the row is genuine, without the rest of the table.

Trees are built and read ``LEVELS`` levels at a time. A block of nodes is folded
by one task, its top node is a member of a block further up, and a node finds
its ancestors by joining with the block whose interval contains its own. So no
block or join key has more than ``fanout ** LEVELS`` members, whatever the size
of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsift.llm.storage import stored

LEVELS = 8
FOLDED = "lo long, hi long, hash string, paths array<array<struct<before:string,after:string>>>"


def row_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two
    rows are written alike; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` from 0 in the given order. All tasks sort
    and count their own range of rows."""
    spot = F.monotonically_increasing_id()
    placed = stored(rows.orderBy(*order).withColumn("_part", F.shiftright(spot, 33)).withColumn("_at", spot.bitwiseAND((1 << 33) - 1)), "sorted")
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.join(parts.select("_part", before.alias("_before")), "_part").withColumn("rank", F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")


def fold_block(nodes: list[tuple[int, int, str]], levels: int, fanout: int) -> tuple[tuple[int, int, str], list[list[dict]]]:
    """The top node over neighbouring ``nodes`` (lo, hi, hash), ``levels`` up,
    and for each of them the siblings ``before`` and ``after`` it on the way."""
    tree = [nodes]
    for _ in range(levels):
        runs = [tree[-1][i:i + fanout] for i in range(0, len(tree[-1]), fanout)]
        tree.append([(run[0][0], run[-1][1], hashlib.sha256("".join(h for _, _, h in run).encode()).hexdigest()) for run in runs])
    paths = []
    for place, (lo, hi, _) in enumerate(nodes):
        path = []
        for level in tree[:-1]:
            place //= fanout
            # What the parent's interval holds beside the node's own.
            run = level[place * fanout:(place + 1) * fanout]
            path.append({"before": "".join(h for _, end, h in run if end <= lo), "after": "".join(h for start, _, h in run if start >= hi)})
        paths.append(path)
    return tree[-1][0], paths


def fold_blocks(nodes: pd.Series, levels: pd.Series, fanout: pd.Series) -> pd.DataFrame:
    """``fold_block`` of every block: its top node and the paths to it."""
    done = [fold_block([(n["lo"], n["hi"], n["hash"]) for n in block], *size) for block, *size in zip(nodes, levels, fanout)]
    return pd.DataFrame([(*top, paths) for top, paths in done], columns=["lo", "hi", "hash", "paths"])


def merkle_paths(leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """The rows of ``leaves`` with the ``root`` of their tree and their
    ``path``, the siblings from the leaf to the root. ``leaves`` has ``tree``,
    ``rank`` (from 0 without gaps in each tree) and ``hash``, and may have more
    columns. A lone leaf is its own root."""
    sizes = stored(leaves.groupBy("tree").agg(F.count("*").alias("leaves")), "tree-sizes")
    most = sizes.agg(F.max("leaves")).first()[0] or 0
    nodes = leaves.select("tree", F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "hash", F.struct(*leaves.columns).alias("row"))
    folded = F.pandas_udf(fold_blocks, FOLDED)
    floors, width = [], 1           # width: leaves under a node of this floor
    while not floors or width < most:
        # Levels that are left until one node covers all leaves of a tree.
        left = sum((F.col("leaves") > width * fanout ** i).cast("int") for i in range(LEVELS))
        block = F.floor(F.col("lo") / F.lit(width * fanout ** LEVELS))
        members = F.array_sort(F.collect_list(F.struct("lo", "hi", "hash", *(["row"] if not floors else []))))
        blocks = nodes.join(sizes, "tree").groupBy("tree", block.alias("block"), left.alias("levels")).agg(members.alias("nodes"))
        bare = F.transform("nodes", lambda n: F.struct(n["lo"].alias("lo"), n["hi"].alias("hi"), n["hash"].alias("hash")))
        tops = blocks.select("tree", "nodes", folded(bare, "levels", F.lit(fanout)).alias("top"))
        floors.append(stored(tops.select("tree", F.struct("top.lo", "top.hi", "top.hash").alias("top"),
                                         F.inline(F.arrays_zip("nodes", F.col("top.paths").alias("path")))), "merkle-nodes"))
        nodes = floors[-1].where("nodes.lo = top.lo").select("tree", "top.*")
        width *= fanout ** LEVELS

    above = floors.pop()
    for floor in reversed(floors):
        child, parent = floor.alias("child"), above.alias("parent")
        contained = ((F.col("child.tree") == F.col("parent.tree")) & (F.col("child.top.lo") == F.col("parent.nodes.lo"))
                     & (F.col("child.nodes.hi") <= F.col("parent.nodes.hi")))
        above = child.join(parent, contained).select("child.tree", "child.nodes", "parent.top", F.concat("child.path", "parent.path").alias("path"))
    return above.select("nodes.row.*", F.col("top.hash").alias("root"), "path")


def climb(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def verified_rows(docs: DataFrame, fields: Sequence[str], received: Sequence[str], id_col: str = "doc_id",
                  group_col: str = "lang", fanout: int = 2) -> DataFrame:
    """Build the manifest of ``docs`` over ``fields`` and verify every row's
    received values, which are in the columns ``received``, by its proof.

    One row per document: ``doc_id``, ``leaf``, ``subroot`` (of its group),
    ``root``, ``proof_sha256`` (hash of all siblings, from the leaf up),
    ``folded_root`` (from the received values) and ``verified``. Nulls are
    values like any other; null groups and ids come first. Repeated rows are
    leaves of their own. Empty ``docs`` give no rows.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("group"), row_hash([F.col(f) for f in fields]).alias("leaf"),
                      row_hash([F.col(f) for f in received]).alias("received"))
    rows = ranked(own, F.asc_nulls_first("group"), F.asc_nulls_first("doc_id"), F.col("leaf"), F.col("received"))
    groups = stored(rows.groupBy("group").agg(F.min("rank").alias("tree")), "groups").withColumnRenamed("group", "_group")
    leaves = rows.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("rank") - F.col("tree")).alias("rank"), F.col("leaf").alias("hash"), "doc_id", "received")
    proven = merkle_paths(leaves, fanout).withColumnsRenamed({"hash": "leaf", "root": "subroot", "path": "lower"})

    subroots = stored(proven.where("rank = 0").select("tree", F.col("subroot").alias("hash")), "subroots")
    numbered = ranked(subroots, F.col("tree")).select(F.lit(0).alias("tree"), "rank", "hash", F.col("tree").alias("group"))
    upper = merkle_paths(numbered, fanout).select(F.col("group").alias("tree"), "root", F.col("path").alias("upper"))

    proven = proven.join(upper, "tree").withColumn("path", F.concat("lower", "upper"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          climb(F.col("received"), F.col("path")).alias("folded_root"))
                  .withColumn("verified", F.col("folded_root") == F.col("root")))

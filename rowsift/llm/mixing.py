"""Mixing document sources to target weights.

A document may belong to several sources. Documents are aggregated by the set
of sources they belong to, and a min-cost flow routes the words of each set to
the quotas of its sources. Repeating words costs more with every repetition,
so the flow repeats nothing while fresh words can fill a quota. Its result,
one number of words per set, is then met by whole documents in a seeded order.

Only totals per source and per set reach the driver. The documents are
selected by running totals over ranges of their seeded order, so no task ever
holds a whole source.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rowsift.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights: dict, most_repeats: int) -> dict:
    """Words per source: all words shared by weight, no source above
    ``most_repeats`` times its size, the excess shared again by weight."""
    targets = dict.fromkeys(sizes, 0.0)
    open_, left = {s for s, n in sizes.items() if n > 0}, float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most_repeats * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(pools: dict[tuple, int], quotas: dict, most_repeats: int) -> dict[tuple, int]:
    """Min-cost flow of words from pools, keyed by their tuple of sources, to
    source quotas; the n-th use of a pool costs n - 1 a word. Returns the words
    taken from each pool. Augments along cheapest paths, so the flow is the
    cheapest of the largest ones."""
    arcs: list[list] = []  # to, room, cost; the reverse arc is at index ^ 1
    out = defaultdict(list)

    def arc(a, b, room, cost):
        for node, other, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[node].append(len(arcs))
            arcs.append([other, r, c])

    everything = sum(pools.values()) * most_repeats
    for pool, size in pools.items():
        for use in range(most_repeats):
            arc("from", ("pool", pool), size, use)
        for source in pool:
            arc(("pool", pool), ("source", source), everything, 0)
    for source, quota in quotas.items():
        arc(("source", source), "to", round(quota), 0)
    while True:
        cost, via, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for i in out[node]:
                to, room, c = arcs[i]
                if room and cost[node] + c < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + c, i
                    queue.append(to)
        if "to" not in cost:
            break
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        room = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= room
            arcs[i ^ 1][1] += room
    return {pool: sum(arcs[i ^ 1][1] for i in out["from"] if arcs[i][0] == ("pool", pool)) for pool in pools}


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the range of a pool's order that its words end in, select the
    documents that still fit, in order, and one more if that comes nearer."""
    rows = rows.sort_values(["order", "size"], kind="stable")
    left, sizes = int(rows["left"].iloc[0]), rows["size"].tolist()
    picked = []
    for n in sizes:
        picked.append(n <= left)
        left -= n if picked[-1] else 0
    skipped = [i for i, p in enumerate(picked) if not p]
    nearest = min(skipped, key=lambda i: sizes[i], default=None)
    if nearest is not None and sizes[nearest] - left < left:
        picked[nearest] = True
    return rows.assign(extra=picked).drop(columns=["order", "left"])


def mix_sources(docs: DataFrame, sources: Column, size: Column, weights: Sequence[float],
                most_repeats: int = 3, seed: int = 7, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: its ``keep`` columns, ``size``, ``sources``,
    ``copies`` (0 to ``most_repeats``), ``taken`` = copies x size, and the
    ``source_sizes`` and ``targets`` of its sources, in their order. These
    replace kept columns of the same name.

    ``sources`` is a column of string arrays; a null or empty array counts as
    the null source. Sources by code point, null last, take the ``weights`` in
    turn. A source's size is the words of all documents in it. The first
    ``keep`` column seeds the order of selection; repeated rows count as
    documents of their own. Wordless documents fill no quota.
    """
    own = F.array_sort(F.array_distinct(sources))
    unsourced = F.array(F.lit(None).cast("string"))
    rows = stored(docs.select(F.struct(*keep).alias("row"), size.cast("long").alias("size"),
                              F.when(F.size(own) > 0, own).otherwise(unsourced).alias("sources")), "sizes")
    totals = rows.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    pools = {tuple(r["sources"]): r["words"] for r in totals}
    sizes: dict = defaultdict(int)
    for pool, words in pools.items():
        for s in pool:
            sizes[s] += words
    named = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(named)}, most_repeats)
    flow = route(pools, targets, most_repeats)

    # A pool's seeded order is cut into about sqrt(n) ranges, so that both the
    # running total over ranges and the range it ends in are small.
    plan = stored(docs.sparkSession.createDataFrame(
        [(i, r["sources"], flow[p] // max(r["words"], 1), flow[p] % max(r["words"], 1), math.isqrt(r["n"]) // 8 + 1,
          [sizes[s] for s in p], [targets[s] for s in p]) for i, r in enumerate(totals) for p in [tuple(r["sources"])]],
        "pool int, sources array<string>, whole long, rest long, ranges long, source_sizes array<long>, targets array<double>"), "plan")
    dealt = (rows.join(plan, "sources").withColumn("order", F.xxhash64(F.lit(seed), F.col("row")[keep[0]], "size"))
                 .withColumn("range", F.floor(F.shiftrightunsigned("order", 11) / F.lit(2.0 ** 53) * F.col("ranges"))))
    before = F.sum("words").over(Window.partitionBy("pool").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ends = stored(dealt.where("rest > 0").groupBy("pool", "range", "rest").agg(F.sum("size").alias("words"))
                       .select("pool", "range", "words", (F.col("rest") - F.coalesce(before, F.lit(0))).alias("left")), "ranges")
    dealt = dealt.join(ends, ["pool", "range"], "left").drop("range", "ranges", "rest")
    split = (F.col("left") > 0) & (F.col("left") < F.col("words"))
    whole = (dealt.where(~F.coalesce(split, F.lit(False))).drop("order")
                  .withColumn("extra", F.coalesce(F.col("left") >= F.col("words"), F.lit(False))).drop("left"))
    cut = dealt.where(split)
    schema = T.StructType([f for f in cut.schema if f.name not in ("order", "left")]).add("extra", "boolean")
    selected = whole.unionByName(cut.groupBy("pool").applyInPandas(_fill, schema))
    copies = F.col("whole") + F.col("extra").cast("long")
    added = {"size": F.col("size"), "sources": F.col("sources"), "copies": copies, "taken": copies * F.col("size"),
             "source_sizes": F.col("source_sizes"), "targets": F.col("targets")}
    return selected.select(*[F.col("row")[c].alias(c) for c in keep if c not in added], *[c.alias(n) for n, c in added.items()])


def mixed_documents(spark, folder: str) -> DataFrame:
    """How often the mix takes every document of ``folder``, its sources
    weighted 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = mix_sources(docs, F.array("source"), word_count(F.col("text")), (5, 2, 1))
    return mix.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"),
                      F.col("targets")[0].alias("target"), "taken", "copies")

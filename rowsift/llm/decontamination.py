"""Benchmark items inside training documents.

An item is contained in a document when the document holds at least
``threshold`` of the item's distinct word shingles. Containment, unlike
resemblance, does not fade as the document gets longer.

The search is MinHash containment search with the items partitioned by size.
An item's sketch is its shingles of smallest hash. A document that contains
an item of n shingles lacks at most ``(1 - threshold) * n`` of them, so it
holds one of any larger sketch; each size partition gets the smallest sketch
for which that is certain. Documents are tested for sketched shingles and each
hit is verified by exact containment: nothing is missed, nothing is reported
by chance.

Documents are never shuffled. They are read once per block of items, and a
block holds a bounded number of words, however large the benchmark.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsift.llm.storage import stored

BLOCK_WORDS = 2_000_000


def shingles(words: list[str], length: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(length)))


def sketch_size(n: int, threshold: float) -> int:
    """Smallest sketch of an item of ``n`` shingles that meets every document
    holding ``threshold`` of them."""
    return n - math.ceil(threshold * n - 1e-9) + 1


class ItemBlock:
    """The sketches and the shingles of a block of items. An item of fewer
    than ``length`` words is a single shingle of all of them."""

    def __init__(self, items: list[tuple[str, list[str]]], threshold: float, length: int):
        self.threshold = threshold
        self.items = [(item_id, frozenset(shingles(words, min(length, len(words))))) for item_id, words in items]
        by_size = defaultdict(list)
        for at, (_, own) in enumerate(self.items):
            by_size[len(own)].append(at)
        self.sketched = defaultdict(list)
        for n, partition in by_size.items():
            for at in partition:
                own = sorted(self.items[at][1], key=lambda s: xxhash.xxh64_intdigest(" ".join(s)))
                for shingle in own[:sketch_size(n, threshold)]:
                    self.sketched[shingle].append(at)
        self.keys = frozenset(self.sketched)
        self.lengths = sorted({len(s) for s in self.keys})

    def search(self, text: str | None) -> list[tuple[str, float]]:
        words = (text or "").lower().split()
        hits = [s for n in self.lengths for s in self.keys.intersection(shingles(words, n))]
        if not hits:
            return []
        document = {s for n in {len(s) for s in hits} for s in shingles(words, n)}
        found = []
        for at in sorted({at for s in hits for at in self.sketched[s]}):
            item_id, own = self.items[at]
            if (share := len(own & document) / len(own)) >= self.threshold:
                found.append((item_id, share))
        return found


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, list[str]]]]:
    """Distinct items with words, in blocks of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), text_col).distinct()
    for item_id, text in rows.toLocalIterator():
        if words := (text or "").lower().split():
            block.append((item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, length: int = 5,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per document and benchmark item inside it: ``doc_id``,
    ``text_key`` (hash of the text), ``item_id`` (as text) and ``containment``.

    ``items`` has ``item_col`` and ``text_col``. Words are compared in lower
    case. Null, empty or wordless texts contain nothing and are contained in
    nothing. Repeated documents are reported each, repeated items once.
    """
    context = docs.sparkSession.sparkContext

    def search(block: list[tuple[str, list[str]]]) -> DataFrame:
        shared = context.broadcast((block, threshold, length))

        @F.pandas_udf("array<struct<item_id:string,containment:double>>")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemBlock(*shared.value)
            for texts in batches:
                yield pd.Series([[{"item_id": i, "containment": c} for i, c in index.search(t)] for t in texts], dtype=object)

        return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                           F.inline(found(F.col(text_col))))

    nothing = docs.select(F.col(id_col).alias("doc_id"), F.lit(0).cast("long").alias("text_key"),
                          F.lit("").alias("item_id"), F.lit(0.0).alias("containment")).limit(0)
    found = [search(block) for block in _blocks(items, item_col, text_col)]
    return reduce(DataFrame.union, found) if found else nothing


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose text contains no item. Texts are matched by
    hash, so documents without an id are judged like all others."""
    text = options.get("text_col", "text")
    leaked = stored(contained_items(docs, items, **options).select("text_key").distinct(), "leaked-texts")
    return docs.join(leaked, F.xxhash64(docs[text]) == leaked["text_key"], "left_anti")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every benchmark item found inside a document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text_key")

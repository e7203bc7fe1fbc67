"""Near-duplicate documents by SimHash.

A fingerprint summarises the word shingles of a text in 64 bits; texts that
share most shingles differ in few of them. Fingerprints at most ``max_bits``
apart are linked and the groups are the connected components of the links.

The links come from deletion-variant signatures. With ``max_bits // 2 + 1``
segments, two linked fingerprints have a segment that differs in one bit at
most. So each fingerprint is indexed under every segment with one bit left
out, equal variants are joined, and the whole fingerprints are compared. In a
variant only fingerprints that differ in the bit left out meet, and equal
segments meet in an index of their own, so no pair is built once per variant.
Spark takes the variants, 64 to a fingerprint, for no larger than the
fingerprints and would send all of them to every task, so a merge join is asked
for.
Copies share a fingerprint and are grouped before anything is indexed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift.llm.storage import stored
from rowsift.operators.entities import connected_components

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLE_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of ``text``; zero without words. A text of fewer
    words than ``shingle`` is one shingle."""
    # bytes.split() cuts at runs of ASCII white space and nowhere else.
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SHINGLE_SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Column of signed 64-bit SimHash fingerprints."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return fingerprints(text)


def _bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs (``a``, ``b``), a < b, of the distinct fingerprints in column
    ``print`` that differ in at most ``max_bits`` bits."""
    count = max_bits // 2 + 1
    bounds = [64 * i // count for i in range(count + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(bounds, bounds[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    segments = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(m).cast("long").alias("mask"),
                                  F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                         for i, (m, lo, hi) in enumerate(zip(signed, bounds, bounds[1:]))])
    cut = prints.select("print", F.inline(segments))

    whole = cut.select("print", "segment", F.col("print").bitwiseAND(F.col("mask")).alias("value"))
    same = (whole.withColumnRenamed("print", "a").join(whole.withColumnRenamed("print", "b").hint("merge"), ["segment", "value"])
                 .where(F.col("a") < F.col("b")))

    variants = (cut.select("print", "mask", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("left_out"))
                   .withColumn("bit", F.expr("shiftleft(1L, left_out)"))
                   .select("print", "left_out", F.col("print").bitwiseAND(F.col("bit")).alias("set"),
                           F.col("print").bitwiseAND(F.col("mask")).bitwiseAND(F.bitwise_not("bit")).alias("rest")))
    clear = variants.where("set = 0").select("left_out", "rest", F.col("print").alias("a"))
    isset = variants.where("set != 0").select("left_out", "rest", F.col("print").alias("b"))
    one_off = clear.join(isset.hint("merge"), ["left_out", "rest"])

    return (same.select("a", "b").where(_bits_apart("a", "b") <= max_bits)
                .union(one_off.select("a", "b").where(_bits_apart("a", "b") <= max_bits))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (hash of the text),
    ``fingerprint`` (16 hex digits), ``component_id`` (smallest id of the
    document's group) and ``representative``: whether it is the group's first,
    by id and text.

    A null or wordless text has fingerprint zero and is linked like any other.
    Documents without an id are grouped by their text and come last; a group
    without any id has a null ``component_id``. Equal rows are all reported.
    """
    own = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                             simhash(F.col(text_col), shingle).alias("print")), "prints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    prints = stored(own.groupBy("print").agg(F.min(place).alias("first")), "distinct-prints")
    links = stored(near_links(prints, max_bits), "links")
    # Every link hangs both of its ends on the smaller fingerprint.
    ends = links.select(F.col("b").alias("id"), F.col("a").alias("value")).union(
        links.select(F.col("a").alias("id"), F.col("a").alias("value")))
    linked = connected_components(ends.select("id").distinct(), ends).select(F.col("id").alias("print"), "cluster_id")
    # Tables with a row per text are merged: Spark would send them through its
    # driver to every task for as long as their files look small enough.
    members = stored(prints.join(linked.hint("merge"), "print", "left").withColumn("group", F.coalesce("cluster_id", "print")), "members")
    firsts = members.groupBy("group").agg(F.min("first").alias("group_first"))
    groups = members.select("print", "group").join(firsts.hint("merge"), "group")
    return (own.join(groups.hint("merge"), "print")
               .select("doc_id", "text_key", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                       F.col("group_first.doc_id").alias("component_id"), (place == F.col("group_first")).alias("representative")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each group the first document
    stays, once if it is repeated."""
    found = near_duplicates(docs, id_col, text_col, **options).groupBy("doc_id", "text_key").agg(
        F.first("representative").alias("_stays"), F.count("*").alias("_rows"))
    # Only documents that go or are repeated are listed and looked up.
    marked = stored(found.where("not _stays or _rows > 1").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_stays"), "marked")
    same = docs[id_col].eqNullSafe(marked["_id"]) & (F.xxhash64(docs[text_col]) == marked["_key"])
    looked_up = docs.join(marked, same, "left")
    alone, repeated = (looked_up.where(c).select(*[docs[name] for name in docs.columns]) for c in ("_stays is null", "_stays"))
    return alone.union(repeated.dropDuplicates([id_col, text_col]))


def simhash_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

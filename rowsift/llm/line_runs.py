"""Runs of lines repeated across documents, deleted but for their first copy.

Documents are sequences of line ids, and a suffix starts at every line with a
word. Suffixes are ranked by their first line, then by one line more at a time:
the pair of a suffix's rank and that of the next suffix gives the next ranks.
Suffixes of equal rank are an interval of the suffix array whose common prefix
is at least as long as the lines ranked by.

A run counts from ``least_lines`` lines, or from ``least_words`` words in fewer
lines, so a long paragraph counts alone and short lines only together. Ranking
ends at ``least_lines``: every longer repeated run is a chain of intervals one
line apart, so ranking deeper would delete the same lines.
Suffixes that are alone in their rank repeat nothing and are dropped at once,
most of them before the first doubling.

A rank is an order of distinct pairs, which are counted before they are
shuffled, so a line found in every document costs one row per task.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowsift.llm.storage import stored

LEAST_LINES = 3
LEAST_WORDS = 50  # a run of so many words counts in any number of lines
WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT = ("unnamed", "doc_id", "text_key")


def line_suffixes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line with a word: its document, its place ``at`` among such
    lines, its number ``line`` in the text, its ``id`` and its ``words``."""
    numbered = F.transform(F.split(text_col, "\n"), lambda text, i: F.struct(
        i.alias("line"), F.xxhash64(text).alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words")))
    return docs.select(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                       F.posexplode(F.filter(numbered, lambda line: line["words"] > 0)).alias("at", "own")).select(
                           *DOCUMENT, "at", "own.line", "own.id", "own.words")


def _ranked(suffixes: DataFrame, *keys: str) -> DataFrame:
    """``suffixes`` that share their ``keys`` with another, with the ``rank``
    of these keys and the first place (``first``) that has them."""
    groups = (suffixes.groupBy(*keys).agg(F.count("*").alias("copies"), F.min(F.struct(*DOCUMENT, "at")).alias("first"))
                      .where("copies > 1").orderBy(*keys).select(*keys, "first", F.monotonically_increasing_id().alias("_rank")))
    return (suffixes.join(stored(groups, "ranks"), list(keys)).drop(*keys)
                    .withColumnRenamed("_rank", "rank"))


def repeated_lines(docs: DataFrame, least_lines: int = LEAST_LINES, id_col: str = "doc_id", text_col: str = "text",
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document with later copies of line runs: ``doc_id``,
    ``text_key`` (hash of the text) and ``lines``, the numbers of the lines in
    such runs, from 0.

    The first copy is the one with the smallest document id and place;
    documents without an id come last. Rows with equal ids and texts are one
    document. Null and empty texts have no lines, and lines without a word
    neither repeat nor interrupt a run.
    """
    suffixes = stored(line_suffixes(docs, id_col, text_col), "suffixes")
    ranked = stored(_ranked(suffixes.withColumn("run_words", F.col("words")), "id"), "suffix-array")
    following = Window.partitionBy(*DOCUMENT).orderBy("at").rangeBetween(1, 1)
    covered = []
    for deep in range(1, least_lines + 1):
        if deep > 1:
            pairs = (ranked.drop("first").withColumns({"next": F.max("rank").over(following), "next_words": F.max("run_words").over(following)})
                           .where("next is not null").withColumn("run_words", F.col("words") + F.col("next_words")).drop("next_words"))
            ranked = stored(_ranked(pairs, "rank", "next"), "suffix-array")
        later = ranked.where(~F.struct(*DOCUMENT, "at").eqNullSafe(F.col("first")))
        if deep < least_lines:
            later = later.where(F.col("run_words") >= least_words)
        covered.append(later.select(*DOCUMENT, F.explode(F.sequence("at", F.col("at") + deep - 1)).alias("at")))
    covered = reduce(DataFrame.union, covered).distinct()
    same = [suffixes[c].eqNullSafe(covered[c]) for c in (*DOCUMENT, "at")]
    return (suffixes.join(covered, same).groupBy(*[suffixes[c] for c in DOCUMENT]).agg(F.sort_array(F.collect_set("line")).alias("lines"))
                    .drop("unnamed"))


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the numbered ``lines``; null lines delete nothing."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, lines: pd.Series) -> pd.Series:
        kept = []
        for text, numbers in zip(texts, lines):
            if numbers is not None:
                gone = set(numbers)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            kept.append(text)
        return pd.Series(kept, dtype=object)
    return cut(text, lines)


def delete_repeated_lines(docs: DataFrame, least_lines: int = LEAST_LINES, id_col: str = "doc_id", text_col: str = "text",
                          least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of line runs deleted from their texts, and
    the number of deleted lines in ``deleted_lines``."""
    found = stored(repeated_lines(docs, least_lines, id_col, text_col, least_words), "deletions").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("lines").alias("_lines"))
    same = docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["_key"])
    cut = without_lines(F.col(text_col), F.col("_lines"))
    # Deletions grow with the documents, so they are never broadcast.
    return (docs.join(found.hint("merge"), same, "left")
                .select(*[cut.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "deleted_lines"],
                        F.coalesce(F.size("_lines"), F.lit(0)).alias("deleted_lines")))


def deduplicated_lines(spark, folder: str) -> DataFrame:
    """Every document of ``folder`` without its repeated line runs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return delete_repeated_lines(docs)

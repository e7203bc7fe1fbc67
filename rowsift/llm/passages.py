"""Passages repeated across documents, removed but for their first copy.

Texts are cut into sentences. Every run of several consecutive sentences is
hashed, and runs with equal hashes are found with one grouped minimum, which
also names the first copy: the smallest document id and place. In every other
copy the sentences of the run are removed, so a passage longer than a run goes
as a whole. Long sentences count as several, so that a passage need not have
many full stops. They are cut after words chosen by their hashes among the words
around them, so copies are cut alike wherever the passage starts in a sentence.
With cuts at most ``CUT_WORDS`` apart, every shared passage of 50 words holds a
run, and fewer than so many words are left at either end.

Only the hashes of runs are shuffled. Common passages are combined before the
shuffle, and texts move only to have their repeats cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsift.llm.storage import stored

RUN = 3              # sentences in a run, at least
LEAST_WORDS = 30     # words in a run, at least; fewer are often alike by chance
CUT_WORDS = 10       # any so many words of one sentence have a cut after one of them

RUNS_AT_ONCE = 50_000   # runs in a batch that a task returns

_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9    # odd, so that they can be undone
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]*")
_WORD = re.compile(r"\S+\s*")


def cuts(keys: list[int]) -> Iterator[int]:
    """Numbers of words before each cut, from the words' hashes: of any
    ``CUT_WORDS`` words on end, the one with the smallest hash (the last of equal
    ones) ends a part."""
    least = -1
    for last in range(CUT_WORDS - 1, len(keys)):
        first = last - CUT_WORDS + 1
        if least < first:
            least = min(range(last, first - 1, -1), key=keys.__getitem__)
        elif keys[last] <= keys[least]:
            least = last
        else:
            continue
        yield least + 1


def sentences(text: str) -> Iterator[tuple[int, int, list[int]]]:
    """Sentences with a word, long ones in parts: start, end and word hashes."""
    for m in _SENTENCE.finditer(text):
        keys = [crc32(word.encode()) for word in m[0].split()]
        if len(keys) < CUT_WORDS:
            if keys:
                yield m.start(), m.end(), keys
            continue
        starts, done = [word.start() for word in _WORD.finditer(text, m.start(), m.end())], 0
        starts[0] = m.start()
        for cut in cuts(keys):
            if cut < len(keys):
                yield starts[done], starts[cut], keys[done:cut]
                done = cut
        yield starts[done], m.end(), keys[done:]


def sentence_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """The shortest runs of ``RUN`` sentences or more with ``LEAST_WORDS``, from
    every sentence and up to every sentence: start, end, and a hash of the words."""
    own, last, count = list(sentences(text)), 0, 0
    ends = []
    for first, (*_, keys) in enumerate(own):
        while last < len(own) and (last < first + RUN or count < LEAST_WORDS):
            count += len(own[last][2])
            last += 1
        if last < first + RUN or count < LEAST_WORDS:
            break
        ends.append(last)
        count -= len(keys)
    if not ends:
        return
    # A run's hash is a polynomial in its words' hashes: the difference of two
    # sums over the text, moved to the run's start. All is modulo 2 ** 64.
    keys = np.fromiter((key for *_, keys in own for key in keys), np.uint64)
    before = np.cumsum([0, *(len(keys) for *_, keys in own)])
    mixed = (keys + np.uint64(1)) * np.uint64(_MIX)
    mixed ^= mixed >> np.uint64(31)
    powers, back = (np.cumprod(np.full(len(keys) + 1, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers[:-1])])[before].tolist()
    back = back[before].tolist()
    # Up to an end before the next start's own, this start is the nearest.
    for first, (end, following) in enumerate(zip(ends, [*ends[1:], len(own) + 1])):
        for last in range(end, max(end + 1, following)):
            run = (sums[last] - sums[first]) * back[first] % (1 << 64)
            yield own[first][0], own[last - 1][1], run - (1 << 63)


def runs_of_documents(docs: DataFrame) -> DataFrame:
    """All runs of the ``text`` of ``docs``: its other columns with ``start``,
    ``end`` and ``run``, in batches of bounded size."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            others = batch.drop_columns(["text"])
            rows: tuple[list, ...] = ([], [], [], [])
            for place, text in enumerate(texts):
                for run in sentence_runs(text.as_py()):
                    for column, value in zip(rows, (place, *run)):
                        column.append(value)
                    if len(rows[0]) == RUNS_AT_ONCE:
                        yield together(others, rows)
                        rows = ([], [], [], [])
            yield together(others, rows)

    def together(others: pa.RecordBatch, rows: tuple[list, ...]) -> pa.RecordBatch:
        place, start, end, run = rows
        columns = [c.take(pa.array(place, pa.int64())) for c in others.columns]
        return pa.RecordBatch.from_arrays([*columns, pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(run, pa.int64())],
                                          names=[*others.schema.names, "start", "end", "run"])

    schema = StructType([f for f in docs.schema if f.name != "text"]).add("start", "integer").add("end", "integer").add("run", "long")
    return docs.mapInArrow(found, schema)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with later copies of passages: ``doc_id``,
    ``text_key`` (hash of the text), ``passages`` (``start`` and ``end`` in code
    points, disjoint and in order) and ``first_doc_ids`` (documents that hold
    the first copies).

    Null and empty texts have no passages. Rows with equal ids and texts are
    one document; documents without an id count as coming last.
    """
    runs = stored(runs_of_documents(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                                                F.coalesce(text_col, F.lit("")).alias("text"))), "runs")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start")
    # Nearly all runs are found once: only their hashes are shuffled.
    repeated = stored(runs.groupBy("run").count().where("count > 1").select("run"), "repeated-runs")
    copies = stored(runs.join(repeated, "run"), "copies")
    firsts = stored(copies.groupBy("run").agg(F.min(place).alias("first")), "first-copies")
    later = copies.join(firsts, "run").where(~place.eqNullSafe(F.col("first")))

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def joined(spans: pd.Series) -> pd.Series:
        return spans.map(lambda own: [{"start": a, "end": b} for a, b in merged((s["start"], s["end"]) for s in own)])

    return (later.groupBy("doc_id", "text_key")
                 .agg(F.collect_list(F.struct("start", "end")).alias("spans"), F.collect_set("first.doc_id").alias("first_doc_ids"))
                 .select("doc_id", "text_key", joined("spans").alias("passages"), F.array_sort("first_doc_ids").alias("first_doc_ids")))


def without_passages(text: Column, passages: Column) -> Column:
    """``text`` without its ``passages``."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, passages: pd.Series) -> pd.Series:
        kept = []
        for text, spans in zip(texts, passages):
            bounds = [0, *(b for s in spans for b in (s["start"], s["end"])), len(text)]
            kept.append("".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        return pd.Series(kept, dtype=object)
    return cut(text, passages)


def documents_with_repeats(spark, folder: str) -> DataFrame:
    """Documents of ``folder`` that repeat passages of earlier ones: where, of
    which documents, and the text that is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = repeated_passages(docs)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["text_key"] == found["text_key"])
    return texts.join(found, same).select(texts["doc_id"], "passages", "first_doc_ids", without_passages(F.col("text"), F.col("passages")).alias("text"))

"""Hard negatives for contrastive training.

For an anchor and one of its nearest rows of the same label (a positive), the
hard negatives are the best rows of other labels that score nearly as high as
the positive, and no higher. Scores are inner products of whole numbers, and
exact: matrices are multiplied modulo a few small primes in float32, where no
sum is ever rounded, and the scores are put together again from what is left
over by each prime (a residue number system).

Rows and anchors are cut into blocks of bounded size, and a task scores one
block of rows against one block of anchors. Each returns only its best few for
every anchor, from which the best of all are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsift.llm.storage import stored

ROWS_A_BLOCK = 10_000
ANCHORS_A_BLOCK = 4_000
SCORED_AT_ONCE = 2_000_000      # scores that a task holds at a time
EXACT = 1 << 24                 # whole numbers up to here are exact in float32
LARGEST_NORM = 1 << 56          # squared; scores and a hundred times a score fit a long


def small_primes(dimensions: int, largest: int) -> list[int]:
    """Primes for exact products of vectors with ``dimensions`` components and
    scores of up to ``largest`` either way: each is small enough for float32 to
    hold a sum of products of remainders, and together they tell all scores apart."""
    chosen, product, n = [], 1, 2 * int((EXACT / max(dimensions, 1)) ** 0.5)
    while product <= 2 * largest:
        if n < 3:
            raise ValueError(f"vectors of {dimensions} components are too long for exact products")
        if all(n % d for d in range(2, int(n ** 0.5) + 1)):
            chosen.append(n)
            product *= n
        n -= 1
    return chosen


def remainders(matrix: np.ndarray, prime: int) -> np.ndarray:
    """``matrix`` modulo an odd ``prime``, as float32 between -prime/2 and prime/2."""
    half = prime // 2
    return ((matrix + half) % prime - half).astype(np.float32)


def exact_scores(left: Sequence[np.ndarray], right: Sequence[np.ndarray], primes: Sequence[int]) -> np.ndarray:
    """Inner products of all rows of ``left`` and ``right``, which are given by
    their remainders for each prime (Chinese remainder theorem, digit by digit)."""
    total, weight = None, 1
    for a, b, prime in zip(left, right, primes):
        rest = np.rint(a @ b.T).astype(np.int64)
        if total is None:
            digit = rest % prime
            total = digit
        else:
            digit = (rest - total) % prime * pow(weight, -1, prime) % prime
            total = total + digit * weight
        weight *= prime
        # Between -weight/2 and weight/2, so that no sum leaves 64 bits.
        total = np.where(total > weight // 2, total - weight, total)
    return total


def best_in_blocks(rows: DataFrame, anchors: DataFrame, primes: Sequence[int], choose: Callable, schema: str) -> DataFrame:
    """Score every row against every anchor and return what ``choose`` picks
    from one anchor's scores. ``choose(anchor, scores, block)`` gets the rows of a
    block by ``vec_id``."""
    row_blocks, anchor_blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, ROWS_A_BLOCK), (anchors, ANCHORS_A_BLOCK)))

    def padded(vectors: pd.Series, width: int) -> np.ndarray:
        matrix = np.zeros((len(vectors), width), np.int64)
        for i, v in enumerate(vectors):
            matrix[i, :len(v)] = v
        return matrix

    def scored(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        picked = []
        if len(block) and len(wanted):
            block = block.sort_values(["vec_id", "at"], ignore_index=True)
            width = max(block["vector"].map(len).max(), wanted["vector"].map(len).max())
            own, others = (padded(df["vector"], width) for df in (block, wanted))
            own = [remainders(own, p) for p in primes]
            step = max(1, SCORED_AT_ONCE // len(block))
            for start in range(0, len(wanted), step):
                scores = exact_scores([remainders(others[start:start + step], p) for p in primes], own, primes)
                for anchor, line in zip(wanted.iloc[start:start + step].itertuples(index=False), scores):
                    picked.extend(choose(anchor, line, block))
        return pd.DataFrame(picked, columns=[c.split()[0] for c in schema.split(", ")])

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.select("*", F.pmod("at", F.lit(row_blocks)).cast("int").alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    right = anchors.select("*", F.pmod("place", F.lit(anchor_blocks)).cast("int").alias("anchor_block"), every(row_blocks).alias("row_block"))
    keys = ["row_block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(scored, schema)


def _highest(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest ``scores`` ``among`` some, ties in order."""
    if len(among) > count:
        least = np.partition(scores[among], len(among) - count)[len(among) - count]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")][:count]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """One row per anchor, positive and negative: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are
    scaled and rounded down to whole numbers. A negative scores from
    ``lowest_percent`` to 100% of its positive. Ties go to the smaller id.
    Rows with a null label, vector or component, or one that isn't finite or is
    too large for scores of 64 bits, take no part. Shorter vectors
    count as zero where they end; repeated rows are rows of their own.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST_NORM ** 0.5 / scale, F.lit(False)))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = (vectors.where(finite & F.col("label").isNotNull()).select("vec_id", "label", whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
                   .withColumn("norm", norm).where(F.col("norm") < LARGEST_NORM).withColumn("at", F.monotonically_increasing_id()))
    rows = stored(rows, "whole-vectors")
    largest, dimensions = rows.agg(F.max("norm"), F.max(F.size("vector"))).first()
    primes = small_primes(dimensions or 1, int(largest or 0) + 1)
    block = rows.select("vec_id", "label", "vector", "at")
    anchors = stored(rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "vector",
                                                 F.col("at").alias("place")), "anchors")

    def nearest_alike(anchor, scores: np.ndarray, rows: pd.DataFrame) -> Iterator[tuple]:
        alike = np.flatnonzero((rows["label"].to_numpy() == anchor.anchor_label) & (rows["at"].to_numpy() != anchor.place))
        for i in _highest(scores, alike, positives):
            yield anchor.place, int(scores[i]), rows["vec_id"].iat[i], rows["at"].iat[i]

    found = best_in_blocks(block, anchors, primes, nearest_alike, "place long, score long, vec_id long, at long")
    order = [F.desc("score"), F.asc("vec_id"), F.asc("at")]
    nearest = found.withColumn("nth", F.row_number().over(Window.partitionBy("place").orderBy(*order))).where(F.col("nth") <= positives)
    paired = stored(nearest.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("nearest")), "positives")

    def just_below(anchor, scores: np.ndarray, rows: pd.DataFrame) -> Iterator[tuple]:
        other = rows["label"].to_numpy() != anchor.anchor_label
        for positive in anchor.nearest:
            most = positive["score"]
            fits = np.flatnonzero(other & (scores <= most) & (100 * scores >= lowest_percent * most))
            for i in _highest(scores, fits, negatives):
                yield anchor.place, anchor.anchor_id, positive["nth"], positive["vec_id"], most, int(scores[i]), rows["vec_id"].iat[i], rows["at"].iat[i]

    mined = best_in_blocks(block, anchors.join(paired, "place"), primes, just_below,
                           "place long, anchor_id long, nth int, positive_id long, positive_score long, score long, vec_id long, at long")
    rank = F.row_number().over(Window.partitionBy("place", "nth").orderBy(*order))
    return mined.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

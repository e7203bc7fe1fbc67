"""Toxicity scores from character n-grams.

Every character n-gram of a text has an embedding. A text is the average of its
n-grams' embeddings, and a linear softmax over it gives the share of toxic and
clean. Embeddings and softmax are trained together on labelled texts. Words
never seen in training are scored by the n-grams they share with known ones, so
misspellings and inflections of toxic words count as toxic.

Training uses a bounded sample of labelled texts on Spark's driver. Scoring is
linear in the average, so the trained model shrinks to one weight per n-gram:
a table of fixed size, whatever was trained on, that is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift.llm.storage import stored

SIZES = range(3, 7)         # lengths of n-grams; the blanks around a word count
BUCKET_BITS = 18            # n-grams share 2**18 embeddings by their hash
DIMENSIONS = 4
BLOCK = 1 << 20             # characters looked at in one piece

TOXIC_TEXTS = 1500          # most labelled texts of each kind to train on, and
CLEAN_TEXTS = 3000          # the longest ones taken, in characters
TRAINING_CHARS = 10_000

STEPS = 600                 # batches that training goes through
BATCH = 32
STEP_SIZE = 0.5             # falls to zero over the steps
FEWEST_TEXTS = 10           # n-grams of fewer training texts have no weight
BALANCE = 0.75              # 1 gives both kinds the same say, 0 every text
SCALE = 100.0               # averages over a text are small


class Model(NamedTuple):
    weights: np.ndarray     # by n-gram bucket
    bias: float


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all n-grams within the words of ``text``, in blocks. A word
    has a blank on both sides; upper and lower case are the same."""
    spaced = f" {' '.join((text or '').lower().split())} "
    codes = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), BLOCK):
        block = codes[start:start + BLOCK + SIZES.stop - 2].astype(np.uint64)
        blanks = np.concatenate([[0], np.cumsum(block == 32)])
        hashes = block
        for size in range(2, min(SIZES.stop, len(block) + 1)):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + block[size - 1:]
            if size in SIZES:
                # Blanks stand only at the ends of an n-gram.
                within = (blanks[size - 1:-1] == blanks[1:len(hashes) + 1])[:BLOCK]
                found = hashes[:BLOCK][within]
                mixed = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def train(texts: Sequence[str | None], toxic: Sequence[int], seed: int = 0) -> Model:
    """The model that tells ``texts`` with ``toxic`` 1 from those with 0.
    Without texts, or with one kind only, all texts get the same score."""
    toxic = np.asarray(toxic, dtype=np.int64)
    found = [np.unique(np.concatenate([*ngram_buckets(t), np.zeros(0, np.int32)]), return_counts=True) for t in texts]
    in_texts = np.bincount(np.concatenate([b for b, _ in found] or [[]]).astype(np.int64), minlength=1 << BUCKET_BITS)
    known = np.flatnonzero(in_texts >= FEWEST_TEXTS)
    rarity = SCALE * np.log((len(found) + 1) / in_texts[known]).astype(np.float32)
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[known] = np.arange(len(known))
    bags = []
    for buckets, counts in found:
        at = place[buckets]
        share = (counts / max(counts.sum(), 1)).astype(np.float32)[at >= 0]
        at = at[at >= 0]
        bags.append((at, share * rarity[at]))
    del found

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((len(known), DIMENSIONS), np.float32)
    softmax = rng.normal(0, DIMENSIONS ** -0.5, (2, DIMENSIONS)).astype(np.float32)
    bias = np.log([(toxic == 0).sum() + 1, toxic.sum() + 0.5])
    importance = (len(toxic) / (2 * np.bincount(toxic, minlength=2).clip(1))) ** BALANCE
    order = np.zeros(0, np.int64)
    for step in range(STEPS if toxic.any() and not toxic.all() else 0):
        if len(order) < BATCH:
            order = np.concatenate([order, rng.permutation(len(bags))])
        batch, order = order[:BATCH], order[BATCH:]
        size = STEP_SIZE * (1 - step / STEPS) / len(batch)
        at, share = (np.concatenate([bags[i][part] for i in batch]) for part in (0, 1))
        owner = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
        parts = embeddings[at] * share[:, None]
        averages = np.stack([np.bincount(owner, parts[:, d], len(batch)) for d in range(DIMENSIONS)], axis=1)
        scores = averages @ softmax.T + bias
        wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(len(batch)), toxic[batch]] -= 1
        wrong *= importance[toxic[batch], None]
        # The two columns of ``wrong`` cancel, so one pulls all embeddings.
        pull = np.bincount(at, share * wrong[owner, 1], len(known)).astype(np.float32)
        direction = softmax[1] - softmax[0]
        softmax -= (size * 0.3 * (wrong.T @ averages)).astype(np.float32)
        bias -= size * 0.3 * wrong.sum(axis=0)
        embeddings -= size * pull[:, None] * direction
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[known] = embeddings @ (softmax[1] - softmax[0]) * rarity
    return Model(weights, float(bias[1] - bias[0]))


def score(text: str | None, model: Model) -> float:
    """Probability that ``text`` is toxic."""
    total, count = 0.0, 0
    for buckets in ngram_buckets(text):
        total += float(model.weights[buckets].sum(dtype=np.float64))
        count += len(buckets)
    return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + model.bias, -500, 500))))


def fit(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS, clean_texts: int = CLEAN_TEXTS) -> Model:
    """Train on the ``text`` of ``docs`` that ``labels`` calls ``toxic`` (1) or
    not (0), both by ``doc_id``. At most ``toxic_texts`` and ``clean_texts`` of up
    to ``TRAINING_CHARS`` characters are used, chosen by a hash of the id. An id
    with several texts or labels counts once, with the first text and label 1."""
    short = docs.where(F.char_length("text") <= TRAINING_CHARS)
    usable = short.select("doc_id").join(labels.where(F.col("toxic").isin(0, 1)), "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = stored(usable, "labelled")
    picked = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(most)
              for label, most in ((1, toxic_texts), (0, clean_texts))]
    # The ids are few, so no text moves but those that are picked.
    texts = short.join(F.broadcast(picked[0].union(picked[1])), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    sample = texts.toPandas().sort_values("doc_id")
    return train(list(sample["text"]), list(sample["toxic"]))


def toxicity(text: Column, model: Model) -> Column:
    """Column of scores from 0 to 1. Null and wordless texts are scored by the
    model's bias alone."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t, model) for t in texts], dtype="float64")
    return scores(text)


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5).

    ``labels`` has ``doc_id`` and ``toxic``; those of documents for which
    ``held_out`` is true are never learnt from, so that they can measure the
    result. Repeated rows are all scored; documents without an id are held out.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = own.withColumn("held_out", F.coalesce(held_out, F.lit(True)))
    model = fit(marked.where("not held_out"), labels.select("doc_id", "toxic"))
    scored = marked.select("doc_id", "held_out", toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Scores of all documents in ``folder``. A fifth of the documents, by a
    checksum of the id, is held out of training."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_documents(docs, labels, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)

"""Small document tables for the corpus operators' tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, copies int"


def documents(spark, texts, sources=("a",), lang="en"):
    """Documents 0, 1, ... with the texts; columns of other tables' names ride along."""
    rows = [(i, t, lang, sources[i % len(sources)], len(t or ""), "other", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null, empty, blank, long and repeated texts, repeated rows, null ids and groups."""
    rng = random.Random(5)
    long = " ".join(rng.choice(["oak", "elm", "fir", "ash."]) for _ in range(30_000))
    rows = [(1, None, None, None, 0, None, None), (2, "", "en", "a", 0, "x", 1), (3, " \n\t\n ", "en", "a", 5, "x", 1),
            (4, long, "en", "a", len(long), "x", 1), (5, "one", "en", None, 3, "x", 1), (5, "one", "en", None, 3, "x", 1),
            (None, "no id here at all", "en", "b", 17, "x", 1), (None, None, "en", "b", 0, "x", 1), (6, "😀 été = x".encode("utf-16", "surrogatepass").decode("utf-16"), "fr", "a", 8, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, words):
    """Made-up sentences of about eight words."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]
    return " ".join(w + "." if i % 8 == 7 else w for i, w in enumerate(text))

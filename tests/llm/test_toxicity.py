import random

import numpy as np
from pyspark.sql import functions as F

from rowsift.llm import toxicity as tox

from .rows import documents, odd_documents, prose

# Made-up insults and misspellings of them.
INSULTS = ["grumblehead", "snotwhistle", "muckbrained"]
MISSPELT = ["grumblehaed", "snottwhistle", "muckbrainned", "grumbleheads"]


def texts(rng, count, insults):
    """``count`` texts, of which every third holds some of ``insults``."""
    for i in range(count):
        words = prose(rng, 80).split()
        for at in rng.sample(range(80), 3 if i % 3 == 0 else 0):
            words[at] = rng.choice(insults)
        yield " ".join(words), int(i % 3 == 0)


def test_unseen_misspellings_are_toxic():
    rng = random.Random(1)
    model = tox.train(*zip(*texts(rng, 600, INSULTS)))
    scores = [(tox.score(text, model) >= 0.5) == bool(toxic) for text, toxic in texts(rng, 300, MISSPELT)]
    assert np.mean(scores) > 0.95
    assert tox.score("", model) == tox.score(None, model) == tox.score(" \n", model) < 0.5


def test_ngrams_stay_within_words_and_cover_long_texts(monkeypatch):
    def brute(text):
        words = text.lower().split()
        return sum(max(0, len(w) + 2 - n + 1) for w in words for n in tox.SIZES)
    for text in ["", "a", "a bc", "Ünï 😀 def", "one two three four " * 30]:
        whole = np.sort(np.concatenate([*tox.ngram_buckets(text), []]))
        assert len(whole) == brute(text)
        with monkeypatch.context() as patch:
            patch.setattr(tox, "BLOCK", 7)
            assert (np.sort(np.concatenate([*tox.ngram_buckets(text), []])) == whole).all()


def test_held_out_labels_are_never_used(spark):
    written = list(texts(random.Random(2), 150, INSULTS))
    docs = documents(spark, [t for t, _ in written])
    held_out = F.col("doc_id") % 3 == 1
    labels = [(i, toxic) for i, (_, toxic) in enumerate(written)]
    turned = [(i, 1 - toxic if i % 3 == 1 else toxic) for i, toxic in labels]
    one, other = ({r["doc_id"]: r["score"] for r in tox.score_documents(docs, spark.createDataFrame(rows, "doc_id long, toxic int"), held_out).collect()}
                  for rows in (labels, turned))
    assert one == other and len(one) == 150


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (5, None), (None, 1), (77, 0)], "doc_id long, toxic int")
    for labelled in (labels, labels.limit(0)):
        rows = tox.score_documents(docs, labelled, F.col("doc_id") == 3).collect()
        assert len(rows) == docs.count()
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert tox.score_documents(docs.limit(0), labels, F.lit(False)).count() == 0

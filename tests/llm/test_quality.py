import random
from collections import Counter

import pytest

from rowsift.llm import quality

from .rows import documents, odd_documents, prose


def brute(text):
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_brute_force(spark):
    rng = random.Random(2)
    texts = ["a b c d e", "a b c d e a b c d e", "x " * 40, "a b c d e f a b c d e f g a b c d", "l1\nl1\n\n \nl1 \nl2", "é|# <b>&", prose(rng, 300) + "\n" + prose(rng, 20)]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in (4, 5, 6, 60, 200)]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = quality.text_statistics(documents(spark, texts), "doc_id").collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: brute(t) for i, t in enumerate(texts)}


def test_outliers_go_and_regular_documents_stay(spark):
    rng = random.Random(6)
    clean = [prose(rng, rng.randint(30, 200)) for _ in range(160)]
    junk = [" ".join(f"{w}$$$" for w in prose(rng, 60).split()) for _ in range(15)] + [prose(rng, 60).upper() for _ in range(15)]
    rows = quality.judge(documents(spark, clean + junk, sources=("a", "b")), "doc_id").collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == set(range(160))


@pytest.mark.parametrize("share", [0.35, 0.45])
def test_copies_of_one_junk_document_go(spark, share):
    rng = random.Random(13)
    copies = round(200 * share)
    clean = [prose(rng, rng.randint(30, 200)) for _ in range(200 - copies)]
    junk = " ".join(f"{w}$$$" for w in prose(rng, 60).split())
    rows = quality.judge(documents(spark, clean + [junk] * copies), "doc_id").collect()
    assert not any(r["base_failed"] for r in rows)
    assert {r["doc_id"] for r in rows if r["kept"]} == set(range(len(clean)))


def test_small_sources_keep_their_style_and_small_languages_lose_their_junk(spark):
    rng = random.Random(14)
    marked = lambda sign: " ".join(f"{w}{sign}" for w in prose(rng, 60).split())
    groups = {("en", "plain"): 60, ("en", "other"): 30, ("en", None): 30}
    rows = [(prose(rng, 60), *group) for group, n in groups.items() for _ in range(n)]
    rows += [(marked("#"), "en", "tags") for _ in range(39)] + [(marked("$$$"), "fr", "junk") for _ in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    kept = Counter(r["source"] for r in quality.passing(docs).collect())
    assert kept == {"plain": 60, "other": 30, None: 30, "tags": 39}


def test_passing_keeps_rows_and_columns(spark):
    rng = random.Random(7)
    docs = documents(spark, [prose(rng, 50) for _ in range(30)] + ["too short"])
    kept = quality.passing(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(30))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = quality.judge(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(r["kept"] is not None for r in rows)
    assert all(r["base_failed"] and r["n_words"] == 0 for r in rows if r["doc_id"] in (1, 2, 3))
    assert quality.judge(docs.limit(0), "doc_id").count() == 0

import random

from rowsift.llm import decontamination as dc

from .rows import documents, odd_documents, prose


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def brute(docs, own, threshold=0.8):
    cut = lambda t, n=5: {tuple(t.lower().split()[i:i + n]) for i in range(len(t.split()) - n + 1)}
    return {(d, str(i)) for d, text in enumerate(docs) for i, item in enumerate(own)
            if len(cut(item) & cut(text)) >= threshold * len(cut(item))}


def test_matches_brute_force_containment(spark):
    rng = random.Random(3)
    own = [prose(rng, n) for n in (5, 9, 20, 50)]
    docs = [prose(rng, 3000)]
    for item in own:
        for broken in range(5):  # so many shingle-breaking edits
            words = item.upper().split()
            for at in range(broken):
                words[-1 - 6 * at if 6 * at < len(words) else 0] = "edited"
            docs.append(prose(rng, 400) + " " + " ".join(words) + " " + prose(rng, 50))
    found = dc.contained_items(documents(spark, docs), items(spark, own)).collect()
    expected = brute(docs, own)
    assert len(expected) >= 6 and {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)


def test_blocks_of_items_change_nothing(spark, monkeypatch):
    rng = random.Random(4)
    own = [prose(rng, 12) for _ in range(6)]
    docs = documents(spark, [f"{prose(rng, 30)} {own[i]}" for i in (0, 3, 5)] + ["clean text"])
    monkeypatch.setattr(dc, "BLOCK_WORDS", 20)
    assert {(r["doc_id"], r["item_id"]) for r in dc.contained_items(docs, items(spark, own)).collect()} == {(0, "0"), (1, "3"), (2, "5")}
    assert [r["doc_id"] for r in dc.without_items(docs, items(spark, own)).collect()] == [3]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    own = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (3, "one"), (None, "no id here at all")], "item_id long, text string")
    found = sorted((r["doc_id"] or 0, r["item_id"]) for r in dc.contained_items(docs, own).na.fill("-", ["item_id"]).collect())
    assert found == [(0, "-"), (5, "3"), (5, "3")]
    assert dc.contained_items(docs, own.limit(0)).count() == 0 and dc.contained_items(docs.limit(0), own).count() == 0
    left = dc.without_items(docs, own)
    assert left.columns == docs.columns and left.count() == docs.count() - 3

import hashlib

import pytest
from pyspark.sql import functions as F

from rowsift.llm import manifest

from .rows import documents, odd_documents

FIELDS = ["doc_id", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def brute_root(hashes, fanout):
    while len(hashes) > 1:
        hashes = [sha(*hashes[i:i + fanout]) for i in range(0, len(hashes), fanout)]
    return hashes[0]


@pytest.mark.parametrize("fanout, levels", [(2, 8), (2, 2), (3, 1)])
def test_roots_and_proofs(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    for count in (1, 2, 9, 21):
        texts = [f"text {i}" for i in range(count)]
        docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("l"), F.col("doc_id") % 3)))
        received = docs.withColumn("got", F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text")))
        rows = manifest.verified_rows(received, FIELDS, ["doc_id", "got"], fanout=fanout).collect()
        subroots = [brute_root([written(i, texts[i]) for i in range(g, count, 3)], fanout) for g in range(min(3, count))]
        assert len(rows) == count and {r["root"] for r in rows} == {brute_root(subroots, fanout)}
        for r in rows:
            assert r["leaf"] == written(r["doc_id"], texts[r["doc_id"]]) and r["subroot"] == subroots[r["doc_id"] % 3]
            assert r["verified"] == (r["doc_id"] != 4)


def test_proof_lists_siblings_from_the_leaf_up(spark):
    a, b, c = (written(i, t) for i, t in enumerate("abc"))
    rows = manifest.verified_rows(documents(spark, list("abc")), FIELDS, FIELDS).collect()
    proofs = {r["doc_id"]: r["proof_sha256"] for r in rows}
    assert proofs == {0: sha(b, sha(c)), 1: sha(a, sha(c)), 2: sha(sha(a, b))}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = manifest.verified_rows(docs, FIELDS, FIELDS).collect()
    assert len(rows) == docs.count() and all(r["verified"] for r in rows)
    assert manifest.verified_rows(docs.limit(0), FIELDS, FIELDS).count() == 0

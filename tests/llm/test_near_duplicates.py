import random

import pytest
import xxhash

from rowsift.llm import near_duplicates as nd

from .rows import documents, odd_documents, prose


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most):
    group = dict.fromkeys(prints)
    for start in sorted(prints):
        if group[start] is None:
            todo = [start]
            while todo:
                at = todo.pop()
                group[at] = start
                todo += [i for i in prints if group[i] is None and (prints[i] ^ prints[at]).bit_count() <= most]
    return group


def test_fingerprint_matches_definition():
    for text in ["", "one", "One two", "one two three", "a b c d a b c", "É ß x y z z z"]:
        assert nd.fingerprint(text, 3) % (1 << 64) == brute_fingerprint(text)


@pytest.mark.parametrize("most", [0, 1, 3, 4])
def test_links_equal_all_pairs(spark, most):
    rng = random.Random(most)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(6)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = nd.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), most).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= most}
    assert len(links) == len(expected) and {tuple(r) for r in links} == expected


def test_variants_are_not_broadcast(spark):
    links = nd.near_links(spark.createDataFrame([(1,), (2,)], "print long"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_are_not_broadcast(spark):
    found = nd.near_duplicates(documents(spark, ["one two three four", "five six seven eight"]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [prose(rng, 150) for _ in range(6)]
    texts = base + base[:2] + [t.replace(t.split()[70], "changed", 1) for t in base]
    rows = nd.near_duplicates(documents(spark, texts)).collect()
    expected = components({i: brute_fingerprint(t) for i, t in enumerate(texts)}, 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert {r["doc_id"] for r in rows if r["representative"]} == set(expected.values())
    assert {r["doc_id"] for r in nd.one_of_each(documents(spark, texts)).collect()} == set(expected.values())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = nd.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    wordless = [r for r in rows if r["fingerprint"] == "0" * 16]
    assert len(wordless) == 4 and {r["component_id"] for r in wordless} == {1}
    kept = nd.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0 for r in kept.collect())) == [0, 1, 4, 5, 6]
    assert nd.near_duplicates(docs.limit(0)).count() == 0

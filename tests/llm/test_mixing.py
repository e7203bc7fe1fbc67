import itertools
from collections import Counter

from pyspark.sql import functions as F

from rowsift.llm import mixing

from .rows import documents, odd_documents


def test_targets_reshare_what_exceeds_the_cap():
    # 100 words; a would get 5/8 of them but stops at 3 x 10.
    targets = mixing.share_targets({"a": 10, "b": 50, "c": 40}, {"a": 5, "b": 2, "c": 1}, 3)
    assert targets["a"] == 30 and abs(targets["b"] - 140 / 3) < 1e-9 and abs(targets["c"] - 70 / 3) < 1e-9
    assert mixing.share_targets({"a": 0}, {"a": 5}, 3) == {"a": 0.0}


def test_flow_is_cheapest_of_the_largest():
    pools, quotas = {("a",): 2, ("b",): 3, ("a", "b"): 2}, {"a": 5, "b": 4}
    taken = mixing.route(pools, quotas, 3)
    cost = lambda flow: sum(max(0, n - s) + max(0, n - 2 * s) for n, s in zip(flow, pools.values()))
    feasible = [f for f in itertools.product(range(7), range(10), range(7)) if sum(f) == 9 and f[0] <= 5 and f[1] <= 4
                and all(n <= 3 * s for n, s in zip(f, pools.values()))]
    assert sum(taken.values()) == 9 and cost(taken.values()) == min(map(cost, feasible))


def test_documents_meet_targets_and_reruns_agree(spark):
    texts = [" ".join(["w"] * (1 + i * 7 % 40)) for i in range(300)]
    docs = documents(spark, texts, sources=("a", "b", "b", "b", "c", None))
    run = lambda d: mixing.mix_sources(d, F.array("source"), mixing.word_count(F.col("text")), (5, 2, 1)).collect()
    rows = run(docs)
    assert len(rows) == 300 and all(0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r["sources"][0]] += r["taken"]
    targets = {r["sources"][0]: r["targets"][0] for r in rows}
    assert all(abs(taken[s] - t) <= 3 for s, t in targets.items())
    assert targets[None] == targets["a"] > targets["b"] > targets["c"]  # null comes last, where weight 5 is due again
    again = {r["doc_id"]: r["copies"] for r in run(docs.repartition(7))}
    assert again == {r["doc_id"]: r["copies"] for r in rows}


def test_overlapping_sources_fill_the_scarce_one(spark):
    docs = spark.createDataFrame([(i, ["a", "b"] if i < 5 else ["b"], 10) for i in range(20)], "doc_id long, s array<string>, n int")
    rows = mixing.mix_sources(docs, F.col("s"), F.col("n"), (1, 1)).collect()
    assert sum(r["taken"] for r in rows if r["sources"] == ["a", "b"]) >= 120 and sum(r["taken"] for r in rows) >= 240


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mixing.mix_sources(docs, F.array("source"), mixing.word_count(F.col("text")), (5, 2, 1), keep=docs.columns).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert mixing.mix_sources(docs.limit(0), F.array("source"), F.lit(1), (1,)).count() == 0

"""Entity clusters equal the connected components found by union-find."""

import os
import re

from rowsift.plans.customers import customer_entity_clusters
from tests.compare import data_dir

SPACE = re.compile(r"^[\s\x1c-\x1f\x85\xa0  -     　]+|"
                   r"[\s\x1c-\x1f\x85\xa0  -     　]+$")


def union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for r in rows:
        cid = r["customer_id"]
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        keys = []
        if r["email"] is not None:
            e = SPACE.sub("", r["email"]).lower()
            if e:
                keys.append("e:" + e)
        if r["phone"] is not None:
            d = "".join(ch for ch in r["phone"] if "0" <= ch <= "9")
            if len(d) >= 10:
                keys.append("p:" + d)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: (min(c), len(c)) for c in comps.values() for x in c}


def test_clusters_match_union_find(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        rows = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "customer_master.parquet")).collect()]
        want = union_find(rows)
        got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customer_entity_clusters(spark, folder).collect()}
        assert got == want
        assert any(size > 1 for _, size in want.values())


def test_transitive_chain(spark):
    # Made-up customers linked in a chain: a-b by email, b-c by phone, c-d by email.
    from rowsift.operators.entities import connected_components
    ids = spark.createDataFrame([(x,) for x in "abcde"], "id string")
    links = spark.createDataFrame([("a", "e1"), ("b", "e1"), ("b", "p1"), ("c", "p1"), ("c", "e2"), ("d", "e2")],
                                  "id string, value string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in connected_components(ids, links).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def test_long_chain(spark):
    # Made-up ids linked in one chain of 300, each to the next by a shared value.
    from rowsift.operators.entities import connected_components
    n = 300
    ids = spark.createDataFrame([(f"{i:04d}",) for i in range(n)], "id string")
    links = spark.createDataFrame([(f"{i:04d}", f"v{i}") for i in range(n - 1)]
                                  + [(f"{i + 1:04d}", f"v{i}") for i in range(n - 1)], "id string, value string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in connected_components(ids, links).collect()}
    assert got == {f"{i:04d}": ("0000", n) for i in range(n)}

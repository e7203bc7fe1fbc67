"""All secrets here are random strings made up for the tests."""

import random
import string

import numpy as np
import pandas as pd
import pyspark.sql
from pyspark.sql import functions as F

from rowsift.llm import secrets as sc

from .rows import odd_documents


def trained(spark, rng):
    words = ["request", "handler", "content", "transport", "connection", "session", "database", "template", "register", "customer"]
    rows = [(join(rng.choices(words, k=3)), False) for _ in range(150) for join in ("_".join, lambda w: "".join(map(str.title, w)))]
    rows += [("".join(rng.choices(string.ascii_letters + string.digits, k=32)), True) for _ in range(300)]
    return sc.train_ratio(spark.createDataFrame([*rows, (None, True), ("é", False)], "token string, random boolean")), words


def test_models_separate_held_out_tokens(spark):
    rng = random.Random(8)
    ratio, words = trained(spark, rng)
    scanner = sc.Scanner(ratio)
    drawn = ["".join(rng.choices(string.ascii_letters + string.digits, k=28)) for _ in range(200)]
    ordinary = ["".join(w.title() for w in rng.choices(words, k=4)) for _ in range(200)]
    right = sum(scanner.score(t) >= sc.RATIO for t in drawn) + sum(scanner.score(t) < sc.RATIO for t in ordinary)
    assert right >= 0.97 * 400


def test_held_out_code_and_keys(spark):
    """The query's own models on names and paths of modules they don't know."""
    rng, scanner = random.Random(5), sc.Scanner(sc.trained_ratio(odd_documents(spark)))
    names = {n for m in (pyspark.sql.functions, pyspark.sql.types, pyspark.sql, np, np.linalg, pd, pd.DataFrame) for n in dir(m) if not n.startswith("_")}
    names = sorted(n for n in names if len(n) > 5)
    ordinary = [n for n in names if len(n) >= sc.RANDOM_LENGTH]
    ordinary += ["_".join(rng.sample(names, 3)) for _ in range(500)]
    ordinary += [f"/{rng.choice(names)}/{rng.randint(2000, 2030)}/{rng.randint(10, 12)}/{rng.randint(10, 28)}/{rng.choice(names)}-{rng.choice(names)}" for _ in range(500)]
    ordinary += ["/blog/2024/01/15/annual-report", "maximum_connection_pool_size", "getCustomerAddressById"]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))) for _ in range(1000)]
    reported = [t for t in ordinary if any(s[0] == "random" for s in scanner.spans(t))]
    missed = [k for k in keys if not scanner.spans(f"see {k} there")]
    assert len(reported) < 0.01 * len(ordinary), reported[:20]
    assert len(missed) < 0.05 * len(keys), missed[:20]


def test_fixed_patterns(spark):
    ratio, _ = trained(spark, random.Random(8))
    find = sc.Scanner(ratio).spans
    assert find('é API_Key : "abcd1234"') == [("assign", 2, 21)]
    assert find("token=short") == [] and find("secret=token: abcdefghijk") == []  # the first match uses up "token"
    assert find("xAKIA" + "B" * 12) == [("access", 1, 17)] and find("AKIA" + "B" * 11) == []
    assert find("a" * 31) == [] and find("z" + "0f" * 16) == [("hex", 1, 33)]
    assert find("token=" + "0f" * 16) == [("assign", 0, 38), ("hex", 6, 38)]
    assert find("ſecret=abcdefgh") == []  # only ASCII letters match in either case
    assert [s[0] for s in find("see q8ZrT2vKx9LmW4bNc7YpJ5 there")] == ["random"]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    samples = sc.labelled_tokens(docs)
    found = docs.select("doc_id", sc.secret_spans(F.col("text"), sc.train_ratio(samples)).alias("s")).collect()
    assert len(found) == docs.count() and all(r["s"] == [] for r in found)
    assert sc.train_ratio(samples.limit(0)).max() == 0

import random

from rowsift.llm import hosts

URLS = ["https://WWW.Example.com/en/1?x=/", "http://a.example.com/en/2", "http://b.net/es/", "http://b.net/eso", "http://x.net?u=http://y/",
        "ftp://c.org#/en/", "no scheme", None, "http://com/", "http://notexample.com/en/", "http://a://b/c"]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    none = spark.createDataFrame([], "url string, bad int")
    rows = {r["page_id"]: tuple(r)[1:5] for r in hosts.judge_urls(pages, none).collect()}
    assert rows == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/2", "example.com/en/", "block"),
        2: ("b.net", "/es/", "net/es/", "block"), 3: ("b.net", "/eso", None, "allow"), 4: ("x.net", "", None, "allow"),
        5: ("c.org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("com", "/", "com/", "allow"),
        9: ("notexample.com", "/en/", "com/", "allow"), 10: ("a:", "//b/c", None, "allow")}
    assert hosts.judge_urls(pages.limit(0), none).count() == 0


def test_bad_hosts_are_blocked_and_small_samples_shrunk(spark):
    rng = random.Random(11)
    rates = {f"h{i}.good{i % 5}.org": 0.05 for i in range(40)} | {f"h{i}.farm.org": 0.9 for i in range(10)}
    seen = [(h, int(rng.random() < p)) for h, p in rates.items() for _ in range(60)]
    seen += [("once.good1.org", 1), ("new.farm.org", None), ("new.good1.org", None)]
    rows = {r["host"]: r for r in hosts.host_reputations(spark.createDataFrame(seen, "host string, bad int")).collect()}
    blocked = {h for h, r in rows.items() if r["lower_bound"] > hosts.MOST_BAD}
    assert {h for h, p in rates.items() if p > 0.5} <= blocked and not any("good" in h for h in blocked)
    assert 0.05 < rows["once.good1.org"]["rate"] < 0.8 and rows["new.farm.org"]["rate"] > 0.6 > 0.2 > rows["new.good1.org"]["rate"]


def test_domains_under_suffixes_of_two_labels(spark):
    """A bad domain under co.uk says nothing much about its neighbours."""
    # Made-up outcomes: bad pages on one domain, good ones on another.
    rows = [(f"h{i % 4}.spam.co.uk", 1) for i in range(60)] + [(f"h{i % 4}.fine.co.uk", 0) for i in range(60)]
    rows += [("new.spam.co.uk", None), ("new.fine.co.uk", None), ("co.uk", None)]
    found = {r["host"]: r["rate"] for r in hosts.host_reputations(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["new.spam.co.uk"] > 0.7 and found["new.fine.co.uk"] < 0.3 and 0.3 < found["co.uk"] < 0.7

from rowsift.llm import fixity


def archive(spark, rows):
    return spark.createDataFrame(rows, "file string, offset long, record string")


def test_only_damaged_records_are_reported(spark):
    rows = [(f"{i % 3}.warc", i * 70_000, f"record {i}") for i in range(900)]
    bad = [(f, o, r + "!") if o == 70_000 * 7 else (f, o, r) for f, o, r in rows if o != 70_000 * 899]
    bad += [("1.warc", 5, "new"), ("new.warc", 0, "")]
    found = fixity.compare_replicas(archive(spark, rows), archive(spark, bad)).collect()
    assert {tuple(r) for r in found} == {("1.warc", 490_000, "changed"), ("2.warc", 62_930_000, "missing"), ("1.warc", 5, "added"), ("new.warc", 0, "added")}


def test_roots_are_equal_only_for_equal_files(spark):
    rows = [("a", i << 19, f"r{i}") for i in range(100)]
    root = lambda own: [r["hash"] for r in fixity.merkle_tree(fixity.record_hashes(archive(spark, own)), 2).where("level = 2").collect()]
    assert root(rows) == root(rows[::-1]) != root(rows[:-1]) and len(root(rows)) == 1


def test_odd_rows(spark):
    odd = archive(spark, [(None, None, None), ("a", 0, None), ("a", 0, None), ("a", 1, ""), (None, 3, "x")])
    empty = odd.limit(0)
    assert fixity.compare_replicas(odd, odd).count() == 0 and fixity.compare_replicas(empty, empty).count() == 0
    assert {tuple(r) for r in fixity.compare_replicas(odd, empty).collect()} == {(None, None, "missing"), ("a", 0, "missing"), ("a", 1, "missing"), (None, 3, "missing")}
    once = archive(spark, [("a", 0, None)])
    assert [tuple(r) for r in fixity.compare_replicas(odd.where("offset = 0"), once).collect()] == [("a", 0, "changed")]

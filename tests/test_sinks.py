"""Sinks round-trip: CSV keeps padding, quotes, commas and the difference
between NULL and empty text; stored tables are created once."""

from pyspark.sql import functions as F

from rowsift.sources.sinks import create_table_if_absent, read_csv, read_csv_text, write_csv


def test_csv_round_trip(spark, tmp_path):
    # Made-up names and values for the test.
    rows = [("  Ann  ", "a,b", None, "N/A"), ("\tBo", 'say "hi"', "", "none"), ("Cy\nDee", "x", " ", "-"), ("\0", "\0", "\\", None)]
    df = spark.createDataFrame(rows, "name string, note string, email string, phone string")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv_text(spark, path, df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    marked = {r["name"]: r["phone"] for r in read_csv(spark, path, df.columns).collect()}
    assert marked == {"  Ann  ": None, "\tBo": "none", "Cy\nDee": "-", "\0": None}


def test_create_table_once(spark, tmp_path):
    path = str(tmp_path / "t")
    first = create_table_if_absent(spark.range(3), path)
    again = create_table_if_absent(spark.range(5), path)
    assert first.count() == again.count() == 3
    assert again.agg(F.max("id")).first()[0] == 2


def test_half_written_table_is_rewritten(spark, tmp_path):
    path = tmp_path / "t"
    create_table_if_absent(spark.range(3), str(path))
    (path / "_SUCCESS").unlink()  # as a stopped write leaves it
    assert create_table_if_absent(spark.range(5), str(path)).count() == 5


def test_ordinary_csv_quoting(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n"say ""hi"", Bob",x\n')
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "in.csv"), ["a", "b"]).collect()] == [('say "hi", Bob', "x")]
    write_csv(spark.createDataFrame([('say "hi", Bob', "x")], "a string, b string").coalesce(1), str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("part-*")
    assert part.read_text() == 'a,b\n"say ""hi"", Bob",x\n'

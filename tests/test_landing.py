"""Parsing landed CSV text lines, checked against a plain sequential parser
of the same grammar run over every line."""

import os

import pytest

from rowsift.sources.landing import NULL_TOKENS, parse_landing
from rowsift.sources.tables import ORDER_COLUMNS
from tests.compare import data_dir


def parse_line(text: str):
    """Fields of one line, or None when it is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def expected(lines):
    records, bad = {}, set()
    for f, no, line in lines:
        if no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = parse_line(text)
        if fields is None or len(fields) != 16:
            bad.add((f, no))
        else:
            records[(f, no)] = tuple(None if x in NULL_TOKENS else x for x in fields)
    return records, bad


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_landing_matches_sequential_parser(spark, scale):
    lines = spark.read.parquet(os.path.join(data_dir(scale), "landing_lines.parquet"))
    records, malformed = parse_landing(lines)
    want_records, want_bad = expected([tuple(r) for r in lines.collect()])
    got = {(r[0], r[1]): tuple(r[2:]) for r in records.collect()}
    assert got == want_records
    assert {(r[0], r[1]) for r in malformed.collect()} == want_bad
    assert want_records


def test_landing_edge_lines(spark):
    # Made-up lines exercising quoting, tokens, a byte-order mark and CRs.
    header = "﻿order_id," + ",".join(f"c{i}" for i in range(15))
    lines = [
        ("a.csv", 1, header),
        ("a.csv", 2, ",".join(['"x, ""y"""', "N/A", "none", "-", "  ", '""', "NULL"] + ["v"] * 9) + "\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, ",".join(["v"] * 15)),
        ("a.csv", 5, 'ab"c' + ",v" * 15),
        ("a.csv", 6, '"open' + ",v" * 15),
    ]
    records, malformed = parse_landing(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    rows = records.collect()
    assert len(rows) == 1
    assert list(rows[0])[2:9] == ['x, "y"', None, "none", "-", "  ", None, None]
    assert sorted(r["line_no"] for r in malformed.collect()) == [4, 5, 6]


def test_reload_replaces_only_its_files(spark, tmp_path):
    from rowsift.sources.landing import land
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "landing_lines.parquet"))
    out = str(tmp_path / "landed")
    first = sorted(map(tuple, land(lines, out).collect()), key=repr)
    again = sorted(map(tuple, land(lines, out).collect()), key=repr)
    assert first == again and first
    assert spark.read.parquet(f"{out}/orders").count() == len(first)


def test_second_file_of_a_day_adds_rows(spark, tmp_path):
    from rowsift.sources.landing import land, landed
    # Made-up order files of one day; the second has a very long quoted field.
    def lines(name, *fields):
        rows = [(name, 1, "h"), *[(name, i + 2, f + ",v" * 15) for i, f in enumerate(fields)]]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")
    out, day = str(tmp_path / "landed"), "landing/2024/01/10/"
    stored = lambda: sorted((r["file_name"][-5:], r["order_id"][:3]) for r in landed(spark, out, "orders").collect())
    assert land(lines(f"{day}a.csv", "1", "2"), out).count() == 2
    long = land(lines(f"{day}b.csv", '"' + 'x""' * 50_000 + '"'), out).collect()
    assert [r["order_id"] for r in long] == ['x"' * 50_000]
    assert stored() == [("a.csv", "1"), ("a.csv", "2"), ("b.csv", 'x"x')]
    land(lines(f"{day}a.csv", "3"), out)
    assert stored() == [("a.csv", "3"), ("b.csv", 'x"x')]


def test_landing_again_replaces_all_rows_of_a_file(spark, tmp_path):
    """Of a file landed before nothing is left but its last landing."""
    from rowsift.sources.headers import land_by_header
    from rowsift.sources.landing import land, landed
    # Made-up lines of two order files; each landing changes the first.
    good, bad, standard = "1" + ",v" * 15, "only,three,fields", ",".join(ORDER_COLUMNS)
    other = "channel," + standard

    def lines(header, *texts):
        rows = [("a.csv", 1, header), *[("a.csv", i + 2, t) for i, t in enumerate(texts)], ("b.csv", 1, other), ("b.csv", 2, "w," + good)]
        return spark.createDataFrame(rows, "file_name string, line_no long, line string")

    seen = lambda out, name: sorted((r["file_name"], r["line_no"]) for r in landed(spark, out, name).collect())
    plain, named = str(tmp_path / "plain"), str(tmp_path / "named")
    for texts, orders, malformed in (([good, bad], [2], [3]), ([bad], [], [2]), ([good, good], [2, 3], []), ([], [], [])):
        land(lines(standard, *texts), plain)
        assert seen(plain, "orders") == [("a.csv", n) for n in orders]
        assert seen(plain, "quarantine") == [("a.csv", n) for n in malformed] + [("b.csv", 2)]
        rows = land_by_header(lines(other, *["w," + t for t in texts]), named)
        assert sorted((r["file_name"], r["line_no"]) for r in rows.collect()) == [("a.csv", n) for n in orders] + [("b.csv", 2)]
    assert land(lines(standard).limit(0), str(tmp_path / "none")).count() == 0
    land_by_header(lines(other, "w," + good), named)
    assert land_by_header(lines(standard, good), named).count() == 1
    assert seen(named, "orders") == [("b.csv", 2)]


def test_line_of_many_fields(spark):
    # Made-up lines of 100,000 fields, some of them quoted.
    lines = [("a.csv", 2, ",".join(["v", '"x,y"'] * 50_000)), ("a.csv", 3, '"1"' + ",v" * 15)]
    records, malformed = parse_landing(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [r["line_no"] for r in records.collect()] == [3] and [r["line_no"] for r in malformed.collect()] == [2]

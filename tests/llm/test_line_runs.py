import random

import pytest

from rowsift.llm import line_runs as lr

from .rows import documents, odd_documents


def brute(texts, least):
    """The texts without every window of ``least`` worded lines seen before."""
    seen, left = set(), {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        worded = [k for k, line in enumerate(lines) if line.split()]
        for at in range(len(worded) - least + 1):
            window = tuple(lines[k] for k in worded[at:at + least])
            if window in seen:
                gone |= set(worded[at:at + least])
            seen.add(window)
        left[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return left


@pytest.mark.parametrize("least", [1, 2, 3, 5])
def test_equals_brute_force(spark, least):
    rng = random.Random(least)
    texts = ["\n".join(rng.choice(["a", "b", "b", "c d", "", f"u{rng.random()}"]) for _ in range(rng.randint(1, 30))) for _ in range(40)]
    texts += texts[:4]
    rows = lr.delete_repeated_lines(documents(spark, texts), least).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == brute(texts, least)
    assert all((r["deleted_lines"] > 0) == (r["text"] != texts[r["doc_id"]]) for r in rows)


def test_long_paragraphs_count_in_fewer_lines(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    paragraph, halves, short = words("p", 50), f"{words('h', 20)}\n\n{words('k', 30)}", words("s", 49)
    texts = [f"one\n{paragraph}\ntwo\n{halves}\nthree\n{short}", f"four\n{paragraph}\nfive\n{short}\nsix\n{halves}\nseven"]
    rows = lr.delete_repeated_lines(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {0: texts[0], 1: f"four\nfive\n{short}\nsix\n\nseven"}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    cut = lr.delete_repeated_lines(docs, 1)
    assert cut.columns == [*docs.columns, "deleted_lines"]
    assert sorted(map(str, cut.drop("deleted_lines").collect())) == sorted(map(str, docs.collect()))
    assert lr.delete_repeated_lines(docs.limit(0)).count() == 0

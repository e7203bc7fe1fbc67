import random

import numpy as np

from rowsift.llm import licenses as lc

from .rows import documents, odd_documents

NOTICE = lc.NOTICES["GPL-3.0"]


def found(spark, *texts, **options):
    return [tuple(r) for r in lc.license_matches(documents(spark, texts), **options).collect()]


def test_spans_and_coverage(spark):
    edited = NOTICE.replace("licensed under", "licensed by us under").replace("Public ", "")
    rows = found(spark, f"é x. {NOTICE.upper()}!", f"{edited}.", "licensed under the sun", "All rights reserved. All Rights Reserved")
    assert rows[0] == (0, "GPL-3.0", 1.0, 5, 5 + len(NOTICE))
    assert rows[1][:2] == (1, "GPL-3.0") and 0.9 < rows[1][2] < 1 and rows[1][3:] == (0, len(edited))
    assert [r[3:] for r in rows[2:]] == [(0, 19), (21, 40)]


def test_long_template_with_edits(spark):
    words = [f"w{i}" for i in range(400)]
    changed = [w for i, w in enumerate(words) if i % 40 != 7]
    rows = found(spark, "x " * 500 + " ".join(changed), " ".join(words[:200]), templates={"long": " ".join(words)})
    assert [(r[0], round(r[2], 3)) for r in rows] == [(0, 0.975)]


def test_edited_standard_texts(spark):
    """Every shipped text, with a word in thirty dropped, changed or added,
    between other words."""
    rng, texts = random.Random(2), {n: t for n, t in lc.standard_templates().items() if "/" in n}
    assert len(texts) >= 12
    edited = []
    for text in texts.values():
        words = [rng.choice(["", "changed", f"{w} added"]) if rng.random() < 1 / 30 else w for w in text.split()]
        edited.append("Some words before. " + " ".join(w for w in words if w) + " And some after.")
    rows = found(spark, *edited)
    assert [(r[0], r[1]) for r in rows] == [(i, n.split("/")[0]) for i, n in enumerate(texts)]
    for i, _, coverage, start, end in rows:
        assert coverage > 0.9 and start < 60 and len(edited[i]) - end < 60


def plain_alignment(template, words, band):
    """Score of the best local alignment within the band, cell by cell."""
    cells = {}
    for i, word in enumerate(template):
        for j in range(i, i + 2 * band + 1):
            cells[i, j] = max(0, cells.get((i - 1, j - 1), 0) + (lc.MATCH if words[j] == word else lc.MISMATCH),
                              cells.get((i - 1, j), 0) + lc.GAP, cells.get((i, j - 1), 0) + lc.GAP)
    return max(cells.values())


def test_alignment_equals_cell_by_cell():
    rng = np.random.default_rng(3)
    for _ in range(60):
        template, band = rng.integers(0, 4, rng.integers(1, 25)), int(rng.integers(1, 6))
        words = rng.integers(0, 4, len(template) + 2 * band)
        matched, first, end = lc.align(template, words, band)
        best = plain_alignment(template, words, band)
        assert (best == 0) == (matched == 0)
        # Matches score two; every other word of the span costs one at least once.
        assert 2 * matched - (end - first - matched) >= best and matched <= end - first


def test_winnowing_finds_every_match_of_five_words():
    words = [f"w{i * i % 17}" for i in range(60)]
    places = set(lc.winnow(words))
    assert all(places & set(range(i, i + lc.WINNOW)) for i in range(len(words) - lc.SHINGLE - lc.WINNOW + 2))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert lc.license_matches(docs).count() == 0 and lc.license_matches(docs.limit(0)).count() == 0
    assert lc.license_matches(docs, {"": "", "two": "two words"}).count() == 0

import random

from pyspark.sql import functions as F

from rowsift.llm import passages as ps

from .rows import documents, odd_documents, prose


def test_later_copies_are_cut_and_clean_documents_left(spark):
    rng = random.Random(9)
    shared, other = prose(rng, 64), " ".join(f"long{i}" for i in range(60)) + "."
    texts = [prose(rng, 80) for _ in range(8)]
    texts[1] += " " + shared
    texts[4] += f" {shared} tail."
    texts[6] = f"{other} {texts[6]} {shared}"
    texts[7] = f"{texts[7]} {other}"
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in ps.repeated_passages(docs).collect()}
    assert set(rows) == {4, 6, 7}
    assert [r["first_doc_ids"] for _, r in sorted(rows.items())] == [[1], [1], [6]]
    cut = lambda i: "".join(texts[i][s["start"]:s["end"]] for s in rows[i]["passages"])
    assert cut(4).strip() == shared and cut(6).strip() == shared and len(cut(7).split()) >= 48
    left = docs.join(ps.repeated_passages(docs).drop("text_key"), "doc_id").select("doc_id", ps.without_passages(F.col("text"), F.col("passages")))
    assert dict(map(tuple, left.collect()))[4] == texts[4].replace(shared + " ", "")


def test_passages_are_found_wherever_they_start_in_a_sentence(spark):
    rng = random.Random(11)
    plain = lambda n: prose(rng, n).replace(".", "")
    shared = [plain(51) for _ in range(40)]
    texts = [f"{plain(rng.randint(0, 30))} {s} {plain(rng.randint(0, 30))}" for s in shared * 2]
    found = {r["doc_id"]: r["passages"] for r in ps.repeated_passages(documents(spark, texts)).collect()}
    assert set(found) == set(range(40, 80))
    for i, spans in found.items():
        cut = "".join(texts[i][s["start"]:s["end"]] for s in spans).strip()
        assert cut in shared[i - 40] and len(cut.split()) > 51 - 2 * ps.CUT_WORDS


def test_runs_reach_the_last_sentence_of_a_passage():
    rng = random.Random(12)
    sentence = lambda n: prose(rng, n).replace(".", "") + ". "
    shared = "".join(map(sentence, (9, 9, 9, 9, 2, 2, 2)))
    runs = [{(text[a:b], run) for a, b, run in ps.sentence_runs(text)} for text in (shared + sentence(9) * 3, shared + sentence(5) * 6)]
    both = runs[0] & runs[1]
    assert any(shared.strip().endswith(text.strip()) for text, _ in both)


def test_runs_equal_brute_force():
    rng = random.Random(10)
    text = prose(rng, 200)
    own = list(ps.sentences(text))
    expected = []
    for i in range(len(own)):
        ends = [j for j in range(i + ps.RUN, len(own) + 1) if sum(len(w) for *_, w in own[i:j]) >= ps.LEAST_WORDS]
        if ends:
            expected.append((own[i][0], own[ends[0] - 1][1]))
    assert [run[:2] for run in ps.sentence_runs(text)] == expected and "".join(text[a:b] for a, b, _ in own) == text


def test_odd_rows(spark):
    docs = odd_documents(spark)
    twice = docs.union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    rows = ps.repeated_passages(twice).collect()
    assert {r["doc_id"] for r in rows} <= {None, 4} and any(r["doc_id"] is None and 4 in r["first_doc_ids"] for r in rows)
    assert ps.repeated_passages(docs.limit(0)).count() == 0


def test_equal_runs_have_equal_hashes():
    """Runs hash alike exactly if their words are the same."""
    rng = random.Random(13)
    # Few words, so that many runs nearly agree.
    text = " ".join(rng.choice(["oak", "elm", "ash."]) for _ in range(4000))
    words, hashes = {}, {}
    for start, end, run in ps.sentence_runs(text + " " + text):
        own = tuple((text + " " + text)[start:end].split())
        assert words.setdefault(run, own) == own and hashes.setdefault(own, run) == run
    assert len(words) > 500


def test_repeats_equal_brute_force(spark, monkeypatch):
    """All documents together, with batches so small that texts span several."""
    monkeypatch.setattr(ps, "RUNS_AT_ONCE", 7)
    rng = random.Random(14)
    shared = [prose(rng, 60) for _ in range(5)]
    texts = [" ".join(rng.sample([prose(rng, 50), prose(rng, 40), *rng.sample(shared, 2)], 4)) for _ in range(30)]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        for start, end, _ in sorted(ps.sentence_runs(text)):
            if seen.setdefault(tuple(text[start:end].split()), (i, start)) != (i, start):
                expected.setdefault(i, []).append((start, end))
    found = {r["doc_id"]: [tuple(s) for s in r["passages"]] for r in ps.repeated_passages(documents(spark, texts)).collect()}
    assert found == {i: ps.merged(spans) for i, spans in expected.items()} and len(found) > 20

"""Quality rules for documents: fixed rules, then robust outliers.

The statistics of a text are counted inside its row. Documents that pass the
fixed rules are compared with others of their language and source: a
minimum-covariance-determinant (MCD) estimate gives the centre and covariance
of the most regular part of each group, and documents far from it by
Mahalanobis distance are rejected. A source's estimate is blended with that of
its language, and a language's with that of all documents, by their numbers of
documents, so verdicts don't jump as a source grows. Junk cannot hide by being common enough to
shift a mean, as long as most of its group is clean.

Everything is built-in column expressions and grouped aggregates. A group of
any size costs one partial row of sums per task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
CAPITALS = r"\p{Lu}"
WINDOW = 5

#: Transformed statistics compared within a group, each with the deviation
#: below which differences are of no interest (it also keeps a group whose
#: documents all agree from rejecting everything else).
FEATURES = {
    "sqrt(n_symbols / n_words)": 0.1,
    "sqrt(n_capitals / word_chars)": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.1,
    "ln(word_chars / n_words)": 0.15,
}
SUBSET = 0.5        # share of a group that its estimate is fitted to
INFLATION = 2.109   # makes the covariance of that share match normal data
STEPS = 3           # concentration steps
DISTANCE = 5.0      # documents further out are rejected
WIDER_ROWS = 20     # documents that the estimate of the wider group counts as


def text_statistics(docs: DataFrame, *keep: str | Column, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every document with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_capitals``, ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (words in windows of five
    words found twice or more). A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(
        *keep, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"), lines.alias("_lines"),
        count(SYMBOLS).alias("n_symbols"), count(CAPITALS).alias("n_capitals"))
    # A window's hash is put together from word hashes: pairs, fours, fives.
    joined = lambda a, b: F.xxhash64(a, b)
    later = lambda column, n: F.slice(column, F.lit(n + 1), F.size(column))
    counted = (counted.withColumn("_one", F.transform("_words", lambda word: F.xxhash64(word)))
                      .withColumn("_two", F.zip_with("_one", later("_one", 1), joined))
                      .withColumn("_four", F.zip_with("_two", later("_two", 2), joined))
                      .withColumn("_windows", F.when(F.size("_words") >= WINDOW, F.slice(
                          F.zip_with("_four", later("_one", 4), joined), F.lit(1), F.size("_words") - WINDOW + 1))))
    # Sorting brings equal windows together; most texts have none to sort.
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    counted = counted.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(pairs)))
    equal = lambda x, i: F.get("_sorted", i)["hash"] == x["hash"]
    repeated = F.filter("_sorted", lambda x, i: F.coalesce(equal(x, i - 1), F.lit(False)) | F.coalesce(equal(x, i + 1), F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["words"] + at + WINDOW - F.greatest(acc["end"], at)).alias("words"), (at + WINDOW).alias("end")),
        lambda acc: acc["words"])
    return counted.select(
        *docs.select(*keep).columns, F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols", "n_capitals",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Fixed rules: fewer than 10 words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _distance() -> Column:
    """Squared Mahalanobis distance of columns ``x0..`` from a group's centre
    ``m0..``, solved through the Cholesky factor ``l<row><column>``."""
    z: list[Column] = []
    for i in range(len(FEATURES)):
        rest = reduce(add, [F.col(f"l{i}{j}") * z[j] for j in range(i)], F.lit(0.0))
        z.append((F.col(f"x{i}") - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return reduce(add, [c * c for c in z])


def _fitted(rows: DataFrame) -> DataFrame:
    """Per group, the mean and covariance of ``rows``, with its Cholesky factor."""
    n = range(len(FEATURES))
    return _factored(rows.groupBy("group").agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in n],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in n for j in range(i + 1)]))


def _factored(fit: DataFrame) -> DataFrame:
    """``fit`` with the Cholesky factor of its covariance ``c<row><column>``."""
    floors = list(FEATURES.values())
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") * INFLATION + (floors[i] ** 2 if i == j else 0.0)
            value = reduce(lambda v, k: v - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), value)
            fit = fit.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return fit


def _blended(groups: DataFrame, fit: DataFrame, sizes: DataFrame) -> DataFrame:
    """The estimate of each of ``groups``: its columns name the groups of
    ``fit`` that hold it, from the widest to its own."""
    n = range(len(FEATURES))
    names = [*[f"m{i}" for i in n], *[f"c{i}{j}" for i in n for j in range(i + 1)]]
    weight = F.col("count") / (F.col("count") + WIDER_ROWS)
    own = stored(fit.join(sizes, "group").select("group", weight.alias("_weight"), F.array(*names).alias("_own")), "estimates")
    blend = groups.withColumn("_fit", F.lit(None).cast("array<double>"))
    for level in groups.columns:
        mixed = F.zip_with("_own", "_fit", lambda a, b: F.col("_weight") * a + (1 - F.col("_weight")) * b)
        blend = (blend.join(own.withColumnRenamed("group", level), level)
                      .select(*groups.columns, F.coalesce(mixed, F.col("_own")).alias("_fit")))
    return _factored(blend.select(*groups.columns, *[F.col("_fit")[k].alias(name) for k, name in enumerate(names)]))


def _medians(rows: DataFrame) -> DataFrame:
    """The first estimate: medians, and median distances from them as
    deviations. Neither follows junk that is less than half of a group."""
    n = range(len(FEATURES))
    floors = list(FEATURES.values())
    middle = stored(rows.groupBy("group").agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in n]), "medians")
    spread = rows.join(middle, "group").groupBy("group").agg(
        *[F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5).alias(f"d{i}") for i in n])
    return middle.join(spread, "group").select(
        "group", *[f"m{i}" for i in n],
        *[(F.col(f"d{i}") * 1.4826 + floors[i] if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in n for j in range(i + 1)])


def judge(docs: DataFrame, *keep: str | Column, text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """One row per document: the ``keep`` columns, the statistics,
    ``base_failed``, ``distance`` (from the centre of the document's source,
    blended with its language's; null where the fixed rules decide) and ``kept``.

    Null languages and sources form groups of their own. Repeated rows count
    each. An empty table gives no rows.
    """
    group = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    stats = text_statistics(docs, *keep, F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"), text_col=text_col)
    stats = stored(stats.withColumn("base_failed", base_failed()).withColumns(
        {"_all": F.lit("{}"), "_pair": group("_lang", "_source"), "_lang": group("_lang")}), "statistics")
    judged = stats.where("not base_failed")
    levels = ["_all", "_lang", "_pair"]
    rows = stored(judged.select(
        F.explode(F.array(*levels)).alias("group"), *[F.expr(feature).alias(f"x{i}") for i, feature in enumerate(FEATURES)]), "features")
    sizes = stored(rows.groupBy("group").count(), "sizes")
    fit = stored(_medians(rows), "centres")
    for _ in range(STEPS):
        # Refit to the nearest SUBSET of every group.
        near = rows.join(fit, "group").withColumn("distance", _distance())
        reach = stored(near.groupBy("group").agg(F.percentile_approx("distance", SUBSET).alias("reach")), "reach")
        fit = stored(_fitted(near.join(reach, "group").where("distance <= reach")), "centres")

    centres = stored(_blended(judged.select(*levels).distinct(), fit, sizes).drop("_all", "_lang"), "group-centres")
    measured = (stats.join(centres, "_pair", "left")
                     .withColumns({f"x{i}": F.when(~F.col("base_failed"), F.expr(feature)) for i, feature in enumerate(FEATURES)})
                     .withColumn("distance", F.sqrt(_distance())))
    kept = ~F.col("base_failed") & (F.col("distance") <= DISTANCE)
    return measured.select(*[c for c in stats.columns if c not in ("_source", *levels)], "distance", kept.alias("kept"))


def passing(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that are kept. Whole rows are stored beside their
    statistics, so no text is moved to meet its verdict."""
    return judge(docs, F.struct(*docs.columns).alias("_row"), **columns).where("kept").select("_row.*")


def document_quality(spark, folder: str) -> DataFrame:
    """Statistics and verdict of every document in ``folder``."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")

"""Reports over a flagged frame (one with ``_issues`` and ``_severity``).

Every report is a single aggregate: counts are ``count_if`` expressions that
Spark computes partially on each partition and merges, so no report shuffles
rows and no group, however large, lands in one task. Results with one row per
check are unpivoted from the aggregate row with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift import presets as P
from rowsift.functions.numbers import half_even_pct
from rowsift.operators.rules import CLEAN, CRITICAL, INFO, WARNING

_SEV_ORDER = {CRITICAL: 0, WARNING: 1, INFO: 2}


def _codes(df: DataFrame, issues: str = "_issues") -> DataFrame:
    return df.withColumn("_code_arr", F.split(F.col(issues), r"\|"))


def _unpivot(agg: DataFrame, structs: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*structs)))


def check_results(flagged: DataFrame, codes: Sequence[tuple[str, str, str]] = P.ROW_CODES) -> DataFrame:
    """(check, severity, affected) for each check, zero counts included, most
    affected first. A check counts the codes it reports, so Missing Values
    counts NULL cells, not rows."""
    checks: dict[str, tuple[str, list[str]]] = {}
    for code, sev, check in codes:
        checks.setdefault(check, (sev, []))[1].append(code)
    df = _codes(flagged)
    aggs = [sum((F.count_if(F.array_contains("_code_arr", c)) for c in cs), F.lit(0)).alias(f"c{i}")
            for i, (_, (_, cs)) in enumerate(checks.items())]
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("check"), F.lit(sev).alias("severity"),
                     F.col(f"c{i}").cast("long").alias("affected"))
            for i, (name, (sev, _)) in enumerate(checks.items())]
    return _unpivot(agg, rows).orderBy(F.desc("affected"), "check")


def issue_code_counts(flagged: DataFrame, codes: Sequence[tuple[str, str, str]] = P.ROW_CODES) -> DataFrame:
    """Per code: rows carrying it and rows carrying only it."""
    df = _codes(flagged)
    aggs = []
    for i, (code, _, _) in enumerate(codes):
        aggs.append(F.count_if(F.array_contains("_code_arr", code)).alias(f"n{i}"))
        aggs.append(F.count_if(F.col("_issues") == code).alias(f"o{i}"))
    rows = [F.struct(F.lit(code).alias("code"), F.lit(sev).alias("severity"),
                     F.col(f"n{i}").alias("rows"), F.col(f"o{i}").alias("only_code_rows"))
            for i, (code, sev, _) in enumerate(codes)]
    return _unpivot(df.agg(*aggs), rows)


def severity_counts(severity: Column | str = "_severity") -> list[Column]:
    s = F.col(severity) if isinstance(severity, str) else severity
    return [F.count_if(s == CRITICAL).alias("critical_rows"),
            F.count_if(s == WARNING).alias("warning_rows"),
            F.count_if(s == INFO).alias("info_rows"),
            F.count_if(s == CLEAN).alias("clean_rows")]


def severity_distribution(flagged: DataFrame, severity: str = "_severity") -> DataFrame:
    """Four rows (CRITICAL, WARNING, INFO, CLEAN) with row counts and shares."""
    agg = flagged.agg(F.count("*").alias("n"), *severity_counts(severity))
    names = [("CRITICAL", "critical_rows"), ("WARNING", "warning_rows"),
             ("INFO", "info_rows"), ("CLEAN", "clean_rows")]
    rows = [F.struct(F.lit(s).alias("severity"), F.col(c).alias("rows"),
                     F.try_divide(F.col(c).cast("double"), F.col("n").cast("double")).alias("share"))
            for s, c in names]
    return _unpivot(agg, rows)


def score(clean: Column, total: Column, places: int = 1) -> Column:
    """100 x clean / total rounded half to even; NULL when total is 0."""
    return half_even_pct(clean, total, places)


def quality_score(flagged: DataFrame, severity: str = "_severity") -> DataFrame:
    """One row: rows, clean rows and the clean-row score (unweighted: a row
    with only an INFO issue is not clean)."""
    agg = flagged.agg(F.count("*").alias("rows"), F.count_if(F.col(severity) == CLEAN).alias("clean_rows"))
    return agg.withColumn("quality_score", score(F.col("clean_rows"), F.col("rows")))


def weighted_quality_score(checks: DataFrame, flagged: DataFrame,
                           weights: dict[str, float] = P.SCORE_WEIGHTS) -> DataFrame:
    """Severity-weighted score from per-check counts beside the unweighted
    clean-row score."""
    sums = checks.agg(*[F.sum(F.when(F.col("severity") == s, F.col("affected")).otherwise(0)).alias(s)
                        for s in (CRITICAL, WARNING, INFO)])
    base = flagged.agg(F.count("*").alias("n"), F.count_if(F.col("_severity") == CLEAN).alias("clean"))
    # Exact decimals: 0.1 and 0.5 weights would make ties inexact in doubles.
    pts = {s: F.col(s).cast("decimal(20,0)") * F.lit(str(weights[s])).cast("decimal(6,2)")
           for s in (CRITICAL, WARNING, INFO)}
    penalty = pts[CRITICAL] + pts[WARNING] + pts[INFO]
    ratio = F.try_divide(penalty * F.lit(100), F.col("n").cast("decimal(20,0)"))
    weighted = F.bround(F.lit(100).cast("decimal(3,0)") - ratio, 1).cast("double")
    return sums.crossJoin(base).select(
        pts[CRITICAL].cast("double").alias("critical_points"),
        pts[WARNING].cast("double").alias("warning_points"),
        pts[INFO].cast("double").alias("info_points"),
        F.when(F.col("n") > 0, F.greatest(weighted, F.lit(0.0))).alias("weighted_score"),
        score(F.col("clean"), F.col("n")).alias("unweighted_score"),
    )


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count and percent for each column that has any, most first."""
    agg = df.agg(F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("null_count"),
                     F.try_divide(F.col(f"m{i}").cast("double") * 100.0, F.col("_n").cast("double")).alias("null_pct"))
            for i, c in enumerate(columns)]
    return _unpivot(agg, rows).where(F.col("null_count") > 0).orderBy(F.desc("null_count"), "column_name")


def weekly_trend(flagged: DataFrame, day: str = "_order_dt") -> DataFrame:
    """Rows, flagged rows, critical rows and score per Monday-start week of
    ``day``; rows without a day form one group."""
    week = F.date_trunc("week", F.col(day)).cast("date")
    return (flagged.groupBy(week.alias("week_start"))
                   .agg(F.count("*").alias("rows"),
                        F.count_if(F.col("_issues") != "").alias("flagged_rows"),
                        F.count_if(F.col("_severity") == CRITICAL).alias("critical_rows"))
                   .withColumn("score", score(F.col("rows") - F.col("flagged_rows"), F.col("rows"))))


def severity_scorecard(flagged: DataFrame, by: str) -> DataFrame:
    """Rows by worst severity and the clean-row score per value of ``by``."""
    return (flagged.groupBy(by)
                   .agg(F.count("*").alias("rows"), *severity_counts())
                   .withColumn("score", score(F.col("clean_rows"), F.col("rows"))))

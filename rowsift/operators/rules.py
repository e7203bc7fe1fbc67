"""Rules and row annotation.

A rule is a value: an issue code, a severity, the name of the check it reports
under, and a boolean Column. ``annotate`` evaluates every rule in one
projection, so all checks run in a single pass inside whole-stage code
generation. A NULL predicate counts as false.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRITICAL, WARNING, INFO, CLEAN = "CRITICAL", "WARNING", "INFO", ""
SEVERITY_RANK = {INFO: 1, WARNING: 2, CRITICAL: 3}


@dataclass(frozen=True, eq=False)
class Rule:
    code: str
    severity: str
    check: str
    predicate: Column

    def hit(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def issue_array(rules: Sequence[Rule]) -> Column:
    """Array of the codes whose rule holds, in rule order."""
    return F.array_compact(F.array(*[F.when(r.hit(), F.lit(r.code)) for r in rules]))


def worst_severity(rules: Sequence[Rule]) -> Column:
    """The worst severity among the rules that hold, or '' when none does."""
    rank = F.greatest(*[F.when(r.hit(), F.lit(SEVERITY_RANK[r.severity])) for r in rules], F.lit(0))
    return (F.when(rank == 3, F.lit(CRITICAL))
             .when(rank == 2, F.lit(WARNING))
             .when(rank == 1, F.lit(INFO))
             .otherwise(F.lit(CLEAN)))


def annotate(df: DataFrame, rules: Sequence[Rule], issues: str = "_issues",
             severity: str = "_severity", codes: str | None = None) -> DataFrame:
    """Add ``issues`` (codes joined by '|', '' when clean) and ``severity``.
    With ``codes`` set, also keep the code array under that name."""
    # Each rule is evaluated once into a flag column; codes and severity
    # then read the flags, so no predicate is compiled twice.
    flags = [f"_hit{i}" for i in range(len(rules))]
    marked = df.withColumns({f: r.hit() for f, r in zip(flags, rules)})
    cached = [Rule(r.code, r.severity, r.check, F.col(f)) for f, r in zip(flags, rules)]
    arr = issue_array(cached)
    cols = {issues: F.array_join(arr, "|"), severity: worst_severity(cached)}
    if codes:
        cols[codes] = arr
    return marked.withColumns(cols).drop(*flags)


def has_code(issues: Column | str, code: str) -> Column:
    """True when the pipe-joined ``issues`` text contains ``code``."""
    c = F.col(issues) if isinstance(issues, str) else issues
    return F.array_contains(F.split(c, r"\|"), F.lit(code))

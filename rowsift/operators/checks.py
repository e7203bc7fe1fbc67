"""Rule builders: completeness, uniqueness, validity and consistency checks
for any table. Each returns a ``Rule`` (or several) over columns of the
frame being flagged; ``rules.annotate`` evaluates them all in one
projection. Values that need parsing are passed in already typed (see
``functions.parsing``), and checks that need other rows take a column
computed beforehand (a keep-first mark, a quantile threshold).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsift.functions.parsing import strip
from rowsift.operators.rules import CRITICAL, INFO, WARNING, Rule


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_not_null(columns: Sequence[str], severity: str = CRITICAL, check: str = "Missing Values") -> list[Rule]:
    """One rule per column, code NULL_<COLUMN>: the cell is SQL NULL."""
    return [Rule(f"NULL_{c.upper()}", severity, check, F.col(c).isNull()) for c in columns]


def check_duplicates(duplicate: Column | str = "_duplicate", code: str = "DUPLICATE", severity: str = CRITICAL,
                     check: str = "Duplicates") -> Rule:
    """The row repeats an earlier row on its key (a mark from
    ``firsts.mark_first``)."""
    return Rule(code, severity, check, _c(duplicate))


def check_pattern(col: str, pattern: str, code: str, severity: str = WARNING, check: str = "Invalid Format") -> Rule:
    """A non-NULL value that, stripped, does not match ``pattern``."""
    return Rule(code, severity, check, F.col(col).isNotNull() & ~strip(col).rlike(pattern))


def check_positive(value: Column | str, code: str, severity: str = CRITICAL, check: str = "Invalid Value") -> Rule:
    """A parsed value of zero or less (NULL passes)."""
    return Rule(code, severity, check, _c(value) <= 0)


def check_above(value: Column | str, threshold: float | None, code: str, severity: str = WARNING,
                check: str = "Outliers") -> Rule:
    """A parsed value above a threshold (none when the threshold is None)."""
    pred = (_c(value) > F.lit(threshold)) if threshold is not None else F.lit(False)
    return Rule(code, severity, check, pred)


def check_positive_number(value: Column | str, code: str, severity: str = CRITICAL,
                          check: str = "Invalid Value") -> Rule:
    """A value that is missing, unparseable (NULL once parsed) or not positive."""
    v = _c(value)
    return Rule(code, severity, check, v.isNull() | (v <= 0))


def check_domain(raw: str, standardized: Column | str, code: str, severity: str = WARNING,
                 check: str = "Invalid Domain Value") -> Rule:
    """A non-NULL raw value that standardisation could not map."""
    return Rule(code, severity, check, F.col(raw).isNotNull() & _c(standardized).isNull())


def check_not_after(day: Column | str, as_of, code: str, severity: str = CRITICAL, check: str = "Future Dates") -> Rule:
    """A parsed date after ``as_of`` (the day itself passes)."""
    return Rule(code, severity, check, _c(day) > F.lit(as_of))


def check_date_order(start: Column | str, end: Column | str, code: str, severity: str = CRITICAL,
                     check: str = "Date Order") -> Rule:
    """Both dates parse and ``end`` is before ``start`` (same day passes)."""
    return Rule(code, severity, check, _c(end) < _c(start))


def check_range(value: Column | str, lo: float, hi: float, code: str, severity: str = WARNING,
                check: str = "Out of Range") -> Rule:
    """A parsed value outside [lo, hi] (bounds and NULL pass)."""
    v = _c(value)
    return Rule(code, severity, check, (v < lo) | (v > hi))


def check_whitespace(col: str, code: str = "WHITESPACE", severity: str = INFO,
                     check: str = "Whitespace Issues") -> Rule:
    """Text with leading or trailing Unicode whitespace (NULL passes)."""
    return Rule(code, severity, check, strip(col) != F.col(col))


def check_forbidden_pattern(col: str, pattern: str, code: str, severity: str = WARNING,
                            check: str = "Forbidden Pattern") -> Rule:
    """A value matching a pattern that marks it as not allowed."""
    return Rule(code, severity, check, F.col(col).rlike(pattern))

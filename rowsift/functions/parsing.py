"""Read dirty text into typed values.

Two readings exist on purpose, because the two rule sets disagree:

* the *row-flagging* reading is strict: a number must be the whole value
  (``num``) and a date must be exactly ``yyyy-MM-dd`` (``strict_date``);
* the *audit* reading takes the leading numeric prefix of the text and reads
  text without one as zero (``leading_number``), as SQL engines that coerce
  text to numbers do.

All functions are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsift.functions import exact

# Characters that Python's str.strip() treats as whitespace: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space, and the
# Unicode space separators, line and paragraph separators. As a set of
# characters for btrim, and as a regular-expression class.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
UNICODE_SPACE = (
    r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A decimal number with optional sign, fraction and exponent.
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
WHOLE_NUMBER = rf"^ *{NUMBER} *\z"
NUMBER_PREFIX = rf"^ *({NUMBER})"
INTEGER_PREFIX = r"^ *([+-]?[0-9]+)"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACE_CHARS))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only (tabs and no-break spaces stay)."""
    return F.btrim(_col(c), F.lit(" "))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty once U+0020 spaces are trimmed."""
    c = _col(c)
    return c.isNull() | (trim_spaces(c) == "")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case the ASCII letters only."""
    return F.translate(_col(c), _UPPER, _LOWER)


def ascii_upper(c: Column | str) -> Column:
    """Upper-case the ASCII letters only."""
    return F.translate(_col(c), _LOWER, _UPPER)


def num(c: Column | str) -> Column:
    """Strict number: the whole value (spaces around allowed) is a decimal
    number, else NULL. ``NaN``, ``inf``, ``$12.99``, ``1,299.00`` and
    ``5 units`` are NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), F.trim(c).try_cast("double"))


def strict_date(c: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY), c.try_cast("date"))


def _prefix(c: Column, pattern: str) -> Column:
    return F.regexp_extract(c, pattern, 1)


def leading_number(c: Column | str) -> Column:
    """Audit reading: the leading numeric prefix after leading spaces, as a
    double; 0 when there is none; NULL when the value is NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.coalesce(_prefix(c, NUMBER_PREFIX).try_cast("double"), F.lit(0.0)))


def leading_integer(c: Column | str) -> Column:
    """Audit reading of an integer: the leading ``[+-]?digits`` prefix; 0 when
    there is none; NULL when the value is NULL. ``2.5`` gives 2."""
    c = _col(c)
    return F.when(c.isNotNull(), F.coalesce(_prefix(c, INTEGER_PREFIX).try_cast("long"), F.lit(0).cast("long")))


def first_digits(c: Column | str) -> Column:
    """The first run of ASCII digits as a whole number: ``5 units`` -> 5,
    ``-3`` -> 3, ``2.5`` -> 2, ``five`` -> NULL."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("long")


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits of the text."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def usual_number(c: Column | str) -> Column:
    """The audit's leading number as a decimal if it has at most seven whole
    digits and three decimals, else NULL. Products of three such numbers fit a
    decimal without any rounding."""
    prefix = _prefix(_col(c), NUMBER_PREFIX)
    return F.when(prefix.rlike(r"^[+-]?[0-9]{0,7}(?:\.[0-9]{0,3})?\z"),
                  F.coalesce(prefix.try_cast("decimal(10,3)"), F.lit(0).cast("decimal(10,3)")))


def usual_revenue(qty: Column | str, price: Column | str, discount: Column | str) -> Column:
    """``line_revenue`` of usual numbers, as a decimal."""
    q, p, d = (usual_number(c) for c in (qty, price, discount))
    return F.round(q * p * (F.lit(100).cast("decimal(3,0)") - d) * F.lit("0.01").cast("decimal(2,2)"), 2)


def line_revenue(qty: Column | str, price: Column | str, discount: Column | str) -> Column:
    """qty x price x (100 - discount) / 100 as an exact number
    (``functions.exact``), rounded half up to cents. Inputs are text read with
    the audit's leading-number rule."""
    q, p, d = (exact.read(_prefix(_col(c), NUMBER_PREFIX)) for c in (qty, price, discount))
    return exact.rounded(exact.times(exact.times(q, p), exact.minus(exact.whole(100), d)), places=2, power=-2)


def revenue_gap(calculated: Column, stored: Column | str) -> Column:
    """Exact difference of ``line_revenue`` and a stored figure, as a double."""
    return F.abs(exact.to(exact.minus(calculated, exact.read(_prefix(_col(stored), NUMBER_PREFIX))), "double"))


def line_revenue_float(qty: Column | str, price: Column | str, discount: Column | str) -> Column:
    """``line_revenue`` in doubles, for amounts of any size."""
    q, p, d = (leading_number(c) for c in (qty, price, discount))
    return q * p * (100 - d) / 100

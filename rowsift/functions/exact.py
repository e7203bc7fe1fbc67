"""Exact arithmetic on numbers of any scale.

A decimal column has one scale for all its rows, so a product of small numbers
loses digits that a product of large ones has no room for. Here a number is a
struct of its whole ``digits`` and a ``power`` of ten: products multiply the
digits and add the powers, and nothing is rounded before the end. A number
that needs more than 38 digits is NULL, as is one made from a NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "decimal(38,0)"


def _number(digits: Column, power: Column) -> Column:
    return F.struct(digits.alias("digits"), power.alias("power"))


def whole(value: int) -> Column:
    return _number(F.lit(value).cast(DIGITS), F.lit(0))


def _once(use: Callable[..., Column], *values: Column) -> Column:
    """``use`` of the ``values``, each of which is computed once however often it
    is used; plain column expressions would repeat them."""
    held = F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)])
    return F.get(F.transform(F.array(held), lambda row: use(*[row[f"v{i}"] for i in range(len(values))])), F.lit(0))


def read(text: Column) -> Column:
    """The number written as ``text`` (sign, digits, point and exponent);
    empty text is zero."""
    def parts(text: Column) -> Column:
        mantissa = F.substring_index(text, "e", 1)
        # Zeros at the end of a fraction are no digits worth keeping.
        kept = F.when(F.contains(mantissa, F.lit(".")), F.rtrim(mantissa, F.lit("0"))).otherwise(mantissa)
        exponent = F.when(F.contains(text, F.lit("e")), F.substring_index(text, "e", -1).try_cast("int")).otherwise(0)
        return _once(number, kept, exponent)

    def number(mantissa: Column, exponent: Column) -> Column:
        digits = F.translate(mantissa, ".", "")
        places = F.when(F.contains(mantissa, F.lit(".")), F.length(mantissa) - F.instr(mantissa, ".")).otherwise(0)
        return _number(F.when(digits.isin("", "+", "-"), F.lit(0).cast(DIGITS)).otherwise(digits.try_cast(DIGITS)), exponent - places)
    return _once(parts, F.lower(text))


def _written(number: Column, type_name: str) -> Column:
    return F.concat(number["digits"].cast("string"), F.lit("E"), number["power"].cast("string")).try_cast(type_name)


def to(number: Column, type_name: str) -> Column:
    """The number as a decimal (rounded half up) or a double."""
    return _once(lambda n: _written(n, type_name), number)


def times(a: Column, b: Column) -> Column:
    return _once(lambda a, b: _number(F.try_multiply(a["digits"], b["digits"]), a["power"] + b["power"]), a, b)


def minus(a: Column, b: Column) -> Column:
    def aligned(a: Column, b: Column, power: Column) -> Column:
        left, right = (_written(_number(n["digits"], n["power"] - power), DIGITS) for n in (a, b))
        return _number(F.try_subtract(left, right), power)
    return _once(lambda a, b: _once(aligned, a, b, F.least(a["power"], b["power"])), a, b)


def rounded(number: Column, places: int, power: int = 0) -> Column:
    """The number times ten to the ``power``, rounded half up to ``places``."""
    shifted = lambda n: _number(n["digits"], n["power"] + power + places)
    return _once(lambda n: _number(_written(shifted(n), DIGITS), F.lit(-places)), number)

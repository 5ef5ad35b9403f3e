"""Parsing numbers written as text.

Raw feeds carry counts such as ``' 30 '``, ``'30.0'`` or ``''``.  A value is a
number when, after removing spaces at both ends, it is an optional sign and
decimal digits with at most one dot.  Numbers are rounded half away from zero
to the wanted scale.  Rounding looks only at the digits it needs, so no value
is rounded twice on the way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.text import _col, trim_spaces

# A plain decimal number: optional sign, digits, at most one dot.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Only ASCII digits, at least one.
DIGITS_PATTERN = r"^[0-9]+$"


def is_number_text(c: str | Column) -> Column:
    """True when the space-trimmed text is a plain decimal number."""
    return trim_spaces(c).rlike(NUMBER_PATTERN)


def round_number_text(c: str | Column, scale: int, target: T.DataType) -> Column:
    """Parse number text and round half away from zero into ``target``.

    Spaces at both ends are removed; NULL, empty or non-numeric text and values
    outside ``target`` give NULL.  Digits beyond ``scale + 1`` decimals cannot
    change a half-away-from-zero rounding, so they are cut before the cast.
    """
    text = trim_spaces(c)
    keep = F.regexp_extract(text, rf"^[+-]?[0-9]*([.][0-9]{{0,{scale + 1}}})?", 0)
    exact = keep.try_cast(T.DecimalType(38, scale + 1))
    rounded = F.round(exact, scale)
    return F.when(text.rlike(NUMBER_PATTERN), rounded.try_cast(target))


def parse_int_text(c: str | Column) -> Column:
    """Text to INT, rounding half away from zero; NULL when not a number."""
    return round_number_text(c, 0, T.IntegerType())


def parse_fraction_text(c: str | Column, precision: int = 5, scale: int = 4) -> Column:
    """Text to ``DECIMAL(precision, scale)``, rounding half away from zero."""
    return round_number_text(c, scale, T.DecimalType(precision, scale))


def to_int_value(c: str | Column, source_type: T.DataType) -> Column:
    """Value of an integer target taken from a column of ``source_type``.

    Text is parsed as by :func:`parse_int_text`; numbers are rounded half away
    from zero and must fit in INT.
    """
    col = _col(c)
    if isinstance(source_type, T.StringType):
        return parse_int_text(col)
    if isinstance(source_type, T.IntegerType):
        return col
    if isinstance(source_type, (T.ByteType, T.ShortType, T.LongType)):
        return col.try_cast(T.IntegerType())
    return F.round(col.try_cast(T.DecimalType(38, 1)), 0).try_cast(T.IntegerType())


def exact_mean(c: str | Column, scale: int = 4) -> Column:
    """Mean of integers as an exact decimal rounded half away from zero.

    ``avg`` over ``DECIMAL(10, 0)`` is ``DECIMAL(14, 4)``, rounded half up from
    the exact quotient; the result is ``DECIMAL(10 + scale, scale)``.
    """
    mean = F.avg(_col(c).try_cast(T.DecimalType(10, 0)))
    return F.round(mean, scale).cast(T.DecimalType(10 + scale, scale))

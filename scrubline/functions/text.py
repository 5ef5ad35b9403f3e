"""Text expressions with the comparison rules the data needs.

Names, places and categories are compared ignoring case and accents, with
spaces significant: ``'Düsseldorf'`` equals ``'dusseldorf'`` but not
``'Düsseldorf '``.  Spark's ``UNICODE_CI_AI`` collation (ICU root collation at
primary strength) gives exactly that, so values are stored as plain strings and
the collation is applied to comparison keys only.  A group of equal values is
labelled with its least spelling in binary order, which makes the label
deterministic.

Comparing under a collation is slow: Spark sorts such keys instead of hashing them.
Where every text consists of printable ASCII characters, accented or crossed Latin letters
and the usual variants of quotes and spaces, ``LATIN`` gives the same classes with plain
strings as keys.
"""

from __future__ import annotations

import functools
import string
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Case- and accent-insensitive collation; trailing spaces still count.
FOLDED = "UNICODE_CI_AI"
# Compares as FOLDED does, but only texts without ``odd_for_latin`` characters.
LATIN = "LATIN_CI_AI"


def _accented_letters() -> dict[str, str]:
    """Each letter that Unicode takes apart into an ASCII letter and accents, with that letter in lower case."""
    parts = {c: unicodedata.normalize("NFD", c) for c in map(chr, range(0xC0, 0x1F00))}
    return {c: p[0].lower() for c, p in parts.items() if p[0] in string.ascii_letters and all(map(unicodedata.combining, p[1:]))}


# Characters that Unicode does not take apart, but the collation compares as these ASCII ones.
_LIKE_ASCII = dict(zip("ØøŁłĐđÐð‘’“”\u00a0\u202f", "oolldddd''\"\"  "))
_ACCENTED = _accented_letters() | _LIKE_ASCII

# Characters a clean location may contain: ASCII letters, space, apostrophe,
# dot and hyphen-minus.
PLAIN_NAME_CHARS = "A-Za-z '.-"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: str | Column, collation: str | None = FOLDED) -> Column:
    """Comparison key of a text column under ``collation``.

    ``None`` means plain binary comparison.
    """
    col = _col(c)
    if collation == LATIN:
        plain = F.translate(col, "".join(_ACCENTED), "".join(_ACCENTED.values()))
        return F.lower(F.when(F.octet_length(col) == F.char_length(col), col).otherwise(plain))
    return col if collation is None else F.collate(col, collation)


def odd_for_latin(c: str | Column) -> Column:
    """True when the text holds a character that ``LATIN`` can't compare."""
    return ci(c, LATIN).rlike("[^ -~]")


def with_latin_key(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out``, one ``LATIN`` key for the text columns ``cols`` together; NULL equals NULL only.

    Two control characters, which no text under ``LATIN`` holds, part the texts and stand for NULL.
    """
    joined = F.concat_ws("\x01", *[F.coalesce(F.col(c), F.lit("\x02")) for c in cols])
    return df.withColumn(out, joined).withColumn(out, ci(out, LATIN))


def quickest_collation(*texts: DataFrame) -> str:
    """``LATIN`` if it suits all columns of ``texts``, else ``FOLDED``; both compare them alike."""
    # The texts of a row are looked through as one.
    found = [df.select(F.concat_ws(" ", *df.columns).alias("_t")).agg(F.bool_or(odd_for_latin("_t"))) for df in texts]
    return FOLDED if any(odd for (odd,) in functools.reduce(DataFrame.union, found).collect()) else LATIN


def ci_equals(c: str | Column, value: str | Column, collation: str | None = FOLDED) -> Column:
    """``c = value`` ignoring case and accents."""
    other = value if isinstance(value, Column) else F.lit(value)
    return ci(c, collation) == ci(other, collation)


def ci_startswith(c: str | Column, prefix: str, collation: str | None = FOLDED) -> Column:
    return ci(c, collation).startswith(ci(F.lit(prefix), collation))


def ci_endswith(c: str | Column, suffix: str, collation: str | None = FOLDED) -> Column:
    return ci(c, collation).endswith(ci(F.lit(suffix), collation))


def ci_contains(c: str | Column, part: str, collation: str | None = FOLDED) -> Column:
    return ci(c, collation).contains(ci(F.lit(part), collation))


def ci_locate(part: str, c: str | Column, collation: str | None = FOLDED) -> Column:
    """1-based position of ``part`` in ``c`` ignoring case and accents, 0 if absent."""
    return F.position(ci(F.lit(part), collation), ci(c, collation))


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def strip_trailing(c: str | Column, ch: str) -> Column:
    """Remove every trailing occurrence of the single character ``ch``."""
    if len(ch) != 1:
        raise ValueError("strip_trailing removes one character, repeated")
    return F.rtrim(_col(c), F.lit(ch))


def blank_to_null(c: str | Column, trim: bool = False) -> Column:
    """Empty text becomes NULL; with ``trim`` spaces are removed first."""
    col = trim_spaces(c) if trim else _col(c)
    return F.nullif(col, F.lit(""))


def byte_length(c: str | Column) -> Column:
    """Length of the UTF-8 text in bytes (an accented letter counts two or more)."""
    return F.octet_length(_col(c))


def has_odd_characters(c: str | Column, allowed: str = PLAIN_NAME_CHARS) -> Column:
    """True when the text holds a character outside the ``allowed`` class."""
    return _col(c).rlike(f"[^{allowed}]")


def replace_literal(c: str | Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of ``old``, literally and case-sensitively."""
    return F.replace(_col(c), F.lit(old), F.lit(new))

"""Parsing dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.text import _col

# Month/day/four-digit-year, with or without leading zeros ("3/1/2022",
# "03/01/2022").
MONTH_DAY_YEAR = "M/d/yyyy"
ISO_DATE = "yyyy-MM-dd"


def parse_date_text(c: str | Column, fmt: str = MONTH_DAY_YEAR) -> Column:
    """Text to DATE; blanks, impossible dates and other forms give NULL."""
    return F.try_to_date(_col(c), fmt)


def year_month(c: str | Column) -> Column:
    """``'yyyy-MM'`` text of a date."""
    return F.date_format(_col(c), "yyyy-MM")

"""Applying hand-entered corrections to the published layoff table.

People enter corrections as text: the event (company, location, date) and what is
right about it, or that it never took place.  A correction counts if all its
texts can be read; of several for one event the one entered last decides.  Only
the companies of corrected events get new rows, all others keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import MONTH_DAY_YEAR, parse_date_text
from scrubline.functions.numbers import parse_fraction_text, parse_int_text
from scrubline.functions.text import FOLDED, LATIN, ci, quickest_collation, trim_spaces
from scrubline.plans.layoffs.job import publish_final
from scrubline.session import cut_lineage
from scrubline.sources.versions import VersionedTable

MEASURES = ["total_laid_off", "percentage_laid_off"]
_EVENT = ["_company", "_location", "_date"]


def _event(df: DataFrame, collation: str | None) -> DataFrame:
    """``df`` with the event that each row is about, in comparable form."""
    keys = [ci("company", collation), ci("location", collation), F.col("date")]
    return df.withColumns(dict(zip(_EVENT, keys)))


def comparison(corrections: DataFrame, collation: str | None) -> str | None:
    """``collation``, which suits the table's texts, or the one that suits those of ``corrections`` too."""
    return quickest_collation(corrections.select("company", "location")) if collation == LATIN else collation


def read_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with typed values, and in ``unreadable`` the columns that can't be read.

    ``unreadable`` is a comma-separated list, NULL if all can be read.  A measure may
    be missing, the event may not.
    """
    read = {
        "company": trim_spaces("company"),
        "location": F.col("location"),
        "date": parse_date_text("date", MONTH_DAY_YEAR),
        "total_laid_off": parse_int_text("total_laid_off"),
        "percentage_laid_off": parse_fraction_text("percentage_laid_off"),
    }

    def failed(name: str) -> Column:
        missing = F.coalesce(trim_spaces(name), F.lit("")) == ""
        return read[name].isNull() & (~missing if name in MEASURES else F.lit(True))

    listed = F.concat_ws(",", *[F.when(failed(name), F.lit(name)) for name in read])
    return corrections.select("correction_id", "entered_at", "withdrawn", F.nullif(listed, F.lit("")).alias("unreadable"), *[v.alias(n) for n, v in read.items()])


def unreadable_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections that can't be read, with their raw texts and the columns at fault."""
    faults = read_corrections(corrections).where("unreadable IS NOT NULL").select("correction_id", "unreadable")
    return corrections.join(faults, "correction_id")


def deciding_corrections(read: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """The correction that counts for each event: entered last, then of the greatest id."""
    latest = F.max(F.struct("entered_at", "correction_id", "withdrawn", *MEASURES)).alias("_fix")
    return _event(read.where("unreadable IS NULL"), collation).groupBy(*_EVENT).agg(latest)


def apply_corrections(table: VersionedTable, corrections: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Correct the current version of ``table`` and return its rows.

    A withdrawn event loses its rows; else all its rows take the measures that the
    correction has.  Applied again, the same corrections change nothing.
    """
    current = table.read()
    if collation == FOLDED:
        collation = quickest_collation(*[df.select("company", "location") for df in (current, corrections)])
    fixes = cut_lineage(deciding_corrections(read_corrections(corrections), collation))
    columns = current.columns
    keyed = _event(current, collation)
    companies = cut_lineage(keyed.join(fixes, _EVENT, "left_semi").select("company").distinct())
    concerned = companies.select(ci("company", collation).alias("_company")).distinct()
    rows = keyed.join(concerned, "_company", "left_semi").join(fixes, _EVENT, "left")
    kept = rows.where(~F.coalesce("_fix.withdrawn", F.lit(False)))
    corrected = kept.withColumns({c: F.coalesce(f"_fix.{c}", c) for c in MEASURES})
    publish_final(table, corrected.select(*columns), "corrections", groups=companies)
    return table.read()


def receipts(final: DataFrame, corrections: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """What became of each correction of the table ``final``.

    ``outcome`` is ``unreadable``, ``unmatched`` (no such event), ``superseded`` (another
    correction decides) or ``applied``; ``rows_changed`` counts the rows of an applied one.
    """
    read = cut_lineage(read_corrections(corrections))
    fixes = deciding_corrections(read, collation)
    asked = _event(final, collation).join(fixes, _EVENT).groupBy("_fix.correction_id").agg(F.count(F.lit(1)).alias("_rows"))
    # The event of a correction exists if the deciding correction has found rows.
    events = fixes.select(*_EVENT, F.col("_fix.correction_id").alias("_decides")).join(asked, F.col("_decides") == F.col("correction_id"))
    known = _event(read, collation).join(events.drop("correction_id"), _EVENT, "left")
    outcome = (
        F.when(F.col("unreadable").isNotNull(), "unreadable")
        .when(F.col("_decides").isNull(), "unmatched")
        .when(F.col("_decides") != F.col("correction_id"), "superseded")
        .otherwise("applied")
    )
    counted = F.when(F.col("outcome") == "applied", F.col("_rows")).otherwise(F.lit(0)).cast("long")
    return known.withColumn("outcome", outcome).select("correction_id", "outcome", "unreadable", counted.alias("rows_changed"))

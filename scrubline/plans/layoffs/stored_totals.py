"""Report totals that are stored, and brought up to date from changed rows alone.

Totals are kept for each spelling of a name, with the number of rows behind them.
So rows can be taken away as well as added: a group is gone when it has no rows
left, its total is NULL when no row has a count, and its label follows from the
spellings still in use.  All reports are totalled in one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scrubline.functions.dates import year_month
from scrubline.functions.text import FOLDED, ci

_KEYS = ["report", "label", "years"]


def _groups() -> dict[str, tuple[Column, Column]]:
    """For each report the label and the year that a row counts for."""
    no_year = F.lit(None).cast("int")
    return {
        "report_total_by_industry": (F.col("industry"), no_year),
        "report_total_by_stage": (F.col("stage"), no_year),
        "report_monthly_total": (year_month("date"), no_year),
        "report_company_year_total": (F.col("company"), F.year("date")),
    }


def spelled_totals(rows: DataFrame, change: Column | None = None) -> DataFrame:
    """Totals of cleaned rows by report, spelling and year; ``change`` is 1 or -1 for each row."""
    sign = F.lit(1) if change is None else change
    entries = [F.struct(F.lit(name).alias("report"), label.alias("label"), year.alias("years")) for name, (label, year) in _groups().items()]
    each = rows.select(sign.cast("long").alias("n"), F.col("total_laid_off").cast("long").alias("count"), F.explode(F.array(*entries)).alias("_g"))
    # Months are made of dated rows only.
    dated = each.select("_g.*", "n", "count").where((F.col("report") != "report_monthly_total") | F.col("label").isNotNull())
    counted = F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)
    return dated.groupBy(*_KEYS).agg(
        F.sum("n").alias("n_rows"), F.sum(counted).alias("n_counts"), F.sum(F.coalesce(F.col("count") * F.col("n"), F.lit(0))).alias("total")
    )


def updated_totals(stored: DataFrame, changed_rows: DataFrame) -> DataFrame:
    """``stored`` totals after rows went and came (see ``VersionedTable.changed_rows``)."""
    changes = spelled_totals(changed_rows, F.col("change"))
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_counts", "total")]
    return stored.unionByName(changes).groupBy(*_KEYS).agg(*sums).where("n_rows > 0")


def report_totals(stored: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """The reports that follow from ``stored``: ``report``, ``label``, ``years`` and ``total``.

    Spellings that are equal ignoring case and accents are one group, labelled with the
    least one; ``_group`` holds its comparable form.
    """
    total = F.when(F.sum("n_counts") > 0, F.sum("total")).alias("total")
    groups = stored.groupBy("report", ci("label", collation).alias("_group"), "years").agg(F.min("label").alias("label"), total)
    return groups.withColumn("label", F.min("label").over(W.partitionBy("report", "_group")))


def changed_totals(before: DataFrame, after: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Groups whose total differs between two sets of stored totals, with both totals."""
    old, new = (report_totals(t, collation) for t in (before, after))
    old = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns], F.lit(True).alias("old"))
    new = new.withColumn("new", F.lit(True))
    same = (F.col("report") == F.col("old_report")) & F.col("_group").eqNullSafe(F.col("old__group")) & F.col("years").eqNullSafe(F.col("old_years"))
    both = old.join(new, same, "full").where(~F.col("old_total").eqNullSafe(F.col("total")))
    latest = lambda c: F.when(F.col("new"), F.col(c)).otherwise(F.col(f"old_{c}")).alias(c)
    return both.select(*[latest(c) for c in _KEYS], F.col("old_total").alias("total_before"), F.col("total").alias("total_after"))

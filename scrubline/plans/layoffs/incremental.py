"""Refreshing the cleaned layoff table with newly arrived feed rows.

Every cleaning step works within one company (trimmed, compared ignoring case
and accents; rows without a company count as one company): duplicates, fills
and corrections never cross companies.  So new rows only change the companies
they touch.  A refresh rebuilds exactly those companies from the raw feeds and
publishes them as the new rows of these companies; all others keep their files.
Rebuilding from the raw feeds (not from the current table)
makes a repeated or restarted refresh give the same table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import FOLDED, ci, trim_spaces
from scrubline.plans.layoffs.job import publish_final
from scrubline.plans.layoffs.pipeline import LayoffInputs, checkpoint_before_rereads, clean_layoffs, comparison
from scrubline.session import cut_lineage
from scrubline.sources.versions import VersionedTable


def company_scope(df: DataFrame, collation: str | None = FOLDED):
    """The company a row belongs to, as the cleaning steps compare it."""
    return ci(trim_spaces(df["company"]), collation)


def _touching(df: DataFrame, touched: DataFrame, collation: str | None) -> DataFrame:
    return df.join(touched, company_scope(df, collation).eqNullSafe(touched["_t"]), "left_semi")


def refresh_with_new_rows(
    spark: SparkSession,
    table: VersionedTable,
    inputs: LayoffInputs,
    new_rows: DataFrame,
    collation: str | None = FOLDED,
) -> DataFrame:
    """Rebuild the companies touched by ``new_rows`` and publish the refreshed table.

    ``inputs.feed_b`` must already contain ``new_rows``.
    """
    if collation == FOLDED:
        collation = comparison(inputs)
    names = cut_lineage(new_rows.select(trim_spaces("company").alias("company")).distinct())
    touched = names.select(ci("company", collation).alias("_t")).distinct()
    scoped = LayoffInputs(
        _touching(inputs.feed_a, touched, collation),
        _touching(inputs.feed_b, touched, collation),
        inputs.recode_rules,
        inputs.entity_overrides,
    )
    publish_final(table, clean_layoffs(scoped, collation, checkpoint_before_rereads), "refresh", groups=names)
    return table.read()


def _arrived(cutoff: _dt.datetime):
    return F.coalesce(F.col("date_added") <= F.lit(cutoff), F.lit(False))


def build_until(
    spark: SparkSession, inputs: LayoffInputs, base: str, cutoff: _dt.datetime, collation: str | None = FOLDED
) -> VersionedTable:
    """Publish the cleaned table of feed A and the feed B rows up to ``cutoff``."""
    early = replace(inputs, feed_b=inputs.feed_b.where(_arrived(cutoff)))
    table = VersionedTable(spark, f"{base}/final")
    publish_final(table, clean_layoffs(early, collation, checkpoint_before_rereads), "initial")
    return table


def refresh_final_table(
    spark: SparkSession,
    inputs: LayoffInputs,
    base: str,
    cutoff: _dt.datetime,
    collation: str | None = FOLDED,
) -> DataFrame:
    """Build from feed B rows up to ``cutoff``, then refresh with the later rows."""
    if collation == FOLDED:
        collation = comparison(inputs)
    table = build_until(spark, inputs, base, cutoff, collation)
    return refresh_with_new_rows(spark, table, inputs, inputs.feed_b.where(~_arrived(cutoff)), collation)

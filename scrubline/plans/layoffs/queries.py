"""Layoff jobs and audits as functions of ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that write
tables do so below the session's shared folder (see
:mod:`scrubline.session`), in a folder of their own per call.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.dates import MONTH_DAY_YEAR
from scrubline.functions.text import FOLDED, ci_equals, trim_spaces
from scrubline.operators.analytics import consecutive_ids
from scrubline.operators.clean import shared_columns
from scrubline.operators.keys import collated_label_groups
from scrubline.plans.layoffs import corrections as C
from scrubline.plans.layoffs import reports as R
from scrubline.plans.layoffs.growth import monthly_profiles, running_profile
from scrubline.plans.layoffs.incremental import build_until, refresh_final_table, refresh_with_new_rows
from scrubline.plans.layoffs.job import check_columns, parse_faults, publish_final, run_layoff_job
from scrubline.plans.layoffs.pipeline import (
    CleanRun,
    checkpoint_before_rereads,
    clean_steps,
    comparison,
    first_dedupe_removals,
    read_inputs,
)
from scrubline.plans.layoffs.spelling import spelling_rules
from scrubline.plans.layoffs.stored_totals import changed_totals, spelled_totals, updated_totals
from scrubline.session import cut_lineage, new_run_path, workspace
from scrubline.sources.tables import read_table, stream_path
from scrubline.sources.versions import VersionedTable


def _step(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return clean_steps(read_inputs(spark, data_dir), upto=name).steps[name]


def cleaning(spark: SparkSession, data_dir: str) -> CleanRun:
    """The cleaning steps over the raw tables in ``data_dir``, for reports that compare texts as the steps do."""
    return clean_steps(read_inputs(spark, data_dir), checkpoint=checkpoint_before_rereads)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned layoff table computed from the raw tables in ``data_dir``."""
    return cleaning(spark, data_dir).final


def side_table(spark: SparkSession, name: str) -> VersionedTable:
    """The table of that name in which single steps leave their side reports; its last version is the last run's."""
    return VersionedTable(spark, workspace(spark, "side_tables", name))


# -- pipeline steps -----------------------------------------------------------


def feed_stage_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both raw feeds into versioned staging tables; report rows and columns."""
    inputs = read_inputs(spark, data_dir)
    base = new_run_path(spark, "feed_stage_copy")
    out = []
    for feed, name, df in (("a", "layoff_feed_a", inputs.feed_a), ("b", "layoff_feed_b", inputs.feed_b)):
        table = VersionedTable(spark, f"{base}/{name}")
        table.publish(df, note="raw copy")
        copy = table.read()
        out.append(
            copy.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(feed).alias("feed"), F.col("rows"), F.lit(len(copy.columns)).cast("int").alias("columns")
            )
        )
    return out[0].unionByName(out[1])


def feed_count_retype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed B with integer counts; ``side_table("count_errors")`` gets the rows whose count is no number."""
    run = clean_steps(read_inputs(spark, data_dir), upto="feed_count_retype")
    side_table(spark, "count_errors").publish(run.count_errors)
    return run.steps["feed_count_retype"]


def feed_count_retype_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side report of the retype: rows whose count text is not a number."""
    return clean_steps(read_inputs(spark, data_dir), upto="feed_count_retype").count_errors


def feed_align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table of feed B in feed A's columns; return it."""
    return cut_lineage(_step(spark, data_dir, "feed_align_schema"))


def feed_merge_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "feed_merge_distinct")


def layoff_parse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed staging table; ``side_table("quarantine")`` gets the rows that could not be read."""
    run = clean_steps(read_inputs(spark, data_dir), upto="layoff_parse_values")
    side_table(spark, "quarantine").publish(run.quarantine)
    return run.steps["layoff_parse_values"]


def layoff_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "layoff_dedupe_first")


def layoff_duplicates_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the first dedupe removes, numbered 2, 3, ... within their group."""
    return first_dedupe_removals(_step(spark, data_dir, "layoff_parse_values"))


DUPLICATE_CONTEXT_KEYS = ["company", "location", "industry", "date", "stage", "country"]


def layoff_standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "layoff_standardize_text")


def industry_fill_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "industry_fill_by_company")


def location_country_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "location_country_fixes")


def measures_fill_by_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "measures_fill_by_peers")


def drop_measureless(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "drop_measureless")


def stage_fill_and_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "stage_fill_and_default")


def layoff_dedupe_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, "layoff_dedupe_final")


def funds_fill_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table after its last fill; return it."""
    return cut_lineage(_step(spark, data_dir, "funds_fill_final"))


def layoff_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole cleaning job into a fresh folder; return the published table."""
    inputs = read_inputs(spark, data_dir)
    return run_layoff_job(spark, inputs, new_run_path(spark, "layoff_clean")).final


def clean_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, publish, write all ten reports; return the yearly top five."""
    inputs = read_inputs(spark, data_dir)
    result = run_layoff_job(spark, inputs, new_run_path(spark, "clean_and_report"), with_reports=True)
    return spark.read.parquet(result.paths["report_top_companies_per_year"])


def final_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.completeness_profile(cleaned(spark, data_dir))


# -- reports --------------------------------------------------------------------


def report_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peaks(cleaned(spark, data_dir))


def report_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.date_range(cleaned(spark, data_dir))


def report_total_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    run = cleaning(spark, data_dir)
    return R.total_by_industry(run.final, collation=run.collation)


def report_total_by_country_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    run = cleaning(spark, data_dir)
    return R.total_by_country_industry(run.final, collation=run.collation)


def report_total_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = cleaning(spark, data_dir)
    return R.total_by_stage(run.final, collation=run.collation)


def report_avg_fraction_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = cleaning(spark, data_dir)
    return R.avg_fraction_by_stage(run.final, collation=run.collation)


def report_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_total(cleaned(spark, data_dir))


def report_cumulative_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cumulative_monthly(cleaned(spark, data_dir))


def report_company_year_total(spark: SparkSession, data_dir: str) -> DataFrame:
    run = cleaning(spark, data_dir)
    return R.company_year_total(run.final, collation=run.collation)


def report_top_companies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    run = cleaning(spark, data_dir)
    return R.top_companies_per_year(run.final, collation=run.collation)


# -- audits -----------------------------------------------------------------------


def shared_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed A's columns also present in feed B (ignoring case), comma-separated."""
    a = read_table(spark, data_dir, "layoff_feed_a", declared=False).schema
    b = read_table(spark, data_dir, "layoff_feed_b", declared=False).schema
    shared = shared_columns(a, b)
    if not shared:
        raise ValueError("the two feeds share no column")
    return spark.createDataFrame([(",".join(shared),)], "column_list string")


def missing_values_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first dedupe whose industry is NULL or exactly empty."""
    df = _step(spark, data_dir, "layoff_dedupe_first")
    return df.where(F.col("industry").isNull() | (F.col("industry") == F.lit("")))


# Wanted layout of the newer feed: type and, for dates, the text format.
TARGET_LAYOUT = {
    "company": (T.StringType(), None),
    "location": (T.StringType(), None),
    "industry": (T.StringType(), None),
    "total_laid_off": (T.IntegerType(), None),
    "percentage_laid_off": (T.DecimalType(5, 4), None),
    "date": (T.DateType(), MONTH_DAY_YEAR),
    "stage": (T.StringType(), None),
    "country": (T.StringType(), None),
    "funds_raised_millions": (T.IntegerType(), None),
}


def preview_change(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _step(spark, data_dir, "layoff_dedupe_first")
    return df.select("company", trim_spaces("company").alias("trimmed_company"))


def collated_company_match(spark: SparkSession, data_dir: str, name: str = "Brightwell Freight") -> DataFrame:
    """Cleaned rows of one company, matching the name ignoring case and accents."""
    return cleaned(spark, data_dir).where(ci_equals("company", name))


def company_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids 1..n for the distinct companies, in binary order of their labels."""
    final = cleaned(spark, data_dir).where(F.col("company").isNotNull())
    labels = collated_label_groups(final.select("company"), ["company"], [], FOLDED)
    return consecutive_ids(labels, "company", "company_id").select(
        F.col("company_id").cast("long"), "company"
    )


def clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table clustered by folded company and date; read it back."""
    from scrubline.sources.layout import write_clustered

    path = new_run_path(spark, "clustered_layout")
    run = cleaning(spark, data_dir)
    return write_clustered(cut_lineage(run.final), path, "company", "date", run.collation).drop("company_key")


def publish_validated_version(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Publish the parsed table below ``base`` if it validates; return the current version.

    A rejected candidate leaves the version before it current, and its failed
    checks are appended to ``<base>/failed_checks``.
    """
    run = clean_steps(read_inputs(spark, data_dir), upto="layoff_parse_values")
    base = base or new_run_path(spark, "parsed_versions")
    table = VersionedTable(spark, base)
    candidate = run.steps["layoff_parse_values"]
    check_columns(candidate)
    result = table.publish(candidate, parse_faults(), run.steps["feed_merge_distinct"].count())
    if result.failed_checks:
        failed = spark.createDataFrame([(c,) for c in result.failed_checks], "failed_check string")
        failed.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(f"{base}/failed_checks")
    current = table.read()
    if current is None:
        return spark.createDataFrame([], run.steps["layoff_parse_values"].schema)
    return current


def final_table_upsert(spark: SparkSession, data_dir: str, cutoff: _dt.datetime | None = None) -> DataFrame:
    """Build the final table from feed B rows up to ``cutoff``, then refresh it with the rest."""
    inputs = read_inputs(spark, data_dir)
    if cutoff is None:
        # By default the newest fifth of feed B arrives after the first build.
        cutoff = inputs.feed_b.agg(F.percentile_approx("date_added", 0.8)).first()[0]
    base = new_run_path(spark, "final_table_upsert")
    return refresh_final_table(spark, inputs, base, cutoff)


def apply_layoff_corrections(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Correct the published table by hand-entered corrections; return it.

    Corrections that can't be read become the table ``<base>/unreadable``, with their raw
    texts.  Given the ``base`` of a run that was stopped, the table is not built anew.
    """
    base = base or new_run_path(spark, "layoff_corrections")
    entered = read_table(spark, data_dir, "layoff_corrections")
    table = VersionedTable(spark, f"{base}/final")
    if table.current_version() is None:
        publish_final(table, cleaned(spark, data_dir), "initial")
    VersionedTable(spark, f"{base}/unreadable").publish(C.unreadable_corrections(entered), note="unreadable")
    return C.apply_corrections(table, entered)


def correction_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each correction, and which of its texts can't be read."""
    run, entered = cleaning(spark, data_dir), read_table(spark, data_dir, "layoff_corrections")
    return C.receipts(cut_lineage(run.final), entered, C.comparison(entered, run.collation))


def company_spelling_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode rules for company names that were mistyped in hand-entered corrections."""
    entered = read_table(spark, data_dir, "layoff_corrections")
    return spelling_rules(entered, cleaned(spark, data_dir), read_table(spark, data_dir, "recode_rules"))


def report_changes_after_load(spark: SparkSession, data_dir: str, cutoff: _dt.datetime = _dt.datetime(2025, 7, 1)) -> DataFrame:
    """Report totals that changed with the feed B rows that arrived after ``cutoff``.

    The totals are stored before the load and then updated from changed rows alone.
    """
    inputs = read_inputs(spark, data_dir)
    collation = comparison(inputs)
    table = build_until(spark, inputs, new_run_path(spark, "report_changes"), cutoff, collation)
    before = cut_lineage(spelled_totals(table.read()))
    late = inputs.feed_b.where(F.col("date_added") > F.lit(cutoff))
    refresh_with_new_rows(spark, table, inputs, late, collation)
    return changed_totals(before, cut_lineage(updated_totals(before, table.changed_rows())), collation)


def feed_b_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed B into an aligned staging table; return what the table holds."""
    from scrubline.streaming.feed_load import stream_aligned_feed

    base = new_run_path(spark, "feed_b_stream_load")
    return stream_aligned_feed(spark, data_dir, "layoff_feed_b", base)


def live_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and people laid off per month, from feed B read as a stream."""
    from scrubline.streaming.monthly_totals import stream_monthly_totals

    return stream_monthly_totals(spark, stream_path(data_dir, "layoff_feed_b"), new_run_path(spark, "live_monthly_totals"), glob="*")


def feed_growth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, companies and median count of feed B so far, month by month, from stored profiles."""
    return running_profile(cut_lineage(monthly_profiles(read_table(spark, data_dir, "layoff_feed_b"))))


def layoff_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows whose fraction or date text could not be read, with the raw texts."""
    return clean_steps(read_inputs(spark, data_dir), upto="layoff_parse_values").quarantine


def clustered_company_lookup(spark: SparkSession, data_dir: str, name: str = "Brightwell Freight") -> DataFrame:
    """Look one company up through the clustered layout of the cleaned table."""
    from scrubline.sources.layout import lookup_clustered, write_clustered

    path = new_run_path(spark, "clustered_layout")
    run = cleaning(spark, data_dir)
    write_clustered(cut_lineage(run.final), path, "company", "date", run.collation)
    return lookup_clustered(spark, path, "company", name)


# -- analyses ------------------------------------------------------------------------

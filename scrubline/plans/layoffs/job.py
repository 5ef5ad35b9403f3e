"""The layoff cleaning job: raw feeds in, a published clean table and reports out.

Layout below the job's base folder::

    staging/layoff_feed_a, staging/layoff_feed_b   versioned exact copies
    parsed                                         versioned typed staging table
    final                                          versioned cleaned table
    runs/<run id>/<step>                           persisted step outputs
    runs/<run id>/count_errors, quarantine         side reports
    runs/<run id>/profile, reports/<name>          profile and reports

The raw inputs are only read.  Each run writes into a folder of its own and
switches the ``final`` table only after all of it was written and checked, so a
run that stops midway leaves the previous final table current.
"""

from __future__ import annotations

import functools
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import FOLDED
from scrubline.plans.layoffs import reports as R
from scrubline.plans.layoffs.pipeline import (
    CUT_POINTS,
    FEED_COLUMNS,
    NON_US_MARKER,
    LayoffInputs,
    clean_steps,
)
from scrubline.sources.tables import CLEAN_LAYOFF_SCHEMA, FEED_B_SCHEMA, csv_ingest
from scrubline.sources.versions import PublishResult, VersionedTable, different_columns


@dataclass
class LayoffJobResult:
    base: str
    run_path: str
    final_version: int | None
    final: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def stage_copies(spark: SparkSession, inputs: LayoffInputs, base: str) -> dict[str, DataFrame]:
    """Publish an exact copy of each raw feed; a rerun replaces the copies."""
    copies = {}
    for name, df in (("layoff_feed_a", inputs.feed_a), ("layoff_feed_b", inputs.feed_b)):
        table = VersionedTable(spark, f"{base}/staging/{name}")
        table.publish(df, note="raw copy")
        copies[name] = table.read()
    return copies


def load_csv_feed(spark: SparkSession, csv_path: str, base: str) -> DataFrame:
    """Load the newer feed's CSV files into the raw table at ``base``; return its current rows.

    A rerun replaces the table; a failed one leaves it as it was.
    """
    table = VersionedTable(spark, base)
    table.publish(csv_ingest(spark, csv_path, FEED_B_SCHEMA), note="csv")
    return table.read()


def check_columns(df: DataFrame) -> None:
    """Stop before anything is written if ``df`` isn't shaped like the cleaned table."""
    wrong = different_columns(df, CLEAN_LAYOFF_SCHEMA.fields)
    if wrong or df.columns != FEED_COLUMNS:
        raise RuntimeError(f"columns of another name, type or order than in the cleaned table: {wrong or df.columns}")


def parse_faults(fraction_limit: bool = True) -> dict[str, Column]:
    """What no row of a parsed staging table may be like, by name of the check.

    ``fraction_limit`` also rejects fractions outside 0 to 1; the cleaning job
    keeps such rows as they are.
    """
    faults = {"location_marker_left": F.col("location").contains(NON_US_MARKER)}
    if fraction_limit:
        faults["fraction_out_of_range"] = (F.col("percentage_laid_off") < 0) | (F.col("percentage_laid_off") > 1)
    return faults


def final_faults() -> dict[str, Column]:
    """What no row of the final cleaned table may be like, by name of the check."""
    measureless = F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull()
    return {"rows_without_measures": measureless, "rows_without_stage": F.col("stage").isNull()}


def publish_final(table: VersionedTable, df: DataFrame, note: str, groups: DataFrame | None = None) -> PublishResult:
    """Publish cleaned rows, or raise if they fail their checks; ``groups`` as in ``VersionedTable.publish``."""
    check_columns(df)
    result = table.publish(df, final_faults(), note=note, groups=groups)
    if not result.published:
        raise RuntimeError(f"cleaned rows failed checks: {result.failed_checks}")
    return result


def run_layoff_job(
    spark: SparkSession,
    inputs: LayoffInputs,
    base: str,
    with_reports: bool = False,
    collation: str | None = FOLDED,
) -> LayoffJobResult:
    """Clean both feeds under ``base``; optionally write the ten reports."""
    run_path = f"{base.rstrip('/')}/runs/{uuid.uuid4().hex}"
    paths: dict[str, str] = {}
    copies = stage_copies(spark, inputs, base)
    staged = LayoffInputs(copies["layoff_feed_a"], copies["layoff_feed_b"], inputs.recode_rules, inputs.entity_overrides)

    def persist(name: str, df: DataFrame) -> DataFrame:
        if name == "layoff_parse_values":
            table = VersionedTable(spark, f"{base}/parsed")
            merged = steps_so_far["feed_merge_distinct"]
            check_columns(df)
            result = table.publish(df, parse_faults(fraction_limit=False), merged.count(), note=run_path)
            if not result.published:
                raise RuntimeError(f"parsed staging table failed checks: {result.failed_checks}")
            paths[name] = f"{base}/parsed"
            return table.read()
        if name in CUT_POINTS:
            path = f"{run_path}/{name}"
            df.write.mode("errorifexists").parquet(path)
            paths[name] = path
            out = spark.read.parquet(path)
        else:
            out = df
        steps_so_far[name] = out
        return out

    steps_so_far: dict[str, DataFrame] = {}
    run = clean_steps(staged, collation=collation, checkpoint=persist)
    for side, df in (("count_errors", run.count_errors), ("quarantine", run.quarantine)):
        path = f"{run_path}/{side}"
        df.write.mode("errorifexists").parquet(path)
        paths[side] = path

    final_table = VersionedTable(spark, f"{base}/final")
    result = publish_final(final_table, run.final, run_path)
    final = final_table.read()
    paths["final"] = f"{base}/final"

    outputs = {"profile": (f"{run_path}/profile", R.completeness_profile)}
    if with_reports:
        for name, report in R.REPORTS.items():
            compared = functools.partial(report, collation=run.collation) if report in R.BY_TEXT else report
            outputs[name] = (f"{run_path}/reports/{name}", compared)
    write_reports(final, outputs)
    paths.update({name: path for name, (path, _) in outputs.items()})
    return LayoffJobResult(base, run_path, result.version, final, paths)


def write_reports(final: DataFrame, outputs: dict, parallel: int = 4) -> None:
    """Write each ``name -> (path, report)`` computed from ``final``.

    The reports are independent reads of the published table, so their Spark
    jobs are submitted side by side from a few threads instead of one by one.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        path, report = item
        report(final).write.mode("errorifexists").parquet(path)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, outputs.values()))

"""Cleaning two layoff feeds into one typed, deduplicated, imputed table.

The older feed (A) has typed counts and funds; the newer feed (B) is all text,
orders its columns differently and carries three extra columns.  The steps run
in a fixed order because the order changes the result: the first dedupe runs
before company names are trimmed, industry is filled before rows without
measures are dropped (so those rows can still donate), stage and funds are
filled after.

Every step is a pure ``DataFrame -> DataFrame`` function; :func:`clean_steps`
chains them into one lazy plan that Catalyst optimises as a whole.  The job in
:mod:`scrubline.plans.layoffs.job` writes staging copies, side reports and the
final table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.text import FOLDED, ci_startswith, quickest_collation
from scrubline.operators import clean
from scrubline.operators.dedupe import dedupe_keep_best, distinct_rows, duplicate_positions
from scrubline.operators.fill import donor_column, fill_from_peers
from scrubline.operators.keys import asc, desc
from scrubline.session import cut_lineage
from scrubline.sources.tables import FEED_A_SCHEMA, read_table

FEED_COLUMNS = [f.name for f in FEED_A_SCHEMA.fields]
TEXT_COLUMNS = ["company", "location", "industry", "stage", "country"]
NON_US_MARKER = ", Non-U.S."
UNKNOWN_STAGE = "unknown"
# What the fill of the measures leaves for that of the stage; no step's output shows it.
STAGE_DONOR = donor_column("stage")
US_PREFIX = "United States"
OVERRIDE_COLUMNS = {"country": T.StringType(), "date": T.DateType(), "stage": T.StringType()}

# Step names, in the order they run.
STEPS = [
    "feed_count_retype",
    "feed_align_schema",
    "feed_merge_distinct",
    "layoff_parse_values",
    "layoff_dedupe_first",
    "layoff_standardize_text",
    "industry_fill_by_company",
    "location_country_fixes",
    "measures_fill_by_peers",
    "drop_measureless",
    "stage_fill_and_default",
    "layoff_dedupe_final",
    "funds_fill_final",
]


@dataclass
class LayoffInputs:
    feed_a: DataFrame
    feed_b: DataFrame
    recode_rules: DataFrame
    entity_overrides: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> LayoffInputs:
    """Read both feeds and both rule tables with their declared schemas."""
    return LayoffInputs(
        read_table(spark, data_dir, "layoff_feed_a"),
        read_table(spark, data_dir, "layoff_feed_b"),
        read_table(spark, data_dir, "recode_rules"),
        read_table(spark, data_dir, "entity_overrides"),
    )


# ---------------------------------------------------------------------------
# Steps
# ---------------------------------------------------------------------------


def retype_counts(feed_b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed B with ``total_laid_off`` as INT, and the rows whose count text is no number."""
    return clean.retype_int(feed_b, "total_laid_off")


def align_feed(retyped_b: DataFrame) -> DataFrame:
    """Feed B mapped onto feed A's nine columns, by name and in A's order."""
    return clean.align_to_schema(retyped_b, FEED_A_SCHEMA)


def merge_feeds(feed_a: DataFrame, aligned_b: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Distinct union of both feeds; duplicates compare text ignoring case and accents."""
    return distinct_rows(feed_a.select(*FEED_COLUMNS).unionByName(aligned_b.select(*FEED_COLUMNS)), collation)


def parse_values(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strip the non-US marker; parse fraction and date.  Returns rows and quarantine."""
    stripped = clean.strip_marker(merged, "location", NON_US_MARKER)
    return clean.parse_typed_values(stripped, "percentage_laid_off", "date")


FIRST_DEDUPE_KEYS = ["company", "location", "industry", "total_laid_off", "percentage_laid_off", "date", "stage", "country"]
FIRST_DEDUPE_ORDER = [desc("funds_raised_millions")]
FINAL_DEDUPE_KEYS = ["company", "location", "industry", "date", "country", "total_laid_off"]
FINAL_DEDUPE_ORDER = [desc("percentage_laid_off"), desc("funds_raised_millions"), asc("stage")]
PEER_KEYS = ["company", "date"]


def dedupe_first(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Keep the row with the most funds among rows equal in every other column."""
    return dedupe_keep_best(df, FIRST_DEDUPE_KEYS, FIRST_DEDUPE_ORDER, collation)


def first_dedupe_removals(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Rows the first dedupe removes, with their position in their group."""
    return duplicate_positions(df, FIRST_DEDUPE_KEYS, FIRST_DEDUPE_ORDER, collation)


def standardize_text(df: DataFrame, recode_rules: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Trim company; canonicalise industry by prefix rules; blank industry and stage to NULL."""
    rules = recode_rules.where("target_column = 'industry' AND match_column = 'industry' AND match_kind = 'prefix'")
    out = clean.trim_columns(df, ["company"])
    out = clean.recode_by_rules(out, "industry", rules, collation)
    return clean.blank_columns_to_null(out, ["industry", "stage"])


def fill_industry(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """A NULL industry takes the greatest industry of the same company."""
    return fill_from_peers(df, ["company"], ["industry"], collation)


def fix_location_country(
    df: DataFrame,
    recode_rules: DataFrame,
    overrides: DataFrame,
    collation: str | None = FOLDED,
    texts_in: DataFrame | None = None,
) -> DataFrame:
    """Recode locations by rules, strip dots after United States, apply overrides.

    ``texts_in`` as in ``recode_by_rules``.
    """
    rules = recode_rules.where("target_column = 'location'")
    out = clean.recode_by_rules(df, "location", rules, collation, texts_in)
    # The last character is looked at first, so few rows are compared under the collation.
    dotted = F.endswith("country", F.lit(".")) & ci_startswith("country", US_PREFIX, collation)
    out = clean.strip_trailing_where(out, "country", ".", dotted)
    return clean.apply_overrides(out, overrides, "company", OVERRIDE_COLUMNS, collation)


def fill_measures(df: DataFrame, collation: str | None = FOLDED, later: Sequence[str] = ()) -> DataFrame:
    """NULL count and fraction take the greatest value of same-company same-date rows; ``later`` as in ``fill_from_peers``."""
    return fill_from_peers(df, PEER_KEYS, ["total_laid_off", "percentage_laid_off"], collation, later)


def drop_measureless(df: DataFrame) -> DataFrame:
    """Drop rows with neither a count nor a fraction."""
    return clean.drop_if_all_null(df, ["total_laid_off", "percentage_laid_off"])


def fill_stage(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """NULL stage takes the greatest stage of its peers, else ``'unknown'``.

    The peers' stage may have been noted when the measures were filled.  It still holds:
    peers then share their measures, so all of them are dropped or none.
    """
    if STAGE_DONOR in df.columns:
        filled = df.withColumn("stage", F.coalesce("stage", STAGE_DONOR)).drop(STAGE_DONOR)
    else:
        filled = fill_from_peers(df, PEER_KEYS, ["stage"], collation)
    return clean.fill_default(filled, {"stage": UNKNOWN_STAGE})


def dedupe_final(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Keep the row with the largest fraction, then funds, per event key."""
    return dedupe_keep_best(df, FINAL_DEDUPE_KEYS, FINAL_DEDUPE_ORDER, collation)


def fill_funds(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """NULL funds take the greatest funds of same-company same-date rows."""
    return fill_from_peers(df, PEER_KEYS, ["funds_raised_millions"], collation)


# ---------------------------------------------------------------------------
# Chaining
# ---------------------------------------------------------------------------

Checkpoint = Callable[[str, DataFrame], DataFrame]

# Steps whose output is persisted before the next step reads it: the staging
# tables of the job, and the input of every fill that looks for donors, which reads
# it once for them and twice for the rows.
CUT_POINTS = (
    "feed_merge_distinct",
    "layoff_parse_values",
    "layoff_dedupe_first",
    "layoff_standardize_text",
    "location_country_fixes",
    "layoff_dedupe_final",
)


def checkpoint_at_cut_points(name: str, df: DataFrame) -> DataFrame:
    """Persist the output of the steps in ``CUT_POINTS`` with a reliable checkpoint."""
    return cut_lineage(df) if name in CUT_POINTS else df


def checkpoint_before_rereads(name: str, df: DataFrame) -> DataFrame:
    """Persist only what later steps read more than once; the two staging tables are read once."""
    return df if name in ("feed_merge_distinct", "layoff_parse_values") else checkpoint_at_cut_points(name, df)


def no_checkpoint(_name: str, df: DataFrame) -> DataFrame:
    """Keep the whole chain as one lazy plan."""
    return df


@dataclass
class CleanRun:
    """Every step's output plus the two side reports.

    ``collation`` compares the steps' texts as the one asked for does, maybe quicker.
    """

    steps: dict[str, DataFrame]
    count_errors: DataFrame
    quarantine: DataFrame
    collation: str | None = FOLDED

    @property
    def final(self) -> DataFrame:
        return self.steps["funds_fill_final"]


def comparison(inputs: LayoffInputs) -> str:
    """The quickest way to compare the texts of the feeds, of the rules and of all steps' outputs."""
    compared = [*TEXT_COLUMNS, "percentage_laid_off", "date"]
    rules = inputs.recode_rules.select("match_value", "new_value")
    return quickest_collation(inputs.feed_a.select(compared), inputs.feed_b.select(compared), rules, inputs.entity_overrides.select("company", "new_value"))


def clean_steps(
    inputs: LayoffInputs,
    upto: str = "funds_fill_final",
    collation: str | None = FOLDED,
    checkpoint: Checkpoint = checkpoint_at_cut_points,
    after: tuple[str, DataFrame] | None = None,
) -> CleanRun:
    """Run the cleaning steps in order up to and including ``upto``.

    ``checkpoint(name, df)`` is called on each step's output and may persist it
    (cutting the lineage) and return the persisted copy.  ``after`` continues from
    a step's name and output instead of starting at the raw feeds.
    """
    if upto not in STEPS:
        raise ValueError(f"unknown step {upto!r}")
    steps: dict[str, DataFrame] = {}
    last = STEPS.index(upto)
    if collation == FOLDED and last >= STEPS.index("feed_merge_distinct"):
        collation = comparison(inputs)

    def record(name: str, df: DataFrame) -> DataFrame:
        """Note a step's output; return it with what it leaves for later steps, or as it was persisted."""
        output = df.drop(STAGE_DONOR)
        steps[name] = checkpoint(name, output)
        return df if steps[name] is output else steps[name]

    retyped, count_errors = retype_counts(inputs.feed_b)
    df = record("feed_count_retype", retyped)
    quarantine = None

    def fixed(d: DataFrame) -> DataFrame:
        # The industry fill brings no new texts.
        texts_in = steps.get("layoff_standardize_text")
        return fix_location_country(d, inputs.recode_rules, inputs.entity_overrides, collation, texts_in)

    stage_too = ["stage"] if last >= STEPS.index("stage_fill_and_default") else []
    plan = [
        ("feed_align_schema", lambda d: align_feed(d)),
        ("feed_merge_distinct", lambda d: merge_feeds(inputs.feed_a, d, collation)),
        ("layoff_parse_values", None),
        ("layoff_dedupe_first", lambda d: dedupe_first(d, collation)),
        ("layoff_standardize_text", lambda d: standardize_text(d, inputs.recode_rules, collation)),
        ("industry_fill_by_company", lambda d: fill_industry(d, collation)),
        ("location_country_fixes", fixed),
        ("measures_fill_by_peers", lambda d: fill_measures(d, collation, stage_too)),
        ("drop_measureless", drop_measureless),
        ("stage_fill_and_default", lambda d: fill_stage(d, collation)),
        ("layoff_dedupe_final", lambda d: dedupe_final(d, collation)),
        ("funds_fill_final", lambda d: fill_funds(d, collation)),
    ]
    first = 1
    if after:
        first, df = STEPS.index(after[0]) + 1, after[1]
    for name, step in plan[first - 1 : last]:
        if name == "layoff_parse_values":
            parsed, quarantine = parse_values(df)
            df = record(name, parsed)
        else:
            df = record(name, step(df))
    if quarantine is None:
        empty = inputs.feed_a.sparkSession.createDataFrame([], "raw_percentage_laid_off string, raw_date string")
        quarantine = empty
    return CleanRun(steps, count_errors, quarantine, collation)


def clean_layoffs(
    inputs: LayoffInputs,
    collation: str | None = FOLDED,
    checkpoint: Checkpoint = checkpoint_at_cut_points,
) -> DataFrame:
    """The cleaned layoff table."""
    return clean_steps(inputs, collation=collation, checkpoint=checkpoint).final

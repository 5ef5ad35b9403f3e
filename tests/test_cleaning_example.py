"""The whole cleaning job on a dozen invented rows, checked value by value.

Rows a* are the older, typed feed; rows b* the newer all-text feed with an
extra column.  They cover repeated rows, spacing and case in names, accents,
blank versus NULL, a donor row that is dropped later, peer fills across
locations and NULL dates that must not be filled.  Every company is made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from scrubline.plans.layoffs import reports as R
from scrubline.plans.layoffs.pipeline import LayoffInputs, clean_steps
from scrubline.sources.tables import ENTITY_OVERRIDES_SCHEMA, FEED_A_SCHEMA, RECODE_RULES_SCHEMA

FEED_B_SMALL = (
    "company string, location string, industry string, total_laid_off string, percentage_laid_off string, "
    "date string, stage string, country string, funds_raised_millions string, source string"
)

A_ROWS = [
    ("Acme", "Austin", "Retail", 100, "0.1", "1/5/2023", "Series B", "United States", 50),
    ("Acme", "Austin", "Retail", 100, "0.1", "1/5/2023", "Series B", "United States", 50),
    ("Acme", "Austin", "", 40, None, "2/7/2023", "", "United States.", 50),
    ("Borel", "Düsseldorf", "Crypto Currency", 30, "0.25", "3/1/2022", "Seed", "Germany", 10),
    ("Corvo", "Lisbon", "Travel", None, None, "6/9/2022", "Seed", "Portugal", 5),
    ("Corvo", "Lisbon", None, 20, None, "9/9/2022", "Seed", "Portugal", 5),
    ("Dunlin", "Oslo", "Food", 60, "0.5", "4/4/2023", "Series A", "Norway", 80),
    ("Echo", "Lyon", "Media", 15, None, None, "Seed", "France", None),
    ("Echo", "Lyon", "Media", None, "0.2", None, "Seed", "France", None),
]
B_ROWS = [
    (" Acme", "Austin", "Retail", "100", "0.10", "01/05/2023", "Series B", "United States", "70", "x"),
    ("BOREL", "Düsseldorf, Non-U.S.", "Crypto Currency", " 30 ", "0.25", "3/1/2022", "Seed", "Germany", "", None),
    ("Dunlin", "Bergen, Non-U.S.", "Food", "", "", "4/4/2023", "", "Norway", "", None),
]
RULES = [
    (1, 10, "industry", "industry", "prefix", "Crypto", "Crypto"),
    (2, 20, "location", "location", "prefix", "Dusseldorf", "Dusseldorf"),
]

D = dt.date
EXPECTED = [
    ("Acme", "Austin", "Retail", 100, Decimal("0.1000"), D(2023, 1, 5), "Series B", "United States", 70),
    ("Acme", "Austin", "Retail", 40, None, D(2023, 2, 7), "unknown", "United States", 50),
    ("Borel", "Dusseldorf", "Crypto", 30, Decimal("0.2500"), D(2022, 3, 1), "Seed", "Germany", 10),
    ("Corvo", "Lisbon", "Travel", 20, None, D(2022, 9, 9), "Seed", "Portugal", 5),
    ("Dunlin", "Oslo", "Food", 60, Decimal("0.5000"), D(2023, 4, 4), "Series A", "Norway", 80),
    ("Dunlin", "Bergen", "Food", 60, Decimal("0.5000"), D(2023, 4, 4), "Series A", "Norway", 80),
    ("Echo", "Lyon", "Media", 15, None, None, "Seed", "France", None),
    ("Echo", "Lyon", "Media", None, Decimal("0.2000"), None, "Seed", "France", None),
]


@pytest.fixture(scope="module")
def example_inputs(spark):
    return LayoffInputs(
        spark.createDataFrame(A_ROWS, FEED_A_SCHEMA),
        spark.createDataFrame(B_ROWS, FEED_B_SMALL),
        spark.createDataFrame(RULES, RECODE_RULES_SCHEMA),
        spark.createDataFrame([], ENTITY_OVERRIDES_SCHEMA),
    )


def _sorted(rows):
    return sorted(rows, key=repr)


def test_worked_example(spark, example_inputs):
    run = clean_steps(example_inputs)
    counts = {name: df.count() for name, df in run.steps.items()}
    assert counts["feed_merge_distinct"] == 11
    assert counts["layoff_dedupe_first"] == 10
    assert counts["drop_measureless"] == 9
    assert counts["funds_fill_final"] == 8
    assert _sorted(tuple(r) for r in run.final.collect()) == _sorted(EXPECTED)


def test_worked_example_reports(spark, example_inputs):
    final = clean_steps(example_inputs).final
    monthly = dict(R.monthly_total(final).collect())
    assert [monthly[m] for m in sorted(monthly)] == [30, 20, 100, 40, 120]
    cumulative = sorted(R.cumulative_monthly(final).collect())
    assert [r["total_mom"] for r in cumulative] == [30, 50, 150, 190, 310]
    top = {(r["years"], r["company"]): (r["total_letgo"], r["ranking"]) for r in R.top_companies_per_year(final).collect()}
    assert top == {(2022, "Borel"): (30, 1), (2022, "Corvo"): (20, 2), (2023, "Acme"): (140, 1), (2023, "Dunlin"): (120, 2)}
    by_stage = dict(R.total_by_stage(final).collect())
    assert by_stage["unknown"] == 40
    peaks = R.peaks(final).first()
    assert peaks["max_total_laid_off"] == 100 and peaks["max_percentage_laid_off"] == Decimal("0.5000")


def test_steps_do_change_rows(spark, example_inputs):
    """Each cleaning step changes something on these rows (no silent no-ops)."""
    run = clean_steps(example_inputs)
    order = list(run.steps)
    unchanged_allowed = {"feed_count_retype", "feed_align_schema"}
    for before, after in zip(order, order[1:]):
        if after in unchanged_allowed:
            continue
        a = _sorted(tuple(r) for r in run.steps[before].collect())
        b = _sorted(tuple(r) for r in run.steps[after].collect())
        assert a != b, f"{after} left the rows unchanged"


def test_raw_feeds_are_never_modified(spark, example_inputs):
    before = _sorted(tuple(r) for r in example_inputs.feed_a.collect())
    clean_steps(example_inputs).final.collect()
    assert _sorted(tuple(r) for r in example_inputs.feed_a.collect()) == before

"""Corrections, report totals kept up to date, mistyped names and demographics as of a time.

All companies, people and corrections are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scrubline.functions.text import LATIN, ci
from scrubline.plans.employees.history import as_known_at, version_rows, with_spans
from scrubline.plans.layoffs import corrections as C
from scrubline.plans.layoffs import reports as R
from scrubline.plans.layoffs.spelling import spelling_rules
from scrubline.plans.layoffs.stored_totals import changed_totals, report_totals, spelled_totals, updated_totals
from scrubline.sources.tables import CLEAN_LAYOFF_SCHEMA, CORRECTIONS_SCHEMA, DEMOGRAPHIC_UPDATES_SCHEMA, DEMOGRAPHICS_SCHEMA, RECODE_RULES_SCHEMA
from scrubline.sources.versions import VersionedTable
from tests.conftest import rows

DAY, NEXT = dt.date(2023, 1, 2), dt.date(2023, 2, 3)


def event(company, location, total, date=DAY, industry="Food", stage="Seed", fraction=None):
    return (company, location, industry, total, fraction, date, stage, "France", 7)


FINAL = [
    event("Acme", "Lyon", 5), event("ACME", "LYÓN", 6), event("Acme", "Paris", 7), event("Borel", "Lyon", 8, NEXT, "FOOD"),
    event("Corvo", "Lyon", None, NEXT, fraction=Decimal("0.5000")), event(None, "Lyon", 9, None, None),
]


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


ENTERED = [
    (1, at(1), " acme ", "lyon", "1/2/2023", False, "50", "0.25"),
    (2, at(2), "Acme", "Lyon", "01/02/2023", False, " ", "0.75"),
    (3, at(2), "Acme", "Lyon", "1/2/2023", False, None, None),
    (4, at(1), "Borel", "Lyon", "2/3/2023", True, "9", None),
    (5, at(1), "Corvo", "Lyon", "2/3/2023", False, "1,200", "12%"),
    (6, at(1), None, "Lyon", "2023-02-03", False, "1", None),
    (7, at(1), "Corvo", "Nice", "2/3/2023", True, None, None),
    (8, at(9), "Acme", "Paris", "1/2/2023", False, "70", None),
]


@pytest.fixture
def table(spark, scratch):
    published = VersionedTable(spark, os.path.join(scratch, "final"))
    published.publish(spark.createDataFrame(FINAL, CLEAN_LAYOFF_SCHEMA))
    return published


def test_corrections_change_only_their_events(spark, table):
    entered = spark.createDataFrame(ENTERED, CORRECTIONS_SCHEMA)
    want = sorted([*FINAL[:2], event("Acme", "Paris", 70), *FINAL[4:]], key=repr)
    assert rows(C.apply_corrections(table, entered)) == want
    # Only the two companies with a corrected event were written.
    assert {r["company"] for r in spark.read.parquet(table.current_parts()[-1]["path"]).collect()} == {"Acme", "ACME"}
    assert rows(C.apply_corrections(table, entered)) == want
    assert rows(C.apply_corrections(table, entered.where("false"))) == want


def test_corrections_compare_plain_keys(spark, table, monkeypatch):
    used = []
    monkeypatch.setattr(C, "ci", lambda c, collation: used.append(collation) or ci(c, collation))
    C.apply_corrections(table, spark.createDataFrame(ENTERED, CORRECTIONS_SCHEMA))
    assert set(used) == {LATIN}


def test_receipts_and_unreadable_texts(spark):
    final, entered = spark.createDataFrame(FINAL, CLEAN_LAYOFF_SCHEMA), spark.createDataFrame(ENTERED, CORRECTIONS_SCHEMA)
    assert rows(C.receipts(final, entered)) == [
        (1, "superseded", None, 0), (2, "superseded", None, 0), (3, "applied", None, 2), (4, "applied", None, 1),
        (5, "unreadable", "total_laid_off,percentage_laid_off", 0), (6, "unreadable", "company,date", 0), (7, "unmatched", None, 0), (8, "applied", None, 1),
    ]
    assert rows(C.unreadable_corrections(entered), "correction_id", "total_laid_off") == [(5, "1,200"), (6, "1")]


def test_updated_totals_equal_full_reports(spark, table):
    before = spelled_totals(table.read())
    new = [event("acme", "Lyon", 100, NEXT, "food"), event("Acme", "Lyon", None, None, "Food", "Series A")]
    table.publish(spark.createDataFrame(new, CLEAN_LAYOFF_SCHEMA), groups=spark.createDataFrame([("ACME",), ("borel",)], "company string"))
    after = updated_totals(before, table.changed_rows())
    totals = report_totals(after)
    for name, by in (("report_total_by_industry", R.total_by_industry), ("report_total_by_stage", R.total_by_stage), ("report_monthly_total", R.monthly_total)):
        assert rows(totals.where(F.col("report") == name), "label", "total") == rows(by(table.read()))
    assert rows(totals.where("report = 'report_company_year_total'"), "label", "years", "total") == rows(R.company_year_total(table.read()))
    changed = [tuple(r) for r in changed_totals(before, after).where("report <> 'report_company_year_total'").collect()]
    assert sorted(changed, key=repr) == sorted(
        [
            ("report_total_by_industry", "Food", None, 26, 100),
            ("report_total_by_stage", "Seed", None, 35, 109),
            ("report_monthly_total", "2023-01", None, 18, None),
            ("report_monthly_total", "2023-02", None, 8, 100),
        ],
        key=repr,
    )


def slips(name):
    """All texts one slip away from ``name``, from the letters a, b and c."""
    cut = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    return {
        *(a + b[1:] for a, b in cut if b), *(a + c + b for a, b in cut for c in "abc"),
        *(a + c + b[1:] for a, b in cut if b for c in "abc"), *(a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1),
    } - {name}


def test_mistyped_names_against_all_slips(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))
    known, typed = sorted({word(rng.randrange(4, 9)) for _ in range(60)}), [word(rng.randrange(3, 9)) for _ in range(300)]
    want = {(t, *near) for t in typed if t not in known and len(near := [k for k in known if t in slips(k)]) == 1}
    names = lambda values: spark.createDataFrame([(v,) for v in values], "company string")
    rules = spark.createDataFrame([(7, 40, "location", "location", "equals", "x", "y")], RECODE_RULES_SCHEMA)
    got = spelling_rules(names([*typed, None]), names([*known, None]), rules).orderBy("rule_id").collect()
    assert {(r["match_value"], r["new_value"]) for r in got} == want
    assert [(r["rule_id"], r["match_value"], r["priority"], r["uses"]) for r in got] == [
        (8 + i, t, 41, typed.count(t)) for i, (t, _) in enumerate(sorted(want))
    ]


def test_case_accents_and_spaces_are_no_slips(spark):
    names = lambda *values: spark.createDataFrame([(v,) for v in values], "company string")
    rules = spark.createDataFrame([], RECODE_RULES_SCHEMA)
    got = spelling_rules(names(" ÉCLAIR ", "Eclaïrs", "eclairs", "unheard of"), names("Éclair", "Éclair", "Borel"), rules)
    assert [tuple(r) for r in got.collect()] == [(1, 1, "company", "company", "equals", "Eclaïrs", "Éclair", 2)]


def test_history_and_what_was_known_when(spark):
    people = spark.createDataFrame([(1, "Ann", "Lee", 30, None, None), (2, "Bob", "Ray", 40, None, None)], DEMOGRAPHICS_SCHEMA)
    updates = [(1, 31, None, at(5)), (1, None, DAY, at(5)), (1, None, None, at(7)), (3, 50, None, at(1))]
    versions = version_rows(people, spark.createDataFrame(updates, DEMOGRAPHIC_UPDATES_SCHEMA))
    assert rows(with_spans(versions), "employee_id", "age", "valid_from", "valid_to") == sorted(
        [(1, 30, None, at(5)), (1, 31, at(5), at(7)), (1, None, at(7), None), (2, 40, None, None)], key=repr
    )
    asked = [(1, at(4)), (1, at(5)), (1, at(5)), (1, at(8)), (2, at(1)), (3, at(2)), (None, at(2))]
    got = as_known_at(spark.createDataFrame(asked, "employee_id long, seen timestamp_ntz"), "seen", versions)
    assert rows(got, "employee_id", "seen", "age", "known_since") == sorted(
        [(1, at(4), 30, None), *[(1, at(5), 31, at(5))] * 2, (1, at(8), None, at(7)), (2, at(1), 40, None), (3, at(2), None, None), (None, at(2), None, None)],
        key=repr,
    )

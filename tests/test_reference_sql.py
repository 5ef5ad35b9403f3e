"""Every query that has reference SQL returns the same rows as DuckDB runs it.

Run over the smallest scale and over the dirty copy of the tables (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from scrubline.plans.employees import history as H
from scrubline.plans.employees import maintenance as M
from scrubline.plans.employees import queries as E
from scrubline.plans.layoffs import queries as L
from scrubline.plans.layoffs.pipeline import STEPS, clean_steps, read_inputs
from scrubline.plans.layoffs.reference import reference_sql as layoff_sql
from scrubline.plans.reference_sql import all_reference_sql
from tests.compare import compare, duckdb_connection

# Query names whose function has another name in the library.
RENAMED = {"salary_lookup": E.salary_lookup_of_first_id}

REFERENCE = all_reference_sql()


def query_function(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in (L, E, M, H):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, small_dir, name):
    con = duckdb_connection(small_dir)
    ok, msg = compare(query_function(name)(spark, small_dir), REFERENCE[name], con)
    assert ok, msg


def test_cleaning_steps_match_reference_on_dirty_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    con = duckdb_connection(odd)
    sql = layoff_sql()
    run = clean_steps(read_inputs(spark, odd))
    for name in STEPS:
        ok, msg = compare(run.steps[name], sql[name], con)
        assert ok, f"{name}: {msg}"


EMPLOYEE_DIRTY = [
    "gender_age_stats",
    "labelled_union",
    "salary_ranks",
    "running_salary_by_gender",
    "global_running_salary",
    "window_gender_avg_salary",
    "demographics_sorted",
    "retention_purge",
    "trigger_propagate_inserts",
    "check_constraints",
    "name_string_functions",
    "raise_and_bonus",
]

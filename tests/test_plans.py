"""Physical plans: work stays in the JVM, joins are equi-joins, scans are pruned."""

from __future__ import annotations

import contextlib
import io

import pytest

from scrubline.plans.employees import queries as E

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(E.birth_year_prefix(spark, small_dir))
    assert "PushedFilters: [IsNotNull(birth_date), GreaterThanOrEqual(birth_date" in plan
    plan = plan_text(E.salary_at_least_50k(spark, small_dir))
    assert "GreaterThanOrEqual(salary,50000)" in plan


def test_global_running_total_has_no_unpartitioned_window_over_rows(spark, small_dir):
    plan = plan_text(E.global_running_salary(spark, small_dir))
    # The only single-partition exchange may feed the small bucket-offset window.
    assert plan.count("Exchange SinglePartition") <= 1

"""Streams read a table of many files, kept in a folder, like a table of one file."""

from __future__ import annotations

import os

import pytest

from scrubline.plans.employees import maintenance as M
from scrubline.plans.employees import queries as E
from scrubline.plans.layoffs import queries as L
from scrubline.sources.tables import read_table, table_path
from tests.conftest import rows

TABLES = ["layoff_feed_b", "salary_inserts", "employee_salary", "employee_demographics", "demographic_updates"]


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory) -> str:
    """The small tables again, each as a folder of three files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        read_table(spark, small_dir, name).repartition(3).write.parquet(table_path(out, name))
        assert os.path.isdir(table_path(out, name))
    return out


@pytest.mark.parametrize("query", [L.feed_b_stream_load, L.live_monthly_totals, E.salary_inserts_present_ids, E.trigger_propagate_inserts, M.employee_refresh])
def test_streams_read_tables_of_many_files(spark, small_dir, folder_dir, query):
    expected = rows(query(spark, small_dir))
    assert expected and rows(query(spark, folder_dir)) == expected

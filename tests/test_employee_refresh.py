"""The employee maintenance run writes both tables, and a second start changes nothing."""

from __future__ import annotations

from scrubline.plans.employees.maintenance import employee_refresh
from scrubline.sources.tables import read_table, table_path
from scrubline.sources.versions import VersionedTable
from scrubline.streaming.salary_inserts import added_demographics, added_pay_rows, publish_tables, run_insert_stream
from tests.conftest import rows


def test_restarted_refresh_gives_the_same_tables(spark, small_dir, scratch):
    first = rows(employee_refresh(spark, small_dir, scratch))
    tables = [VersionedTable(spark, f"{scratch}/{name}") for name in ("employee_salary", "employee_demographics")]
    before = [rows(t.read()) for t in tables]
    assert rows(employee_refresh(spark, small_dir, scratch)) == first
    assert [rows(t.read()) for t in tables] == before

    salary, inserts, demographics, updates = (
        read_table(spark, small_dir, name).collect()
        for name in ("employee_salary", "salary_inserts", "employee_demographics", "demographic_updates")
    )
    pay = [tuple(r) for r in salary] + [tuple(r[c] for c in salary[0].__fields__) for r in inserts]
    assert before[0] == sorted(pay, key=repr)

    # The same steps in plain Python.
    people = {r["employee_id"]: (r["first_name"], r["last_name"], r["age"], r["gender"], r["birth_date"]) for r in demographics}
    for r in sorted(inserts, key=lambda r: (r["inserted_at"], r["first_name"], r["last_name"])):
        people.setdefault(r["employee_id"], (r["first_name"], r["last_name"], None, None, None))
    low = lambda v: (v is not None, v)
    for r in sorted(updates, key=lambda r: (r["updated_at"], low(r["age"]), low(r["birth_date"]))):
        if r["employee_id"] in people:
            name, last, _, gender, _ = people[r["employee_id"]]
            people[r["employee_id"]] = (name, last, r["age"], gender, r["birth_date"])
    kept = {i: p for i, p in people.items() if p[2] is None or p[2] < 60}
    assert before[1] == sorted([(i, *p) for i, p in kept.items()], key=repr)
    gone = (None,) * 6
    assert first == sorted([((r[0], *kept[r[0]]) if r[0] in kept else gone) + r for r in pay], key=repr)


def test_new_employees_are_appended_once(spark, small_dir, scratch):
    paths = [table_path(small_dir, name) for name in ("employee_salary", "employee_demographics")]
    before = [read_table(spark, small_dir, name) for name in ("employee_salary", "employee_demographics")]
    for _ in range(2):  # the second start finds nothing new
        run_insert_stream(spark, small_dir, before[1], scratch, glob="salary_inserts.parquet")
        tables = publish_tables(spark, *paths, scratch)
    added = [added_pay_rows(spark, scratch), added_demographics(spark, scratch)]
    for table, old, new in zip(tables, before, added):
        assert rows(table.read()) == rows(old.unionByName(new))
        whole, last = table.current_parts()
        assert whole["path"] in paths and last["rows"] == new.count()

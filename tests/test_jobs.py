"""Jobs that write: versions, staging, streams with restarts, refresh, layout."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scrubline.functions.text import ci
from scrubline.plans.employees import maintenance as M
from scrubline.plans.layoffs import queries as L
from scrubline.plans.layoffs.incremental import refresh_final_table
from scrubline.plans.layoffs.job import run_layoff_job
from scrubline.plans.layoffs.pipeline import FEED_COLUMNS, clean_layoffs, read_inputs
from scrubline.sources.layout import lookup_clustered, write_clustered
from scrubline.sources.tables import DECLARED, read_table
from scrubline.sources.versions import VersionedTable
from scrubline.streaming import salary_inserts as S
from scrubline.streaming.feed_load import run_feed_load
from tests.compare import normalise_rows
from tests.conftest import rows
from tests.test_plans import plan_text


def _multiset(df):
    return normalise_rows(tuple(r) for r in df.collect())


def test_failed_publish_keeps_previous_version(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    assert table.read() is None
    good = spark.createDataFrame([(1,), (2,)], "x int")
    assert table.publish(good).published
    bad = spark.createDataFrame([(-1,)], "x int")
    result = table.publish(bad, {"negative": F.col("x") < 0}, rows=2)
    assert not result.published and result.failed_checks == ["negative", "row_count_changed"]
    assert rows(table.read()) == [(1,), (2,)]
    assert table.publish(spark.createDataFrame([(3,)], "x int")).version == 2
    assert rows(table.read()) == [(3,)]


def _files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_replaced_groups_leave_the_files_of_others(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    names = "company string, x int"
    groups = lambda *c: spark.createDataFrame([(n,) for n in c], "company string")
    table.publish(spark.createDataFrame([("Acme", 1), ("ÀCME", 2), ("Borel", 3), (None, 4), ("Corvo", 5)], names))
    before = _files(table.base)
    new = spark.createDataFrame([("acme", 10)], names)
    assert not table.publish(new, {"ten": F.col("x") == 10}, groups=groups("acme")).published
    assert table.current_version() == 1
    table.publish(new, groups=groups("acme", None))
    assert rows(table.read()) == sorted([("acme", 10), ("Borel", 3), ("Corvo", 5)], key=repr)
    table.publish(spark.createDataFrame([(None, 7)], names), groups=groups("Acme", None))
    table.publish(spark.createDataFrame([], names), groups=groups("corvo"))
    assert rows(table.read()) == sorted([(None, 7), ("Borel", 3)], key=repr)
    assert before.items() <= _files(table.base).items()
    table.publish(table.read())
    assert len(table.current_parts()) == 1 and table.read().count() == 2


def test_appends_write_new_rows_only_and_replace_those_of_the_same_load(spark, scratch):
    names = "company string, x int"
    make = lambda *r: spark.createDataFrame(list(r), names)
    elsewhere = os.path.join(scratch, "elsewhere")
    make(("Acme", 1), ("Borel", 2)).write.parquet(elsewhere)
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    with pytest.raises(ValueError):
        table.append(make(("Corvo", 3)), load="a")
    table.adopt(elsewhere)
    table.adopt("no such folder")  # the table has a version already
    assert _files(table.base).keys() == {f for f in _files(table.base) if "_manifest" in f}
    before = _files(elsewhere)
    table.append(make(("Corvo", 3)), load="a")
    table.append(make(("Acme", 4)), load="b")
    table.append(make(("Corvo", 3), ("Corvo", 5)), load="a")
    want = [("Acme", 1), ("Acme", 4), ("Borel", 2), ("Corvo", 3), ("Corvo", 5)]
    assert rows(table.read()) == want and _files(elsewhere) == before
    assert rows(table.changed_rows()) == sorted([("Corvo", 3, -1), ("Corvo", 3, 1), ("Corvo", 5, 1)], key=repr)
    table.publish(make(("acme", 7)), groups=spark.createDataFrame([("ACME",)], "company string"))
    table.append(make(("Acme", 8)), load="c")
    assert rows(table.read()) == [("Acme", 8), ("Borel", 2), ("Corvo", 3), ("Corvo", 5), ("acme", 7)]


def test_rejected_feed_leaves_the_version_before_it(spark, scratch):
    """Feeds made up for the test; the second one reports more than the whole staff laid off."""
    base = os.path.join(scratch, "parsed")

    def folder(name, fraction):
        path = os.path.join(scratch, name)
        feed = [("Acme", "Lyon", "Food", 5, fraction, "1/2/2023", "Seed", "France", 7)]
        tables = {"layoff_feed_a": feed, "layoff_feed_b": [], "recode_rules": [], "entity_overrides": []}
        for table, data in tables.items():
            spark.createDataFrame(data, DECLARED[table]).write.parquet(os.path.join(path, f"{table}.parquet"))
        return path

    L.publish_validated_version(spark, folder("good", "0.5"), base)
    current = L.publish_validated_version(spark, folder("bad", "1.5"), base)
    assert [str(r["percentage_laid_off"]) for r in current.collect()] == ["0.5000"]
    assert spark.read.parquet(f"{base}/failed_checks").count() == 1


def test_lookup_reads_the_rows_by_key(spark, scratch):
    places = spark.createDataFrame([("Łódź", 1), ("LODZ", 2), ("Łodz", 3), ("Lyon", 4), (None, 5)], "city string, day int")
    path = os.path.join(scratch, "places")
    assert write_clustered(places, path, "city", "day").count() == 5
    found = lookup_clustered(spark, path, "city", "lyon")
    assert rows(found) == [("Lyon", 4)]
    assert "EqualTo(city_key,Lyon)" in plan_text(found)
    assert rows(lookup_clustered(spark, path, "city", "Nice")) == []


def test_layoff_job_rerun_replaces_and_keeps_raw(spark, small_dir, scratch):
    inputs = read_inputs(spark, small_dir)
    base = os.path.join(scratch, "layoffs")
    first = run_layoff_job(spark, inputs, base, with_reports=True)
    second = run_layoff_job(spark, inputs, base)
    assert second.final_version == first.final_version + 1
    assert _multiset(first.final) == _multiset(second.final)
    staged = VersionedTable(spark, f"{base}/staging/layoff_feed_b").read()
    assert staged.count() == inputs.feed_b.count() and staged.columns == inputs.feed_b.columns
    for name in ("count_errors", "quarantine", "profile", "report_top_companies_per_year"):
        assert spark.read.parquet(first.paths[name]) is not None
    profile = spark.read.parquet(first.paths["profile"]).first()
    assert profile["records"] == first.final.count()


def _write_parts(spark, df, folder, parts, start=0):
    """Write ``df`` as ``parts`` separate files into ``folder``; return their paths."""
    os.makedirs(folder, exist_ok=True)
    indexed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for p in range(parts):
        tmp = os.path.join(folder + "-staging", f"p{start + p}")
        indexed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        target = os.path.join(folder, f"part-{start + p:03d}.parquet")
        os.link(os.path.join(tmp, name), target)
        paths.append(target)
    return paths


def test_feed_stream_resumes_without_loss_or_repeats(spark, small_dir, scratch):
    feed_b = read_table(spark, small_dir, "layoff_feed_b")
    early = feed_b.where(F.col("date_added") < F.lit(dt.datetime(2022, 6, 1)))
    late = feed_b.where(~(F.col("date_added") < F.lit(dt.datetime(2022, 6, 1))))
    source = os.path.join(scratch, "source")
    base = os.path.join(scratch, "load")
    _write_parts(spark, early, source, 3)
    run_feed_load(spark, source, base, max_files_per_trigger=1)
    run_feed_load(spark, source, base)  # a restart with nothing new adds nothing
    _write_parts(spark, late, source, 2, start=10)
    loaded = run_feed_load(spark, source, base, max_files_per_trigger=1)
    from scrubline.plans.layoffs.pipeline import align_feed, retype_counts

    expected = align_feed(retype_counts(feed_b)[0])
    assert _multiset(loaded) == _multiset(expected)


def test_insert_stream_resumes_and_picks_earliest_insert(spark, small_dir, scratch):
    inserts = read_table(spark, small_dir, "salary_inserts")
    dem = read_table(spark, small_dir, "employee_demographics")
    source = os.path.join(scratch, "inserts")
    base = os.path.join(scratch, "stream")
    cut = dt.datetime(2026, 2, 15)
    _write_parts(spark, inserts.where(F.col("inserted_at") < F.lit(cut)), source, 2)
    S.run_insert_stream(spark, source, dem, base, max_files_per_trigger=1)
    _write_parts(spark, inserts.where(F.col("inserted_at") >= F.lit(cut)), source, 2, start=10)
    S.run_insert_stream(spark, source, dem, base)
    added = S.added_demographics(spark, base)
    new = inserts.join(dem, "employee_id", "left_anti")
    first = new.groupBy("employee_id").agg(F.min(F.struct("inserted_at", "first_name", "last_name")).alias("f"))
    want = first.select("employee_id", "f.first_name", "f.last_name")
    assert rows(added, "employee_id", "first_name", "last_name") == rows(want)
    assert S.added_pay_rows(spark, base).count() == inserts.count()
    present = S.present_ids_report(spark, base)
    assert present.count() == inserts.join(dem.select("employee_id"), "employee_id", "left_semi").count()


def test_purge_is_idempotent_and_keeps_null_ages(spark, small_dir, scratch):
    dem = read_table(spark, small_dir, "employee_demographics")
    upd = read_table(spark, small_dir, "demographic_updates")
    table = VersionedTable(spark, os.path.join(scratch, "dem"))
    current = M.publish_updated(spark, table, dem, upd)
    once = M.publish_purged(spark, table, current)
    twice = M.publish_purged(spark, table, once)
    assert rows(once) == rows(twice)
    assert once.where(F.col("age") >= 60).count() == 0
    assert once.where(F.col("age").isNull()).count() == current.where(F.col("age").isNull()).count()
    assert rows(M.apply_updates(current, upd)) == rows(current)  # updates applied twice change nothing


def test_refresh_equals_full_rebuild(spark, small_dir, scratch):
    inputs = read_inputs(spark, small_dir)
    cutoff = dt.datetime(2023, 6, 1)
    base = os.path.join(scratch, "upsert")
    refreshed = refresh_final_table(spark, inputs, base, cutoff)
    assert _multiset(refreshed) == _multiset(clean_layoffs(inputs))
    # The refresh wrote rows of the companies that the late rows name, and no others.
    first, second = VersionedTable(spark, f"{base}/final").current_parts()
    late = inputs.feed_b.where(F.col("date_added") > F.lit(cutoff)).select(ci(F.trim("company")).alias("c")).distinct()
    written = spark.read.parquet(second["path"])
    assert 0 < written.count() < refreshed.count()
    assert written.join(late, ci(written["company"]).eqNullSafe(late["c"]), "left_anti").count() == 0


def test_clustered_layout_round_trip_and_lookup(spark, small_dir, scratch):
    final = clean_layoffs(read_inputs(spark, small_dir))
    path = os.path.join(scratch, "clustered")
    written = write_clustered(final, path, "company", "date")
    assert _multiset(written.select(*FEED_COLUMNS)) == _multiset(final)
    name = final.where(F.col("company").isNotNull()).orderBy("company").first()["company"]
    found = lookup_clustered(spark, path, "company", name.upper())
    from scrubline.functions.text import ci_equals

    assert _multiset(found.select(*FEED_COLUMNS)) == _multiset(final.where(ci_equals("company", name)))

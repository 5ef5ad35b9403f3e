"""Distributed analytic operators against brute-force Python on skewed rows.

One group (here 'Male') holds most rows, one id repeats many times, and a NULL
group is present; the operators must give the same answers as a plain
in-memory computation.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scrubline.operators.analytics import consecutive_ids, global_positions, group_values, running_total
from scrubline.operators.ranking import ranks_within
from tests.conftest import rows


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    data = []
    for i in range(600):
        gender = rnd.choice(["Male"] * 8 + ["male", "Female", None])
        emp = rnd.randint(1, 400)
        salary = rnd.choice([50_000, 70_000, 75_000, None, rnd.randint(20_000, 120_000)])
        data.append((emp, gender, salary))
    data += [(77, "Male", 50_000)] * 40  # one id repeated many times
    return spark.createDataFrame(data, "employee_id long, gender string, salary int"), data


def _fold(g):
    return None if g is None else g.lower()


def test_running_total_matches_brute_force(spark, skewed):
    df, data = skewed
    got = running_total(df, "salary", "employee_id", ["gender"], "rt", buckets=7)
    by_group = defaultdict(list)
    for emp, g, s in data:
        by_group[_fold(g)].append((emp, s))
    want = []
    for emp, g, s in data:
        vals = [v for e, v in by_group[_fold(g)] if e <= emp and v is not None]
        want.append((emp, g, s, sum(vals) if vals else None))
    assert rows(got) == sorted(want, key=repr)


def test_global_running_total_matches_brute_force(spark, skewed):
    df, data = skewed
    got = running_total(df, "salary", "employee_id", [], "rt", buckets=5)
    want = []
    for emp, g, s in data:
        vals = [v for e, _, v in data if e <= emp and v is not None]
        want.append((emp, g, s, sum(vals) if vals else None))
    assert rows(got) == sorted(want, key=repr)


def test_ranks_match_window_functions(spark, skewed):
    df, _ = skewed
    got = ranks_within(df, ["gender"], "salary", "employee_id")
    key = F.collate("gender", "UNICODE_CI_AI")
    w = W.partitionBy(key).orderBy(F.col("salary").desc_nulls_last())
    ref = df.select(
        "*",
        F.rank().over(w).alias("rank_num"),
        F.dense_rank().over(w).alias("dense_rank_num"),
    )
    assert rows(got, "employee_id", "gender", "salary", "rank_num", "dense_rank_num") == rows(
        ref, "employee_id", "gender", "salary", "rank_num", "dense_rank_num"
    )
    # row numbers are 1..n per group, ordered by salary then id
    per_group = defaultdict(list)
    for r in got.collect():
        per_group[_fold(r["gender"])].append((r["row_num"], r["salary"], r["employee_id"]))
    for items in per_group.values():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        order = [(-(s if s is not None else -10**12), e) for _, s, e in items]
        assert order == sorted(order)


def test_group_value_keeps_null_group(spark, skewed):
    df, data = skewed
    got = group_values(df, ["gender"], {"n": F.count(F.lit(1))})
    sizes = defaultdict(int)
    for _, g, _ in data:
        sizes[_fold(g)] += 1
    assert all(r["n"] == sizes[_fold(r["gender"])] for r in got.collect())


def test_positions_are_gapless_and_ordered(spark, skewed):
    df, data = skewed
    got = global_positions(df.repartition(5), [F.col("employee_id").asc(), F.col("salary").asc_nulls_first(), F.col("gender").asc_nulls_first()], "pos")
    positions = sorted(r["pos"] for r in got.collect())
    assert positions == list(range(1, len(data) + 1))
    ordered = [(r["employee_id"]) for r in got.orderBy("pos").collect()]
    assert ordered == sorted(ordered)


def test_consecutive_ids_are_stable(spark):
    df = spark.createDataFrame([(c,) for c in ["b", "a", "d", "c"]], "company string")
    first = rows(consecutive_ids(df, "company", "company_id"))
    assert first == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    assert rows(consecutive_ids(df.repartition(3), "company", "company_id")) == first


def test_positions_follow_the_order_when_the_sort_writes_many_files(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        # Later keys are longer, so that file sizes disagree with the order.
        df = spark.range(3000).selectExpr("id", "repeat('x', cast(3000 - id as int)) AS pad").repartition(6)
        got = global_positions(df, [F.col("id").asc()]).select("id", "position").collect()
    finally:
        spark.conf.unset(key)
    assert all(r["position"] == r["id"] + 1 for r in got)


def test_running_total_with_an_outlying_key(spark):
    # Made-up ids: one is far beyond the rest, and one is missing.
    data = [(i, 1) for i in range(200)] + [(10**15, 1), (None, 1)]
    got = running_total(spark.createDataFrame(data, "id long, n int").repartition(8), "n", "id", out="rt")
    assert {r["id"]: r["rt"] for r in got.collect()} == {None: 1, 10**15: 202} | {i: i + 2 for i in range(200)}

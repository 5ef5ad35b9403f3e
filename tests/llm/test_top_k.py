"""Top-k search against a full product of all vectors."""

from __future__ import annotations

import math
import random

import pytest

from scrubline.llm import top_k
from scrubline.llm.top_k import top_k as search

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, asked, k, scale=64.0):
    """Every score of every query, sorted; the plain statement of the result."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if q in asked:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)


def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "GROUP_TILES", 2)
    rng = random.Random(3)
    # Values on a coarse grid, so that many scores tie.
    rows = [(i, [rng.choice([-0.5, -0.25, 0.0, 0.25, 0.5]) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (320, []), (340, [0.1, None, 0.2, 0.3]), (360, [0.1, float("nan"), 0.2, 0.3]), (380, [float("inf")] * 4), (400, [0.5, 0.5])]
    asked = {i for i, _ in rows if i % 20 == 0}
    df = table(spark, rows).repartition(5)
    got = search(df, df.where("vec_id % 20 = 0"), k=7, tile_rows=16)
    assert sorted(map(tuple, got.collect())) == brute(rows, asked, 7)


def test_fewer_candidates_than_k_and_empty_table(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.25, 0.5]), (2, [0.25, 0.5])]
    df = table(spark, rows)
    got = search(df, df.where("vec_id = 0"), k=20)
    assert sorted(map(tuple, got.collect())) == brute(rows, {0}, 20)
    assert search(df.where("vec_id < 0"), df.where("vec_id < 0")).collect() == []


def test_large_components_and_rows_without_an_id(spark):
    rows = [(i, [float(i), 0.5]) for i in range(30)] + [(40, [4e7, 1.0]), (41, [-4e7, 3e8]), (60, [1e5, 2.0]), (61, [1e30, 0.0])]
    asked = {0, 20, 40, 60}
    df = table(spark, [*rows[:-1], (None, [9.0, 9.0])])
    assert sorted(map(tuple, search(df, df.where("vec_id % 20 = 0"), k=40).collect())) == brute(rows[:-1], asked, 40)
    with pytest.raises(Exception, match="more than 64 bits"):
        search(table(spark, rows), df.where("vec_id = 20"), k=3).collect()


def test_rows_hold_one_matrix_and_many_tasks_share_the_search(spark):
    df = table(spark, [(i, [float(i % 7), 1.0]) for i in range(400)]).repartition(4)
    lists = search(df, df.where("vec_id % 20 = 0"), tile_rows=20)
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan and "Join" not in plan

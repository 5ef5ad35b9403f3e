"""Mixing sources: targets by hand, words near them, bounded repeats."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scrubline.llm.source_mix import HALF_LONG, TILT, mix_plan, mixed_documents, text_words, with_copies

SCHEMA = "doc_id long, text string, source string, target int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, 0) for i, t, s in rows], SCHEMA)


def targets_by_hand(sizes, weights, share, most):
    """Reshare the excess by weight until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target | {s: most * sizes[s] for s in full}
        full |= above


def test_targets_and_taken_words(spark):
    rng = random.Random(5)
    rows = []
    for source, n in (("b", 900), ("a", 300), ("é", 60), (None, 400), ("Z", 1)):
        rows += [(len(rows) + i, "w " * rng.randint(1, 30), source) for i in range(n)]
    df = table(spark, rows)
    plan = mix_plan(df, [3, 1, 2])
    got = with_copies(df, plan).withColumn("size", text_words(F.col("text"))).collect()
    assert sorted(r["doc_id"] for r in got) == [i for i, _, _ in rows]
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert target == pytest.approx(targets_by_hand(sizes, [3, 1, 2], 1.5, 2.0))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 30
    again = with_copies(df, mix_plan(df, [3, 1, 2])).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in got}
    mixed = mixed_documents(df, [3, 1, 2])
    assert mixed.columns == df.columns
    assert mixed.count() == sum(r["copies"] for r in got)


def test_odd_rows(spark):
    df = table(spark, [(1, None, "a"), (2, "", "a"), (3, None, None), (4, "one two", "b"), (4, "one two", "b")])
    got = with_copies(df, mix_plan(df, [3, 1, 2])).collect()
    assert len(got) == 5
    assert {r["doc_id"]: r["target"] for r in got} == {1: 0, 2: 0, 3: 0, 4: 6}
    assert mixed_documents(df.where("false"), [1]).collect() == []


def test_documents_are_taken_as_often_as_their_probabilities_say(spark):
    """400 sources alike are as many samples; half of their words are sampled beyond one copy of all."""
    sizes = [10] * 20 + [100] * 10 + [1000] * 3
    rows = [(i * 100 + j, "w " * n, f"s{i:03d}") for i in range(400) for j, n in enumerate(sizes)]
    df = table(spark, rows)
    taken = with_copies(df, mix_plan(df, [1])).groupBy(text_words(F.col("text")).alias("n")).agg(F.avg(F.col("copies") - 1).alias("p"))
    got = {r["n"]: r["p"] for r in taken.collect()}
    length = {n: n / (n + HALF_LONG) for n in sizes}
    mean = sum(n * length[n] for n in sizes) / sum(sizes)
    want = {n: 0.5 * (1 + TILT * (length[n] - mean)) for n in sizes}
    assert want[1000] > 1.3 * want[10]
    assert got == pytest.approx(want, abs=0.04)

"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from scrubline.llm import manifest as m

SCHEMA = "id long, part string, text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(hashes):
    """Root, and for each leaf the hashes beside its way up."""
    beside, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[i : i + 16] for i in range(0, len(hashes), 16)]
        for leaf, node in enumerate(at):
            run = runs[node // 16]
            beside[leaf] += run[: node % 16] + run[node % 16 + 1 :]
            at[leaf] = node // 16
        hashes = [sha(*run) for run in runs]
    return hashes[0], beside


def expected(rows):
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    trees = []
    for part in parts:
        members = sorted((r for r in rows if r[1] == part), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((members, *climb([leaf_of(r) for r in members])))
    root, above = climb([t[1] for t in trees])
    return sorted(
        (repr(row[0]), leaf_of(row), subroot, root, sha(*beside, *up))
        for (members, subroot, besides), up in zip(trees, above)
        for row, beside in zip(members, besides)
    )


def run(spark, rows):
    df = spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA)
    done = m.manifest(df, m.row_hash(*[F.col(c) for c in ("id", "part", "text")]), "part", ["id"], ["id", "part", "text"])
    return done.withColumn("digest", m.proof_digest(F.col("proof")))


@pytest.mark.parametrize("sizes", [[1], [1, 2, 16, 17], [300, 5000, 1], [1] * 40])
def test_same_proofs_as_plain_python(spark, sizes):
    rng = random.Random(len(sizes))
    parts = [None, "é", "a", "B", *[f"p{i}" for i in range(40)]]
    rows = [(i, parts[p], f"text {i} é") for p, n in enumerate(sizes) for i in range(n)]
    rng.shuffle(rows)
    got = sorted((repr(r.id), r.leaf, r.subroot, r.root, r.digest) for r in run(spark, rows).collect())
    assert got == expected(rows)


def test_null_values_and_repeated_rows(spark):
    rows = [(None, "a", None), (None, "a", None), (1, "a", ""), (1, "a", "x"), (1, "a", "x"), (2, None, "y" * 100_000)]
    got = sorted((repr(r.id), r.leaf, r.subroot, r.root, r.digest) for r in run(spark, rows).collect())
    assert got == expected(rows)


def test_only_untouched_rows_lead_to_the_root(spark):
    done = run(spark, [(i, f"p{i % 3}", f"text {i}") for i in range(100)])
    changed = F.when(F.col("id") % 10 == 0, F.lit("changed")).otherwise(F.col("text"))
    now = m.row_hash(F.col("id"), F.col("part"), changed)
    same = done.select("id", (m.fold(now, F.col("proof")) == F.col("root")).alias("same"))
    assert {r.id for r in same.collect() if not r.same} == set(range(0, 100, 10))


def test_empty_table(spark):
    assert run(spark, []).collect() == []

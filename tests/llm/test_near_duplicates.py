"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from scrubline.llm import near_duplicates
from scrubline.llm.components import components
from scrubline.llm.near_duplicates import near_duplicate_groups


def shingle_set(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", lower) if x]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def by_all_pairs(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {(i, len(s), find(i)) for i, s in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def corpus(seed):
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, rows = fresh(60), []
    for _ in range(40):
        base = fresh(rng.randrange(3, 200))
        for _ in range(rng.randrange(1, 6)):
            rows.append(edited(rng, base, rng.randrange(0, max(1, len(base) // 12))))
    rows += [fresh(rng.randrange(5, 90)) + passage for _ in range(60)]
    big = fresh(120)
    rows += [edited(rng, big, rng.randrange(0, 7)) for _ in range(150)]
    texts = [" ".join(r) for r in rows] + [None, "", " \n", "One two", "one  TWO", "one two three four five", "x " * 3000, "x " * 3000]
    rng.shuffle(texts)
    return [(3 * i - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("part_shingles", [1 << 22, 3000])
def test_same_groups_as_all_pairs(spark, part_shingles):
    rows = corpus(part_shingles)
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int").repartition(5)
    got = {tuple(r) for r in near_duplicate_groups(df, part_shingles=part_shingles).collect()}
    assert got == by_all_pairs(rows)


def test_empty_table_and_no_words(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_groups(df).collect()} == {(1, 0, 1), (2, 0, 2), (3, 0, 3)}
    assert near_duplicate_groups(df.where("false")).collect() == []


def test_documents_without_an_id_belong_to_no_group(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == [(2, 2, 2), (3, 2, 2), (None, 0, None), (None, 2, None)]


@pytest.mark.parametrize("bucket_shingles", [50, 1 << 23])
def test_groups_do_not_depend_on_the_size_of_buckets(spark, monkeypatch, bucket_shingles):
    monkeypatch.setattr(near_duplicates, "BUCKET_SHINGLES", bucket_shingles)
    rows = corpus(7)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == by_all_pairs(rows)


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 150)] + [(149, 200), (200, 99)]
    got = dict(map(tuple, components(spark.createDataFrame(path + star + [(7, 7), (300, 300)], "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 99 for i in [*range(100, 150), 200]}

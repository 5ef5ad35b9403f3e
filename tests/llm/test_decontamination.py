"""Benchmark passages against a search through all texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from scrubline.llm.decontamination import benchmark_words, contamination, document_key, positional_index, proximity_matches


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_search(docs, items, window):
    found = {}
    for i, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(window, len(p))
            runs = {tuple(p[k : k + n]) for k in range(len(p) - n + 1)} if p else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in runs:
                    hit |= set(range(k, k + n))
                    ids.add(str(item))
        if hit:
            found[i] = (len(hit), sorted(ids))
    return found


def test_same_hits_as_a_search(spark):
    rng = random.Random(11)
    fresh = lambda n: [rng.choice(["the", "of", "a", "É", "x1"] + [f"w{i}" for i in range(40)]) for _ in range(n)]
    items = [(i, fresh(rng.randrange(8, 40))) for i in range(12)] + [(20, ["the"] * 12), (21, ["odd", "one"]), (22, []), (23, ["never", "seen"])]
    docs = []
    for i in range(120):
        text = fresh(rng.randrange(0, 60))
        for _ in range(rng.randrange(0, 3)):
            part = rng.choice(items)[1]
            lo = rng.randrange(0, max(1, len(part) - 5))
            text += part[lo : lo + rng.randrange(5, 30)] + fresh(3)
        docs.append((i, rng.choice([" ", ", ", "\n-"]).join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in text)))
    docs += [(500, None), (501, ""), (502, "the " * 3000), (503, "...Odd ONE!")]
    items = [(i, " ".join(p)) for i, p in items] + [(24, None)]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, items int").repartition(4)
    bench = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for window in (10, 6):
        hits = contamination(df, bench, window)
        keyed = df.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("doc"))
        got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in keyed.join(hits, "doc").collect()}
        assert got == by_search(docs, items, window)
    assert contamination(df, bench.where("false")).collect() == []
    assert contamination(df.where("false"), bench).collect() == []


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red x blue x x green"), (2, "red x x x x x blue green"), (3, "blue green")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "green red blue")], "item_id long, text string")
    found = benchmark_words(bench)
    matches = proximity_matches(*positional_index(docs, found), found, 5)
    keyed = docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("doc"))
    assert [r["doc_id"] for r in keyed.join(matches, "doc").collect()] == [1]


def test_an_item_listed_twice_with_other_extras_is_one_item(spark):
    docs = spark.createDataFrame([(1, "before five words of an item after")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "five words of an item", "x"), (7, "five words of an item", "y")], "item_id long, text string, topic string")
    assert [(r["n_hit"], r["items"]) for r in contamination(docs, items).collect()] == [(5, ["7"])]

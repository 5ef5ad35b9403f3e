"""Quality classifier: held-out accuracy, the pairwise identity, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from scrubline.llm import quality
from scrubline.llm.queries import document_quality


def test_linear_time_score_equals_sum_over_pairs():
    rng = np.random.default_rng(0)
    size = quality.WORD_PLACES + quality.STATISTICS
    model = quality.Machine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    counts, places, values = np.array([5, 3]), rng.choice(size, 8, replace=False), rng.normal(size=8)
    got = model.margins(counts, places, values)[0]
    for lo, hi, score in ((0, 5, got[0]), (5, 8, got[1])):
        pairs = sum(
            model.vectors[places[i]] @ model.vectors[places[j]] * values[i] * values[j] for i in range(lo, hi) for j in range(i + 1, hi)
        )
        assert score == pytest.approx(0.3 + model.linear[places[lo:hi]] @ values[lo:hi] + pairs)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.97
    assert rows["score"].between(0, 1).all()


def test_odd_rows(spark):
    rows = [(i, "calm words in a row" if i % 2 else "BUY!! NOW!!", i, "x") for i in range(200)]
    rows += [(500, None, None, None), (501, "", 0, ""), (502, "word " * 50_000, -3, "x"), (503, "\n", 1, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(500, None)], "doc_id long, label int")
    model = quality.train(df, labels, metadata="n_chars")
    scored = quality.with_score(df, model, metadata="n_chars")
    assert scored.columns == [*df.columns, "score"]
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(got) == 204 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(200))
    one_kind = quality.train(df, labels.where("label = 1"))
    assert quality.with_score(df.limit(1), one_kind).first()["score"] == pytest.approx(0.999, abs=1e-3)
    nothing = quality.train(df, labels.where("false"))
    assert quality.with_score(df.limit(1), nothing).first()["score"] == 0.5
    assert quality.with_score(df.where("false"), model).collect() == []

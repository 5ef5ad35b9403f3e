"""The corpus pipeline keeps what each stage should keep."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from scrubline.session import cut_lineage


def test_stages_narrow_the_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in STAGES[:3]:
        docs = cut_lineage(stage(spark, docs, small_dir))
        assert docs.columns == columns, name
        kept = docs.count()
        assert n / 3 < kept < n, name
        n = kept


def odd_documents(spark, folder):
    """The documents with rows made up for the test and columns named as the stages name theirs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = docs.where("length(text) between 500 and 2000").orderBy("doc_id").limit(4).collect()
    rows = [tuple(r) for r in good]
    rows += [(None, *rows[0][1:]), (rows[1][0], "another text under the same id " * 9, *rows[1][2:]), rows[2], (10**9, None, None, None, None), (None,) * 5]
    every = docs.union(spark.createDataFrame(rows, docs.schema))
    names = ["_score", "score", "doc", "kept", "copies", "target", "source_size", "component_id", "_label", "_row", "size", "n_hit"]
    return every.select("*", *[F.lit(k).alias(name) for k, name in enumerate(names)])


def test_every_stage_takes_odd_rows_and_clashing_names(spark, small_dir):
    docs = cut_lineage(odd_documents(spark, small_dir))
    columns = docs.columns
    for name, stage in STAGES:
        before = docs
        docs = cut_lineage(stage(spark, docs, small_dir))
        if name != "token files":
            assert docs.columns == columns, name
            assert docs.exceptAll(before).count() == 0 or name == "source mix", name
        if name == "near duplicates":
            assert docs.groupBy("doc_id", "text").count().where("count > 1").isEmpty()
    assert docs.count() == before.count()


def test_every_stage_takes_an_empty_table(spark, small_dir):
    empty = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for name, stage in STAGES:
        assert stage(spark, empty, small_dir).count() == 0, name


def test_whole_run(spark, small_dir):
    rows = run(spark, small_dir).orderBy("start").collect()
    assert rows[0]["start"] == 0
    assert all(a["start"] + a["n_tokens"] == b["start"] and a["doc_id"] <= b["doc_id"] for a, b in zip(rows, rows[1:]))

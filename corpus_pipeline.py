"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Every stage takes the session, the documents that the stage before it kept, and
the data folder, and returns the documents for the next one.  ``run`` writes each
stage's result to the shared folder and reads it back, so a lost executor costs
at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import decontamination, near_duplicates, quality, queries, source_mix, token_files
from scrubline.session import cut_lineage
from scrubline.sources import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(spark, docs, data_dir)
    rows = docs.select(F.struct("*").alias("row"), "text", "n_chars")
    scored = quality.with_score(rows, model, metadata="n_chars", keep=["row"])
    return scored.where(F.col("score") >= queries.GOOD_SCORE).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies; which one depends on ids and texts alone."""
    key = decontamination.document_key(docs["doc_id"], docs["text"])
    groups = near_duplicates.near_duplicate_groups(docs.select(key.alias("doc_id"), "text"))
    kept = cut_lineage(groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct())
    return docs.join(kept, key == kept["kept"], "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    hits = decontamination.contamination(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    hits = cut_lineage(hits.select("doc"))
    return docs.join(hits, decontamination.document_key(docs["doc_id"], docs["text"]) == hits["doc"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return source_mix.mixed_documents(docs, queries.MIX_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents; returns each one's place, length and checksum in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    files = token_files.write_token_files(docs, tokenizer, queries.TOKEN_END, by_word=True)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs

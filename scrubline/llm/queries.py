"""Every operator of this subpackage, applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import decontamination, line_chunks, main_text, quality, source_mix, token_files, top_k, web_archive
from scrubline.llm import near_duplicates as near_dup
from scrubline.llm import personal_data as personal
from scrubline.sources import table_path

# Weights that sources take in turn, in code point order.
MIX_WEIGHTS = [3, 1, 2]
# A tokenizer that drops white space, and the id that ends each document.
TOKENIZER, TOKEN_END = "word_bpe_49k.json", 1

# Documents of at least this score count as good.
GOOD_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, among all vectors."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20, scale=64.0)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    docs = _table(spark, data_dir, "documents")
    taken = source_mix.with_copies(docs, source_mix.mix_plan(docs, MIX_WEIGHTS))
    size = source_mix.text_words(F.col("text"))
    return taken.select(
        "doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"), "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archive packages and read back, with digests of what was read."""
    packages = web_archive.write_packages(_table(spark, data_dir, "pages"))
    records = web_archive.read_records(web_archive.list_records(packages))
    stored = F.col("payload").isNotNull()
    return records.select(
        "page_id",
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "target_uri",
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as bit-packed token ids, read back: each document's place, length and checksum."""
    files = token_files.write_token_files(
        _table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), TOKEN_END, by_word=True
    )
    read = token_files.read_token_files(files)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without its site's template."""
    pages = _table(spark, data_dir, "pages")
    texts = main_text.main_text(pages, main_text.site_templates(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _held_out() -> Column:
    """Every fourth document, by checksum of its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.Machine:
    """The quality classifier, trained on labelled ``docs`` that are not held out."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, labels.where(~_held_out()), metadata="n_chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, data_dir, "documents")
    scored = quality.with_score(docs, quality_model(spark, docs, data_dir), metadata="n_chars", keep=["doc_id"])
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_dup.near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark."""
    docs = _table(spark, data_dir, "documents")
    hits = decontamination.contamination(docs, _table(spark, data_dir, "benchmark"))
    text = F.col("text")
    counted = docs.select("doc_id", decontamination.count_terms(text).alias("n_words"), decontamination.document_key(F.col("doc_id"), text).alias("doc"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without line passages that stand in an earlier one."""
    cleaned = line_chunks.without_repeated_chunks(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


# Kinds of personal data whose form alone tells them, without a cue beside them.
PLAIN_KINDS = ["email", "ip", "card", "phone"]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document, and how much of each kind."""
    found = _table(spark, data_dir, "documents").select("doc_id", personal.personal_data(F.col("text")).alias("found"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal.listed(of_kinds(*PLAIN_KINDS)).cast("binary"), 256).alias("base_sha256"), personal.listed(F.col("found")).alias("spans")
    )

"""Benchmark passages in training documents, by a positional inverted index.

The index holds a posting (term, document, position) for every occurrence of a
term that the benchmark uses.  For each passage of ``window`` words the rarest
term is looked up first; its postings, shifted by the term's place in the item,
say where the item would have to stand.  These places are intersected with the
shifted postings of the next rarest term, and what is left with those of all
terms.  Runs of at least ``window`` words in a row are matches.

Everything is DataFrame operations.  Tables of the benchmark are written before
they are joined, so Spark knows their size and broadcasts them only if small.

Defined cases: words are letters and digits, A-Z as a-z; a NULL text has no
words; an item of fewer than ``window`` words must occur whole, and one without
words never does; rows that repeat a ``doc_id`` are documents of their own if
their texts differ; an empty benchmark or table gives no matches.  Other columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.session import cut_lineage

WINDOW_WORDS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_terms(text: Column) -> Column:
    """Words of a text in order; the first and last may be empty."""
    plain = F.octet_length(text) == F.char_length(text)  # then lower() changes A-Z only
    return F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _BETWEEN)


def count_terms(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")


def document_key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart even if they repeat an id."""
    return F.xxhash64(doc_id, text)


def _words(items: DataFrame, keys: list[Column | str]) -> DataFrame:
    found = items.select(*keys, F.posexplode(text_terms(F.col("text"))).alias("place", "word"))
    return found.where("word <> ''")


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """Words of all items: ``item`` (a number of its own), ``item_id``, ``place`` and ``word``."""
    items = benchmark.select("item_id", "text").distinct()
    return cut_lineage(_words(items, [document_key(F.col("item_id"), F.col("text")).alias("item"), F.col("item_id").cast("string").alias("item_id")]))


def positional_index(docs: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings ``term``, ``doc``, ``pos`` of the given words, and the ``terms`` table.

    ``terms`` has ``word``, ``term`` and ``postings``, the number of its occurrences.
    """
    terms = cut_lineage(words.select("word").distinct().coalesce(1).select("word", F.monotonically_increasing_id().cast("int").alias("term")))
    found = _words(docs, [document_key(F.col("doc_id"), F.col("text")).alias("doc")])
    index = cut_lineage(found.join(terms, "word").select("term", "doc", F.col("place").alias("pos")))
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    return index, cut_lineage(terms.join(counts, "term"))


def phrase_matches(index: DataFrame, terms: DataFrame, words: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Runs of words that stand in an item and a document: ``doc``, ``item_id``, ``first``, ``last`` position."""
    size = F.count("*").over(Window.partitionBy("item"))
    placed = words.withColumn("need", F.least(size, F.lit(window))).join(terms, "word", "left").fillna(0, ["postings"])
    # A passage begins at each place; its terms by rarity, one that never occurs first.
    passage = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    term = F.struct("postings", "place", "term")
    passages = placed.select("item", "need", F.sort_array(F.collect_list(term).over(passage)).alias("by_rarity"))
    passages = passages.where((F.size("by_rarity") == F.col("need")) & (F.col("by_rarity")[0]["postings"] > 0))
    first, second = F.col("by_rarity")[0], F.coalesce(F.get("by_rarity", F.lit(1)), F.col("by_rarity")[0])
    anchors = cut_lineage(
        passages.select("item", first["term"].alias("term"), first["place"].alias("place"), second["term"].alias("next_term"), second["place"].alias("next_place")).distinct()
    )

    posting = lambda suffix: index.select(*[F.col(c).alias(f"{c}{suffix}") for c in ("term", "doc", "pos")])
    shifted = index.join(anchors, "term").select("doc", "item", (F.col("pos") - F.col("place")).alias("shift"), "next_term", "next_place")
    nexts = posting("_n").join(anchors.select(F.col("next_term").alias("term_n")).distinct(), "term_n", "left_semi")
    stands = shifted.join(
        nexts, (F.col("doc") == F.col("doc_n")) & (F.col("next_place") + F.col("shift") == F.col("pos_n")) & (F.col("next_term") == F.col("term_n"))
    )
    stands = cut_lineage(stands.select("doc", "item", "shift").distinct())

    sought = stands.join(cut_lineage(placed.where("postings > 0").select("item", "item_id", "place", "term", "need")), "item")
    sought = sought.withColumn("at", F.col("place") + F.col("shift"))
    met = sought.join(posting("_p"), (F.col("doc") == F.col("doc_p")) & (F.col("at") == F.col("pos_p")) & (F.col("term") == F.col("term_p")))
    place = ["doc", "item", "item_id", "need", "shift"]
    met = met.select(*place, "at").distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("at"))
    runs = met.withColumn("run", run).groupBy(*place, "run").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    return runs.where("n >= need").select("doc", "item_id", "first", "last")


def proximity_matches(index: DataFrame, terms: DataFrame, words: DataFrame, within: int) -> DataFrame:
    """Documents in which all words of an item stand, in any order, at most ``within`` words from its rarest one.

    Returns ``doc``, ``item_id`` and ``pos``, the place of the rarest word.
    """
    distinct = words.select("item", "item_id", "word").distinct().join(terms, "word", "left").fillna(0, ["postings"])
    wanted = distinct.groupBy("item", "item_id").agg(F.min(F.struct("postings", "term")).alias("rarest"), F.count("*").alias("n"))
    wanted = cut_lineage(wanted.where("rarest.postings > 0").select("item", "item_id", "n", F.col("rarest.term").alias("term")))
    centres = index.join(wanted, "term").select("doc", "item", "item_id", "n", "pos")
    others = index.join(cut_lineage(distinct.select(F.col("item").alias("item_o"), "term")), "term")
    others = others.select("item_o", F.col("doc").alias("doc_o"), F.col("term").alias("term_o"), F.col("pos").alias("pos_o"))
    near = (F.col("doc") == F.col("doc_o")) & (F.col("item") == F.col("item_o")) & (F.abs(F.col("pos") - F.col("pos_o")) <= within)
    found = centres.join(others, near).groupBy("doc", "item", "item_id", "n", "pos").agg(F.count_distinct("term_o").alias("there"))
    return found.where("there = n").select("doc", "item_id", "pos")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Contaminated documents: ``doc`` (see ``document_key``), ``n_hit`` words and ``items``."""
    words = benchmark_words(benchmark)
    index, terms = positional_index(docs, words)
    hit = phrase_matches(index, terms, words, window).select("doc", "item_id", F.explode(F.sequence("first", "last")).alias("pos"))
    return hit.groupBy("doc").agg(
        F.size(F.collect_set("pos")).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items")
    )

"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  ``target / source_size`` is how often
its documents are expected on average: its whole part is taken as certain copies of
all, and the rest is sampled.  In the sample each document has an inclusion
probability of its own, higher for long documents, such that the expected words are
those that are left to take.  Documents rank by random odds divided by their
inclusion odds (Pareto order sampling); those of lowest rank are taken until their
words come nearest that number.

The plan has one row per source and is found from sums over rank buckets, so no
task ever orders all documents of a source; only the bucket in which a source's
cut falls is ordered row by row.

Defined cases: a NULL text has size 0; documents without a source form one of
their own, last in order; sources without words get target 0; rows repeated in
full share their rank and are taken or left together; an empty table gives an
empty plan.  Other columns pass through.  The random numbers depend on the seed
and the document alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.session import cut_lineage

# Buckets of the random number in which words are summed before the cut is sought.
RANK_BUCKETS = 4096
_BITS = 52
# A document of so many words is halfway between the shortest and the longest, and the
# longest are likelier than the shortest by up to this part of the average probability.
HALF_LONG, TILT = 200, 0.5


def text_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _uniform(doc_id: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the seed and the document."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - _BITS) + F.lit(0.5)) / F.lit(float(1 << _BITS))


def _length(size: Column) -> Column:
    """From 0 for empty documents to nearly 1 for very long ones."""
    return size / (size + F.lit(float(HALF_LONG)))


def inclusion(size: Column, part: Column, mean_length: Column) -> Column:
    """Probability that a document of ``size`` words is in its source's sample.

    ``part`` is the share of the source's words to sample, and ``mean_length`` the mean
    of ``_length`` over these words; so probabilities times sizes add up to that share.
    """
    room = F.when(part > 0.5, (1 - part) / part).otherwise(1.0)
    return part * (1 + TILT * room * (_length(size) - mean_length))


def _rank(u: Column, probability: Column, part: Column) -> Column:
    """The odds of ``u`` divided by the odds of ``probability``, brought between 0 and 1.

    They are multiplied by the odds of ``part`` first, alike for all of a source, so that
    ranks spread evenly however much is sampled.  NULL if nothing is.
    """
    behind, ahead = u * (1 - probability) * part, (1 - u) * probability * (1 - part)
    return F.when(part > 0, behind / (behind + ahead))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words per source, from a table of ``_source`` and ``source_size``.

    Sources in code point order, NULL last, take ``weights`` in turn.  Together
    they get ``share`` times all words.  No target passes ``most`` times its
    source's size; what is cut off goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("_weight", F.get(cycle, place % len(weights))).withColumn("_cap", most * F.col("source_size"))
    # Capped sources are those of least cap per weight: with the first k capped,
    # the level of the rest is what remains, divided by their weights.
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    left = total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    room = F.col("_cap") / F.col("_weight")
    leveled = ranked.withColumns({"_level": left / weight_left, "_turn": F.row_number().over(by_room)})
    # The first source with room above its level sets the level of all that follow.
    first_open = F.min(F.when(room > F.col("_level"), F.struct("_turn", "_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(first_open["_level"] * F.col("_weight"), F.col("_cap")))
    return leveled.select(*sizes.columns, target.alias("target"))


def mix_plan(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """One row per source: its size and target, certain copies and rank cut.

    A document is taken ``_whole`` times, and once more if its rank is not above
    ``_cut``.
    """
    rows = cut_lineage(
        docs.select(F.col("source").alias("_source"), text_words(F.col("text")).alias("_size"), _uniform(F.col("doc_id"), seed).alias("_u"))
    )
    lengths = F.sum(F.col("_size") * _length(F.col("_size"))).alias("_lengths")
    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"), lengths)
    per_word = lambda c: F.when(F.col("source_size") > 0, F.col(c) / F.col("source_size")).otherwise(F.lit(0.0))
    targets = source_targets(sizes, weights, share, most).withColumn("_whole", F.floor(per_word("target") + 1e-12))
    part = F.greatest(per_word("target") - F.col("_whole"), F.lit(0.0))
    targets = targets.withColumns({"_part": part, "_mean_length": per_word("_lengths")})
    targets = cut_lineage(targets.withColumn("_words_left", F.col("_part") * F.col("source_size")))

    plan = targets.select(F.col("_source").alias("_s"), "_part", "_mean_length", "_words_left")
    ranked = rows.join(plan, rows["_source"].eqNullSafe(plan["_s"])).drop("_s")
    ranked = ranked.withColumn("_rank", _rank(F.col("_u"), inclusion(F.col("_size"), F.col("_part"), F.col("_mean_length")), F.col("_part")))
    ranked = ranked.withColumn("_bucket", F.floor(F.col("_rank") * RANK_BUCKETS))
    sums = ranked.groupBy("_source", "_words_left", "_bucket").agg(F.sum("_size").alias("_words"))
    running = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_words").over(running), F.lit(0)))
    here = sums.where((F.col("_before") < F.col("_words_left")) & (F.col("_before") + F.col("_words") >= F.col("_words_left")))
    edge = here.select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"), "_before")

    in_bucket = ranked.join(edge, ranked["_source"].eqNullSafe(edge["_s"]) & (F.col("_bucket") == F.col("_b")))
    upto = Window.partitionBy("_source").orderBy("_rank")
    steps = in_bucket.withColumn("_sum", F.col("_before") + F.sum("_size").over(upto))
    # The best place to stop is after the document that brings the sum nearest, or
    # before the bucket's first one.
    gap = F.struct(F.abs(F.col("_sum") - F.col("_words_left")).alias("gap"), F.col("_rank"))
    none = F.struct((F.first("_words_left") - F.first("_before")).cast("double").alias("gap"), (F.first("_bucket") / RANK_BUCKETS).alias("_rank"))
    cuts = steps.groupBy(F.col("_source").alias("_s")).agg(F.least(F.min(gap), none)["_rank"].alias("_cut"))
    return cut_lineage(
        targets.join(cuts, targets["_source"].eqNullSafe(cuts["_s"]), "left").select(
            "_source", "source_size", "target", "_whole", "_part", "_mean_length", F.coalesce("_cut", F.lit(-1.0)).alias("_cut")
        )
    )


def _taken(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Every document as one column ``_row``, with its source's plan and ``copies``."""
    size = text_words(F.col("text")).alias("_size")
    rows = docs.select(F.struct("*").alias("_row"), size, _uniform(F.col("doc_id"), seed).alias("_u"), F.col("source").alias("_from"))
    joined = rows.join(plan, F.col("_from").eqNullSafe(F.col("_source")))
    rank = _rank(F.col("_u"), inclusion(F.col("_size"), F.col("_part"), F.col("_mean_length")), F.col("_part"))
    extra = F.when(rank <= F.col("_cut"), 1).otherwise(0)
    return joined.select("_row", "source_size", "target", (F.col("_whole") + extra).cast("int").alias("copies"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times the mix takes a document.

    Columns of ``docs`` with these names are replaced.
    """
    added = ["source_size", "target", "copies"]
    return _taken(docs, plan, seed).select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in added], *added)


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    taken = _taken(docs, mix_plan(docs, weights, share, most, seed), seed)
    return taken.select(F.explode(F.array_repeat("_row", F.col("copies"))).alias("_row")).select("_row.*")

"""Finding mistyped company names and proposing recode rules for them.

Names are compared without case, accents and spaces at their ends.  A name is
mistyped if exactly one known name differs from it by one slip: a character
added, left out, replaced, or swapped with its neighbour.  Two such names become
equal when at most one character is left out of each, so they are found by an
ordinary join on what is left; no pair of names far apart is ever compared.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.text import trim_spaces
from scrubline.operators.analytics import consecutive_ids
from scrubline.session import cut_lineage


@F.arrow_udf(T.StringType())
def plain_name(names: pa.Array) -> pa.Array:
    """Lower-case names without accents: decomposed, with combining marks dropped."""
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return pa.array([None if n is None else plain(n) for n in names.to_pylist()], pa.string())


def _names(companies: DataFrame) -> DataFrame:
    """Each different name: its plain form, its least spelling and the rows that use it."""
    spelled = companies.select(trim_spaces("company").alias("spelling")).where("spelling IS NOT NULL")
    counted = spelled.groupBy("spelling").agg(F.count(F.lit(1)).alias("uses"))
    plain = counted.select(plain_name("spelling").alias("name"), "spelling", "uses")
    return plain.groupBy("name").agg(F.min("spelling").alias("spelling"), F.sum("uses").alias("uses"))


def _shortened(names: DataFrame) -> DataFrame:
    """Every name whole (``at`` 0), and with the character at each place left out."""
    at = F.col("at")
    places = names.select("*", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at"))
    rest = F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.length("name")))
    return places.select("*", F.when(at == 0, F.col("name")).otherwise(rest).alias("rest"), F.when(at > 0, F.substring("name", at, F.lit(1))).alias("left_out"))


def one_slip_apart(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a ``name`` and a ``known_name`` that differ by exactly one slip."""
    a, b = _shortened(names), _shortened(known.select(F.col("name").alias("name")))
    b = b.select(*[F.col(c).alias(f"known_{c}") for c in ("name", "at", "rest", "left_out")])
    i, j = F.col("at"), F.col("known_at")
    added_or_missing = (i == 0) != (j == 0)
    replaced = i == j
    swapped = (F.abs(i - j) == 1) & (F.col("left_out") == F.col("known_left_out"))
    pairs = a.join(b, F.col("rest") == F.col("known_rest"))
    return pairs.where((F.col("name") != F.col("known_name")) & (added_or_missing | replaced | swapped)).select("name", "known_name").distinct()


def spelling_rules(entered: DataFrame, known: DataFrame, rules: DataFrame) -> DataFrame:
    """A recode rule for each mistyped ``company`` of ``entered``, with the rows that use it.

    ``known`` holds the right names in ``company``.  Ids continue those of ``rules``, and
    the new rules come after all of them.
    """
    right = cut_lineage(_names(known))
    unknown = cut_lineage(_names(entered).join(right, "name", "left_anti"))
    pairs = one_slip_apart(unknown, right)
    single = pairs.groupBy("name").agg(F.min("known_name").alias("known_name"), F.count(F.lit(1)).alias("_n")).where("_n = 1")
    meant = right.select(F.col("name").alias("known_name"), F.col("spelling").alias("new_value"))
    found = single.join(unknown, "name").join(meant, "known_name").select(F.col("spelling").alias("match_value"), "new_value", "uses")
    greatest: list[Column] = [F.coalesce(F.max(c), F.lit(0)).alias(f"_{c}") for c in ("rule_id", "priority")]
    last = rules.agg(*greatest).first()
    return consecutive_ids(found, "match_value", "_number").select(
        (F.col("_number") + last["_rule_id"]).cast("int").alias("rule_id"),
        F.lit(last["_priority"] + 1).cast("int").alias("priority"),
        F.lit("company").alias("target_column"),
        F.lit("company").alias("match_column"),
        F.lit("equals").alias("match_kind"),
        "match_value",
        "new_value",
        "uses",
    )

"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are the leaves of one tree for each value of a column (a source, say), and
the roots of these trees are the leaves of a last one.  In every tree up to 16
neighbouring nodes become one by hashing their hashes, until one is left.

A leaf's place in its tree is split into digits to the base 16.  Rows are dealt
out in blocks of three digits; within a block the digits are grouped away one
after the other, and each node holds its children as nested structs.  Blocks are
so small that a tree of any size is spread over all tasks; their roots are
rolled up the same way until one is left.  On the way back the nested structs
are exploded, and every node picks up the hashes beside it.

Defined cases: NULL in the tree's column is a tree of its own and comes first,
NULL in the order columns comes first, and rows alike in both stand in the order
of their hashes; a tree of one row has that row's hash as its root; an empty table
gives an empty manifest.  Only named columns are carried, so other columns and
their names don't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.operators.analytics import global_positions, group_values
from scrubline.session import cut_lineage

WIDTH = 16
DIGITS = 3
BLOCK = WIDTH**DIGITS
_PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row's values: ``-`` for NULL, else the value behind its length in bytes."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*[field(v) for v in values]))


def _roll_up(nodes: DataFrame) -> DataFrame:
    """One row for each block: its hash and its nodes, nested by digit."""
    digits = [F.expr(f"CAST(rank div {WIDTH**k} % {WIDTH} AS INT)").alias(f"d{k}") for k in range(DIGITS)]
    rows = nodes.select("tree", F.expr(f"rank div {BLOCK}").alias("block"), "total", *digits, "hash", F.col("item").alias("inner"))
    # All groupings below keep these two keys, so rows are shuffled only here.
    rows = rows.repartition("tree", "block")
    for k in range(DIGITS):
        keys = ["tree", "block", "total", *[f"d{j}" for j in range(k + 1, DIGITS)]]
        child = F.struct(F.col(f"d{k}").alias("digit"), "hash", "inner")
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(child)).alias("inner"))
        joined = digest(F.array_join("inner.hash", ""))
        # A tree that has come down to one node stays as it is.
        rows = rows.withColumn("hash", F.when(F.col("total") > WIDTH**k, joined).otherwise(F.col("inner")[0]["hash"]))
    return rows


def _hand_down(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Nodes of all blocks, with the path that leads from each to the root."""
    both = blocks.select("tree", F.col("block").alias("rank"), "total", "inner").unionByName(above, allowMissingColumns=True)
    met = [F.first(c, ignorenulls=True).alias(c) for c in ("total", "inner", "path", "roots")]
    rows = both.groupBy("tree", "rank").agg(*met).withColumn("below", F.array().cast(_PATH))
    for k in reversed(range(DIGITS)):
        beside = F.col("inner.hash")
        rows = rows.select("tree", "total", "path", "roots", "below", F.col("rank"), beside.alias("beside"), F.explode("inner").alias("node"))
        place = F.col("node.digit")
        step = F.struct(
            F.array_join(F.slice("beside", F.lit(1), place), "").alias("before"),
            F.array_join(F.slice("beside", place + 2, F.lit(WIDTH)), "").alias("after"),
        )
        below = F.when(F.col("total") > WIDTH**k, F.concat(F.array(step), "below")).otherwise(F.col("below"))
        rank = (F.col("rank") * WIDTH + place).alias("rank")
        inner = F.col("node.inner").alias("inner")
        rows = rows.select("tree", "total", "path", "roots", below.alias("below"), rank, F.col("node.hash").alias("hash"), inner)
    return rows.select("tree", "rank", "hash", F.col("inner").alias("item"), F.concat("below", "path").alias("path"), "roots")


def _proofs(nodes: DataFrame, most: int, over_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with their paths; ``most`` is the size of the largest tree.

    ``over_roots`` gets the root of every tree and returns the path beyond it.
    """
    blocks = cut_lineage(_roll_up(nodes))
    total = F.ceil(F.col("total") / BLOCK).cast("long").alias("total")
    tops = blocks.select("tree", F.col("block").alias("rank"), total, "hash", F.lit(0).alias("item"))
    above = _proofs(tops, -(-most // BLOCK), over_roots) if most > BLOCK else over_roots(tops)
    return _hand_down(blocks, above.select("tree", "rank", "path", "roots"))


def _last_root(tops: DataFrame) -> DataFrame:
    return tops.select("tree", "rank", F.array().cast(_PATH).alias("path"), F.array("hash").alias("roots"))


def _tree_of_roots(tops: DataFrame) -> DataFrame:
    """Paths from the root of every tree to the root of all."""
    n = tops.count()
    ordered = global_positions(tops, [F.col("tree").asc_nulls_first()])
    rank = (F.col("position") - 1).alias("rank")
    nodes = ordered.select(F.lit(0).alias("tree"), rank, F.lit(n).cast("long").alias("total"), "hash", F.struct("tree").alias("item"))
    done = _proofs(nodes, n, _last_root)
    return done.select("item.tree", F.lit(0).cast("long").alias("rank"), "path", F.concat(F.array("hash"), "roots").alias("roots"))


def manifest(rows: DataFrame, leaf: Column, tree: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the row's hash, ``tree`` the column that rows are divided by and
    ``order`` what they are sorted by.  ``proof`` lists, from the leaf up, the joined
    hashes before and after the node on its way; see ``fold``.
    """
    ranks = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    leaves = rows.select(F.col(tree).alias("tree"), *ranks, leaf.alias("hash"), F.struct(*keep).alias("item"))
    placed = global_positions(leaves, [F.col(c).asc_nulls_first() for c in leaves.columns if c != "item"])
    sized = group_values(placed, ["tree"], {"first": F.min("position"), "total": F.count(F.lit(1))}, collation=None)
    nodes = sized.select("tree", (F.col("position") - F.col("first")).alias("rank"), "total", "hash", "item")
    most = sized.agg(F.max("total")).first()[0] or 0
    done = _proofs(nodes, most, _tree_of_roots)
    roots = [F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root")]
    return done.select("item.*", F.col("hash").alias("leaf"), *roots, F.col("path").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and a ``proof``; another root means that the row has changed."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """One hash of all hashes that a proof consists of, from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))

"""Connected components of a large graph, by alternating star contractions.

Each round hangs every node's larger neighbours, and then its smaller ones, on
the least node that it knows, until all edges lead straight to the least node of
their component.  A round is two grouped minimums and joins, and the number of
rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.session import cut_lineage


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with every b, and a, led to the least b of their a."""
    # Written, so that the join can split the partition of a node with many edges.
    least = cut_lineage(edges.groupBy("a").agg(F.min("b").alias("least")))
    return edges.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, from links ``a``, ``b``.

    Only nodes that have a link to another node are returned, and roots are not.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        hung = _hang(cut_lineage(large))
        small = hung.select("a", F.col("least").alias("b")).union(hung.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = cut_lineage(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now

"""Deduplication and its audits.

Both dedupes keep the best row of each group, where groups compare text under a
collation and the best row is fixed by an explicit order completed with every
other column, so the result never depends on partitioning or input order.

Selecting the best row is a ``min`` aggregate over a sortable struct, not a
``row_number`` window: the aggregate combines on the map side, so a group of
copies holding a third of the table costs one row per map task instead of one
giant window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from scrubline.functions.text import FOLDED, LATIN, with_latin_key
from scrubline.operators.keys import Order, asc, best_row_struct, complete_order, is_exact, is_text, key_exprs, order_fields

# Positions of one run of identical rows are generated in chunks of this many,
# so a very large run is spread over many tasks.
POSITION_CHUNK = 50_000


def dedupe_keep_best(
    df: DataFrame,
    keys: Sequence[str],
    orders: Sequence[Order] = (),
    collation: str | None = FOLDED,
) -> DataFrame:
    """Keep one row per group of rows equal in ``keys``.

    The kept row is the least under ``orders``, then under every other column
    ascending (text first, binary order, NULL first).  Kept rows are unchanged.
    """
    full = complete_order(df, orders)
    # Plain keys come first: they settle most comparisons before a collation is asked.
    keys = sorted(keys, key=lambda k: is_text(df, k))
    names = [f"_k{i}" for i in range(len(keys))]
    same = {k: F.col(n) for k, n in zip(keys, names) if is_exact(df, k)}
    ordered = [o for o in full if o.column not in same]
    texts = [k for k in keys if is_text(df, k)]
    if collation == LATIN and texts:
        # One key for all texts is folded, sorted and compared once.
        plain = key_exprs(df, keys[: -len(texts)], collation)
        keyed = with_latin_key(df, texts, "_texts")
        exprs = hashed = [*plain, F.col("_texts")]
    else:
        keyed, exprs = df, key_exprs(df, keys, collation)
        hashed = exprs if collation != FOLDED else [e for e, k in zip(exprs, keys) if not is_text(df, k)]
    # Groups are sorted.  A hash in front tells nearly all keys apart; a collated text has none that suits it.
    best = keyed.groupBy(F.xxhash64(*hashed, F.lit(0)), *exprs).agg(F.min(best_row_struct(df, ordered)).alias("_best"))
    return best.select(*[same.get(c, F.col("_best").getField(c)).alias(c) for c in df.columns])


def distinct_rows(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """One row per class of rows equal in every column.

    Text compares under ``collation``, numbers by value, NULL equals NULL.  The
    row kept for a class is its least in binary order, columns left to right
    with NULL first.
    """
    return dedupe_keep_best(df, df.columns, [asc(c) for c in df.columns], collation)


def union_distinct(*dfs: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Union by position, then remove duplicates across and within inputs."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return distinct_rows(out, collation)


def duplicate_positions(
    df: DataFrame,
    keys: Sequence[str],
    orders: Sequence[Order] = (),
    collation: str | None = FOLDED,
    position_col: str = "row_num",
    keep_first: bool = False,
) -> DataFrame:
    """Rows numbered within their group, in the order ``dedupe_keep_best`` uses.

    Position 1 is the row that dedupe keeps.  With ``keep_first`` False only
    positions 2, 3, ... are returned: the rows dedupe would remove.

    Identical rows are interchangeable, so they are first counted per distinct
    row (an aggregate), the window then runs over distinct rows only, and each
    run of identical rows is expanded back into positions chunk by chunk.
    """
    cols = df.columns
    full = complete_order(df, orders)
    gk = key_exprs(df, keys, collation, prefix="_g")
    gnames = [f"_g{i}" for i in range(len(keys))]
    # Identical rows (NULL-safe, binary) collapse into one row with a count.
    counted = df.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_m"))
    counted = counted.select(*cols, "_m", *gk, F.struct(*order_fields(counted, full)).alias("_o"))
    w = W.partitionBy(*gnames).orderBy("_o").rowsBetween(W.unboundedPreceding, -1)
    runs = counted.withColumn("_start", F.coalesce(F.sum("_m").over(w), F.lit(0)) + F.lit(1))
    first_wanted = F.lit(1) if keep_first else F.lit(2)
    runs = runs.withColumn("_lo", F.greatest(F.col("_start"), first_wanted)).withColumn(
        "_hi", F.col("_start") + F.col("_m") - F.lit(1)
    ).where(F.col("_lo") <= F.col("_hi"))
    chunks = runs.withColumn(
        "_c", F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(POSITION_CHUNK).cast("long")))
    )
    chunks = chunks.repartition(*[F.col(c) for c in gnames], "_c")
    positions = chunks.withColumn(
        position_col,
        F.explode(F.sequence(F.col("_c"), F.least(F.col("_hi"), F.col("_c") + F.lit(POSITION_CHUNK - 1)))),
    )
    return positions.select(*cols, F.col(position_col).cast("int").alias(position_col))


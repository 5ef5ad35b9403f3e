"""Row number, rank and dense rank within groups, without one task per group.

A window partitioned by a low-cardinality column (such as gender) would send
every row of a group to one task, and a window per tied value would do the same
for a value shared by many rows.  Here every number comes from aggregates:

* rank and dense rank depend only on the distinct values of a group: running
  counts over the table of (group, value, rows) give them;
* a row number adds the row's place among the rows tied on its value, ordered
  by a tie-break column: running counts over the table of (group, value,
  tie-break, rows) give the rows before it;
* rows equal in group, value and tie-break are numbered by expanding each run
  of identical rows into positions, chunk by chunk.

The running counts are bucketed (see :func:`scrubline.operators.analytics.running_total`),
so no step holds a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.text import FOLDED
from scrubline.operators.analytics import running_total
from scrubline.operators.dedupe import duplicate_positions
from scrubline.operators.keys import asc, key_expr
from scrubline.session import cut_lineage


def _null_safe(left: DataFrame, right: DataFrame, pairs) -> object:
    cond = None
    for a, b in pairs:
        eq = left[a].eqNullSafe(right[b])
        cond = eq if cond is None else cond & eq
    return cond


def ranks_within(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    tiebreak: str,
    collation: str | None = FOLDED,
) -> DataFrame:
    """Add ``row_num``, ``rank_num`` and ``dense_rank_num`` by ``value`` descending.

    ``value`` and ``tiebreak`` are integral.  NULL values rank last; ``row_num``
    breaks ties by ``tiebreak`` ascending, then by the remaining columns.
    """
    if partition_by:
        pk = [f"_rk{i}" for i in range(len(partition_by))]
        keyed = df.withColumns({f"_rk{i}": key_expr(df, c, collation) for i, c in enumerate(partition_by)})
    else:
        # One group for the whole table: a constant key keeps every join an equi-join.
        pk = ["_rk0"]
        keyed = df.withColumn("_rk0", F.lit(0))
    # Read by several aggregates below; persisted once instead of recomputed.
    keyed = cut_lineage(keyed)

    # Rank and dense rank, from running counts over distinct values (descending).
    values = keyed.groupBy(*pk, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    present = values.where(F.col(value).isNotNull()).withColumn("_neg", -F.col(value).cast("long"))
    upto = running_total(present, ["_n", "_one"], "_neg", pk, ["_rows_upto", "_values_upto"], collation=None)
    ranked = upto.select(
        *pk,
        value,
        (F.col("_rows_upto") - F.col("_n") + F.lit(1)).alias("rank_num"),
        F.col("_values_upto").alias("dense_rank_num"),
    )
    totals = present.groupBy(*[F.col(k).alias(f"{k}_s") for k in pk]).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_values")
    )
    nulls = values.where(F.col(value).isNull())
    missing = nulls.join(totals, _null_safe(nulls, totals, [(k, f"{k}_s") for k in pk]), "left")
    missing = missing.select(
        *[nulls[k] for k in pk],
        nulls[value],
        (F.coalesce(totals["_rows"], F.lit(0)) + F.lit(1)).alias("rank_num"),
        (F.coalesce(totals["_values"], F.lit(0)) + F.lit(1)).alias("dense_rank_num"),
    )
    ranks = ranked.unionByName(missing).select(
        *[F.col(k).alias(f"{k}_r") for k in pk], F.col(value).alias("_value_r"), "rank_num", "dense_rank_num"
    )

    # Rows of the same tie group that come before each tie-break value.
    ties = keyed.groupBy(*pk, value, tiebreak).agg(F.count(F.lit(1)).alias("_nt"))
    ties = running_total(ties, "_nt", tiebreak, [*pk, value], "_ties_upto", collation=None)
    ties = ties.select(
        *[F.col(k).alias(f"{k}_t") for k in pk],
        F.col(value).alias("_value_t"),
        F.col(tiebreak).alias("_tie_t"),
        (F.col("_ties_upto") - F.col("_nt")).alias("_before"),
    )

    # Place among rows equal in group, value and tie-break.
    rest = [c for c in df.columns if c not in (value, tiebreak)]
    placed = duplicate_positions(
        keyed, [*pk, value, tiebreak], [asc(c) for c in rest], collation=None, position_col="_pos", keep_first=True
    )
    out = placed.join(ranks, _null_safe(placed, ranks, [*[(k, f"{k}_r") for k in pk], (value, "_value_r")]), "left")
    out = out.join(
        ties,
        _null_safe(out, ties, [*[(k, f"{k}_t") for k in pk], (value, "_value_t"), (tiebreak, "_tie_t")]),
        "left",
    )
    return out.select(
        *df.columns,
        (F.col("rank_num") + F.col("_before") + F.col("_pos") - F.lit(1)).cast("int").alias("row_num"),
        F.col("rank_num").cast("int"),
        F.col("dense_rank_num").cast("int"),
    )

"""Analytic operators that stay distributed at any size.

Running totals and global row positions are the places where the obvious
window (``Window.orderBy`` with no partition, or a partition per gender) would
move every row into one task.  These operators instead

* pre-aggregate rows that share an order value (they share a running total),
* cut the rows, sorted by the order, into buckets of about equal size, run the
  window inside each bucket in parallel, and add each bucket's offset, computed
  from the bucket totals;
* or, for positions, sort once, persist the sorted rows so their partitions
  stay fixed, and add per-partition offsets.

The only forced broadcast is of partition totals, one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from scrubline.functions.text import FOLDED
from scrubline.operators.keys import key_expr
from scrubline.session import cut_lineage


def _null_safe_join_cond(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    cond = None
    for n in names:
        eq = left[n].eqNullSafe(right[n])
        cond = eq if cond is None else cond & eq
    return cond


def group_values(
    df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column], collation: str | None = FOLDED
) -> DataFrame:
    """Attach group aggregates to every row (a window without the window).

    Groups compare text under ``collation`` with NULL a group of its own.  The
    aggregates combine on the map side and the per-group table (one row per
    group) is joined back, so a group holding most rows is never one task.  An
    aggregate named like a column of ``df`` replaces it.
    """
    keyed = df.withColumns({f"_gk{i}": key_expr(df, c, collation) for i, c in enumerate(by)})
    names = [f"_gk{i}" for i in range(len(by))]
    groups = keyed.groupBy(*names).agg(*[agg.alias(out) for out, agg in aggs.items()])
    joined = keyed.join(groups, _null_safe_join_cond(keyed, groups, names), "left")
    return joined.select(*[keyed[c] for c in df.columns if c not in aggs], *[groups[out] for out in aggs])


def running_total(
    df: DataFrame,
    value: str | Sequence[str],
    order: str,
    partition_by: Sequence[str] = (),
    out: str | Sequence[str] = "running_total",
    collation: str | None = FOLDED,
    buckets: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` in ascending ``order`` (NULL first) within groups.

    Rows with equal ``order`` share one total (the default RANGE frame); NULL
    values add nothing and the total is NULL while every value so far is NULL.
    ``value`` and ``out`` may be lists, to compute several running sums in one
    pass.  ``buckets`` defaults to the session's number of shuffle partitions.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    pk = [f"_p{i}" for i in range(len(partition_by))]
    keyed = df.withColumns({f"_p{i}": key_expr(df, c, collation) for i, c in enumerate(partition_by)})
    per_key = keyed.groupBy(*pk, order).agg(*[F.sum(v).alias(f"_s{j}") for j, v in enumerate(values)])
    # Bucket bounds follow the data, so an outlying value does not crowd the rest into one
    # bucket.  The bucket is noted before the rows are persisted, as files are read in any order.
    ranged = per_key.repartitionByRange(*([buckets] if buckets else []), F.col(order))
    per_key = cut_lineage(ranged.withColumn("_b", F.spark_partition_id()))
    inside = W.partitionBy(*pk, "_b").orderBy(order).rowsBetween(W.unboundedPreceding, W.currentRow)
    per_key = per_key.withColumns({f"_in{j}": F.sum(f"_s{j}").over(inside) for j in range(len(values))})
    totals = per_key.groupBy(*pk, "_b").agg(*[F.sum(f"_s{j}").alias(f"_bt{j}") for j in range(len(values))])
    before = W.partitionBy(*pk).orderBy("_b").rowsBetween(W.unboundedPreceding, -1)
    # One row per group and bucket: bounded by the bucket count per group.
    offsets = totals.select(
        *[F.col(c).alias(f"{c}_o") for c in [*pk, "_b"]],
        *[F.sum(f"_bt{j}").over(before).alias(f"_off{j}") for j in range(len(values))],
    )
    ocond = per_key["_b"] == offsets["_b_o"]
    for k in pk:
        ocond = ocond & per_key[k].eqNullSafe(offsets[f"{k}_o"])
    per_key = per_key.join(offsets, ocond, "left")
    totals_cols = []
    for j in range(len(values)):
        off, inn = F.col(f"_off{j}"), F.col(f"_in{j}")
        totals_cols.append(
            F.when(off.isNull() & inn.isNull(), F.lit(None))
            .otherwise(F.coalesce(off, F.lit(0)) + F.coalesce(inn, F.lit(0)))
            .cast("long")
            .alias(f"_rt{j}")
        )
    result = per_key.select(*[F.col(k).alias(f"{k}_r") for k in pk], F.col(order).alias("_order_r"), *totals_cols)
    cond = keyed[order].eqNullSafe(result["_order_r"])
    for k in pk:
        cond = cond & keyed[k].eqNullSafe(result[f"{k}_r"])
    joined = keyed.join(result, cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], *[F.col(f"_rt{j}").alias(o) for j, o in enumerate(outs)])


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """1-based position of every row in a total order, without gaps.

    The rows are range-partitioned and sorted once.  Partition and index are
    noted before the rows are persisted, since files are read back in any order;
    a row's position is its index plus the number of rows in earlier partitions.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = W.orderBy("_pid").rowsBetween(W.unboundedPreceding, -1)
    # One row per partition: a small table, so a single-partition window is fine.
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    positioned = tagged.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn(out, F.col("_off") + F.col("_pos") + F.lit(1)).drop("_mid", "_pid", "_pos", "_off")


def consecutive_ids(df: DataFrame, order_col: str, out: str = "id") -> DataFrame:
    """Ids 1..n without gaps, ascending with ``order_col`` (values must be distinct)."""
    return global_positions(df, [F.col(order_col).asc()], out)

"""Filling missing values from related rows.

A row with a NULL in a column takes the greatest non-NULL value of that column
among its peers: the rows equal in the key columns (text under a collation),
with every key not NULL.  Values from before the fill are used, non-NULL values
never change and the row count is unchanged.

The fill is planned as an aggregate and a join rather than a self-join or a
window over the keys:

* donors: one row per key with the greatest value of each column, combined on
  the map side, so a key holding a large share of the rows costs one row per
  map task;
* only rows that miss a value and have complete keys are joined to the donors;
  all other rows pass through without a shuffle.

A self-join would pair every row with every peer; a window would put all rows
of a hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.text import FOLDED
from scrubline.operators.keys import key_expr


def _keys_present(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def donor_column(col: str) -> str:
    """Where ``fill_from_peers`` leaves the value for a column that is filled later."""
    return f"_donor_{col}"


def fill_from_peers(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    collation: str | None = FOLDED,
    later: Sequence[str] = (),
) -> DataFrame:
    """Fill NULLs in ``cols`` with the greatest non-NULL value among key peers.

    Columns in ``later`` stay as they are: ``donor_column`` names the one added for each,
    with the value for its NULLs, so a later step can fill it without looking for peers again.
    ``df`` is read more than once, so persist it first if it is costly.
    """
    present = _keys_present(keys)
    missing = F.lit(False)
    for c in [*cols, *later]:
        missing = missing | F.col(c).isNull()
    needs = present & missing

    kcols = [key_expr(df, k, collation).alias(f"_pk{i}") for i, k in enumerate(keys)]
    donors = (
        df.where(present)
        .groupBy(*kcols)
        .agg(*[F.max(c).alias(donor_column(c)) for c in [*cols, *later]])
    )
    targets = df.where(needs)
    cond = None
    for i, k in enumerate(keys):
        eq = key_expr(targets, k, collation) == donors[f"_pk{i}"]
        cond = eq if cond is None else cond & eq
    filled = targets.join(donors, cond, "left").withColumns(
        {c: F.coalesce(F.col(c), F.col(donor_column(c))) for c in cols}
    ).select(*df.columns, *map(donor_column, later))
    untouched = df.where(~F.coalesce(needs, F.lit(False))).withColumns(
        {donor_column(c): F.lit(None).cast(df.schema[c].dataType) for c in later}
    )
    return untouched.unionByName(filled)

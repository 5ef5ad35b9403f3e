"""Checking declared constraints that the storage does not enforce.

Parquet tables accept NULL keys, repeated keys and over-long text.  These
checks count the rows that break each declared rule, in one aggregate pass
per table plus one grouped pass per uniqueness rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.operators.profile import aggregates_as_rows


@dataclass(frozen=True)
class Rule:
    """``not_null``, ``unique`` or ``max_length`` (characters) on one column."""

    table: str
    rule: str
    column: str
    limit: int | None = None


def count_violations(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: table_name, rule, column_name and violations (zeros kept)."""
    def described(r: Rule, violations: Column) -> dict[str, Column]:
        names = {"table_name": F.lit(r.table), "rule": F.lit(r.rule), "column_name": F.lit(r.column)}
        return names | {"violations": F.coalesce(violations, F.lit(0)).cast("long")}

    parts = []
    for table, df in tables.items():
        in_one_scan = []
        for r in (r for r in rules if r.table == table):
            if r.rule == "not_null":
                in_one_scan.append(described(r, F.count_if(F.col(r.column).isNull())))
            elif r.rule == "max_length":
                in_one_scan.append(described(r, F.count_if(F.char_length(r.column) > F.lit(r.limit))))
            elif r.rule == "unique":
                copies = df.where(F.col(r.column).isNotNull()).groupBy(r.column).agg(F.count(F.lit(1)).alias("_n"))
                parts.append(aggregates_as_rows(copies.where(F.col("_n") > 1), [described(r, F.sum("_n"))]))
            else:
                raise ValueError(f"unknown rule {r.rule!r}")
        if in_one_scan:
            parts.append(aggregates_as_rows(df, in_one_scan))
    return reduce(DataFrame.unionByName, parts)

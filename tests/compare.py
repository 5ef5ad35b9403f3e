"""Comparing a query's rows with the rows of its reference SQL run in DuckDB.

Used by the tests: both results are reduced to multisets of normalised tuples
(numbers rounded to nine significant places, dates and times as ISO text), so
that a DECIMAL and a DOUBLE of equal value compare equal.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = [
    "layoff_feed_a",
    "layoff_feed_b",
    "layoff_corrections",
    "recode_rules",
    "entity_overrides",
    "departments",
    "employee_demographics",
    "employee_salary",
    "salary_inserts",
    "demographic_updates",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, (_dt.datetime, _dt.date)):
        return v.isoformat()
    return v


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_connection(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def compare(df: DataFrame, sql: str, con) -> tuple[bool, str]:
    """True when ``df`` and the SQL give the same multiset of rows."""
    got = normalise_rows(tuple(r) for r in df.collect())
    want = normalise_rows(con.execute(sql).fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = got - want
    missing = want - got
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"only in spark {sum(extra.values())}: {list(extra)[:3]}; only in sql {sum(missing.values())}: {list(missing)[:3]}"
    )

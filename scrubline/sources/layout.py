"""Writing a table laid out for repeated lookups and joins on an entity and a date.

The entity key is stored folded: every spelling that is equal ignoring case and
accents gets the same ``<key>_key``, the least spelling of its class.  Rows are
partitioned by ranges of that key and the date and sorted by both, so the
statistics of files and row groups lead a lookup to the few that hold its rows.
A very large entity is split by date.  The map from spellings to keys is stored
beside the rows.

For repeated joins and fills on entity and date, ``write_bucketed`` deals the rows to
buckets by both instead: Spark then joins and groups them without moving them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import FOLDED, ci_equals
from scrubline.operators.keys import add_folded_key, folded_key_map


def write_clustered(df: DataFrame, path: str, key: str, date_col: str, collation: str | None = FOLDED) -> DataFrame:
    """Write ``df`` clustered by folded ``key`` and ``date_col``; return it read back.

    Adds ``<key>_key`` (the folded key, NULL for a NULL ``key``).  ``df`` is read
    three times: for its spellings, for the ranges and for the rows.
    """
    kcol = f"{key}_key"
    folded_key_map(df, key, collation).write.mode("errorifexists").parquet(f"{path}/keys")
    keys = df.sparkSession.read.parquet(f"{path}/keys")
    keyed = add_folded_key(df, key, kcol, collation, key_map=keys)
    ranged = keyed.repartitionByRange(kcol, date_col).sortWithinPartitions(kcol, date_col)
    ranged.write.mode("errorifexists").parquet(f"{path}/rows")
    return df.sparkSession.read.parquet(f"{path}/rows")


def lookup_clustered(spark: SparkSession, path: str, key: str, value: str, collation: str | None = FOLDED) -> DataFrame:
    """Rows of a clustered table whose ``key`` equals ``value`` ignoring case and accents.

    The map of spellings gives the one folded key; the scan of the rows is then
    filtered by it.
    """
    spellings = spark.read.parquet(f"{path}/keys").where(ci_equals("_spelling", value, collation))
    folded = spellings.agg(F.min("_key")).first()[0]
    kcol = f"{key}_key"
    return spark.read.parquet(f"{path}/rows").where(F.col(kcol) == F.lit(folded)).drop(kcol)


def write_bucketed(
    df: DataFrame, table: str, path: str, key: str, date_col: str, buckets: int, collation: str | None = FOLDED
) -> DataFrame:
    """Write ``df`` at ``path`` as ``table`` of the session's catalog, in buckets by folded ``key`` and ``date_col``.

    Joins and groupings on ``<key>_key`` and ``date_col`` read the buckets as they lie.  All
    rows of one entity and date share a bucket; choose ``buckets`` so that each fits a task.
    """
    kcol = f"{key}_key"
    keyed = add_folded_key(df, key, kcol, collation)
    # Dealt out as the buckets are, so that each bucket is one file.
    dealt = keyed.repartition(buckets, kcol, date_col)
    dealt.write.bucketBy(buckets, kcol, date_col).sortBy(kcol, date_col).option("path", path).saveAsTable(table, mode="errorifexists")
    return df.sparkSession.table(table)

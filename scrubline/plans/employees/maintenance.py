"""Maintenance jobs on the demographics table: corrections and retention.

Both publish a whole new version of the table (see
:class:`scrubline.sources.versions.VersionedTable`), so readers switch from the
old rows to the new ones at once and a failed run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.clean import delete_where
from scrubline.plans.employees.queries import pay_with_demographics
from scrubline.session import new_run_path
from scrubline.sources.tables import read_table, stream_path, table_path
from scrubline.sources.versions import VersionedTable
from scrubline.streaming.salary_inserts import publish_tables, run_insert_stream


def latest_updates(updates: DataFrame) -> DataFrame:
    """One correction per employee: latest ``updated_at``, then larger age, then later birth date.

    An aggregate (``max`` over an ordered struct), so ids updated many times
    combine on the map side.
    """
    best = F.max(F.struct("updated_at", "age", "birth_date")).alias("_u")
    return updates.groupBy("employee_id").agg(best).select(
        "employee_id", F.col("_u.age").alias("_new_age"), F.col("_u.birth_date").alias("_new_birth_date"), F.lit(True).alias("_hit")
    )


def apply_updates(demographics: DataFrame, updates: DataFrame) -> DataFrame:
    """Set age and birth date from the winning correction; unknown ids are ignored."""
    latest = latest_updates(updates)
    joined = demographics.join(latest, "employee_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "employee_id",
        "first_name",
        "last_name",
        F.when(hit, F.col("_new_age")).otherwise(F.col("age")).alias("age"),
        "gender",
        F.when(hit, F.col("_new_birth_date")).otherwise(F.col("birth_date")).alias("birth_date"),
    )


def purge_retired(df: DataFrame, min_age: int = 60) -> DataFrame:
    """Remove rows aged ``min_age`` or more; rows with a NULL age stay."""
    return delete_where(df, F.col("age") >= min_age)


def publish_updated(spark: SparkSession, table: VersionedTable, demographics: DataFrame, updates: DataFrame) -> DataFrame:
    """Publish the corrected demographics as a new version and return it."""
    table.publish(apply_updates(demographics, updates), note="updates")
    return table.read()


def publish_purged(spark: SparkSession, table: VersionedTable, current: DataFrame, min_age: int = 60) -> DataFrame:
    """Publish the purged table as a new version and return it.

    The purge rescans the whole current table, so rows updated since the last
    run are caught; a repeated run publishes the same rows.
    """
    table.publish(purge_retired(current, min_age), note="purge")
    return table.read()


def demographics_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    dem = read_table(spark, data_dir, "employee_demographics")
    upd = read_table(spark, data_dir, "demographic_updates")
    table = VersionedTable(spark, new_run_path(spark, "employee_demographics"))
    return publish_updated(spark, table, dem, upd)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections and purge retirees, as one new version."""
    dem = read_table(spark, data_dir, "employee_demographics")
    upd = read_table(spark, data_dir, "demographic_updates")
    table = VersionedTable(spark, new_run_path(spark, "employee_demographics"))
    return publish_purged(spark, table, apply_updates(dem, upd))


def employee_refresh(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Load new pay rows and employees, apply corrections, purge retirees; return payroll with demographics.

    Each table gets one new version below ``base``, so no reader sees an employee who is
    about to be purged.  A run that stopped midway and is
    started again with the same ``base`` reads no insert twice and publishes the
    same rows.
    """
    base = base or new_run_path(spark, "employee_refresh")
    dem = read_table(spark, data_dir, "employee_demographics")
    run_insert_stream(spark, stream_path(data_dir, "salary_inserts"), dem, base, glob="*")
    updates = read_table(spark, data_dir, "demographic_updates")
    paths = (table_path(data_dir, name) for name in ("employee_salary", "employee_demographics"))
    salary, people = publish_tables(spark, *paths, base, finish=lambda rows: purge_retired(apply_updates(rows, updates)))
    return pay_with_demographics(salary.read(), people.read())

"""Every version of an employee's age and birth date, and what was known when.

A version begins when a correction was made and ends with the next one.  The first
version is the demographics row itself, whose begin isn't known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scrubline.session import cut_lineage
from scrubline.sources.tables import read_table


def version_rows(demographics: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version with its ``valid_from``; updates of unknown employees are ignored.

    Of several updates at one instant the one with the larger age, then the later birth
    date, counts.
    """
    best = updates.groupBy("employee_id", F.col("updated_at").alias("valid_from")).agg(F.max(F.struct("age", "birth_date")).alias("_u"))
    names = demographics.drop("age", "birth_date")
    later = names.join(best, "employee_id").select(*names.columns, "_u.age", "_u.birth_date", "valid_from")
    first = demographics.withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    return first.unionByName(later)


def with_spans(versions: DataFrame) -> DataFrame:
    """Versions with ``valid_to``, the begin of the employee's next one."""
    following = F.lead("valid_from").over(W.partitionBy("employee_id").orderBy(F.col("valid_from").asc_nulls_first()))
    return versions.select(
        "employee_id", "first_name", "last_name", "age", "gender", "birth_date", "valid_from", following.alias("valid_to")
    )


def as_known_at(events: DataFrame, time: str, versions: DataFrame) -> DataFrame:
    """``events`` with the ``age`` and ``birth_date`` known at ``time``, and since when they were.

    Events and versions are laid into one sequence for each employee, where every event
    takes the last version before it; a version of the same instant counts.  So there is
    no join on ranges, and a row is shuffled once.
    """
    version = F.struct("age", "birth_date", F.col("valid_from").alias("known_since")).alias("_version")
    known = versions.select("employee_id", F.col("valid_from").alias("_at"), version)
    asked = events.select("employee_id", F.col(time).alias("_at"), F.struct(*events.columns).alias("_event"))
    both = known.unionByName(asked, allowMissingColumns=True)
    order = [F.col("_at").asc_nulls_first(), F.col("_event").isNotNull()]
    so_far = W.partitionBy("employee_id").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    last = both.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
    return last.where("_event IS NOT NULL").select("_event.*", "_version.*")


def demographics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all employees as a table; return it."""
    versions = version_rows(read_table(spark, data_dir, "employee_demographics"), read_table(spark, data_dir, "demographic_updates"))
    return cut_lineage(with_spans(versions))


def pay_rows_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly arrived pay rows with the employee's age and birth date as known at their arrival."""
    versions = version_rows(read_table(spark, data_dir, "employee_demographics"), read_table(spark, data_dir, "demographic_updates"))
    return as_known_at(read_table(spark, data_dir, "salary_inserts").drop("dept_id"), "inserted_at", versions)

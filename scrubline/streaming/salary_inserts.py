"""Propagating new pay rows to the employee tables as a stream.

New pay rows arrive as files.  One streaming query reads them, flags each row
whose employee already has a demographics row (a stream-static join against the
known ids) and appends the flagged rows to a Parquet file sink.  The sink and
the checkpoint make the load exactly-once: a stopped stream resumes after the
last committed batch and never appends a file twice.

The sink holds what the tables gain:

* pay rows added: every streamed row;
* demographics added: one row per new employee id, taken from its earliest
  insert (ties: least first name, then last name), with age, gender and birth
  date NULL.  The earliest insert is chosen when reading, over all batches, so
  a late row that arrives in a later batch still wins if it is earlier;
* ids already present: reported, not added.

``publish_tables`` appends these rows: it writes all that the sink holds as one
load into a new version of each table, whose earlier files stay in place.  A load
that is stopped and started again replaces its own rows, so every row is added once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.tables import DEMOGRAPHICS_SCHEMA, SALARY_INSERTS_SCHEMA, SALARY_SCHEMA
from scrubline.sources.versions import VersionedTable


def flag_known_ids(inserts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add ``already_present``: the insert's employee already has demographics."""
    known = demographics.select("employee_id").distinct().withColumn("_known", F.lit(True))
    return inserts.join(known, "employee_id", "left").withColumn(
        "already_present", F.coalesce(F.col("_known"), F.lit(False))
    ).drop("_known")


def run_insert_stream(
    spark: SparkSession,
    source_dir: str,
    demographics: DataFrame,
    base: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every insert file available now into ``base/inserts``."""
    reader = spark.readStream.schema(SALARY_INSERTS_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    flagged = flag_known_ids(reader.parquet(source_dir), demographics)
    query = (
        flagged.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{base}/inserts")
    )
    query.awaitTermination()


def streamed_inserts(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/inserts")


def added_pay_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every streamed pay row, in the salary table's columns."""
    return streamed_inserts(spark, base).select(*[f.name for f in SALARY_SCHEMA.fields])


def added_demographics(spark: SparkSession, base: str) -> DataFrame:
    """One new demographics row per new employee id, from its earliest insert."""
    new = streamed_inserts(spark, base).where(~F.col("already_present"))
    first = F.min(F.struct("inserted_at", "first_name", "last_name")).alias("_first")
    return new.groupBy("employee_id").agg(first).select(
        "employee_id",
        F.col("_first.first_name").alias("first_name"),
        F.col("_first.last_name").alias("last_name"),
        F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("date").alias("birth_date"),
    )


def present_ids_report(spark: SparkSession, base: str) -> DataFrame:
    """Streamed rows whose employee id already had demographics."""
    return streamed_inserts(spark, base).where(F.col("already_present")).drop("already_present")


def publish_tables(
    spark: SparkSession,
    salary_path: str,
    demographics_path: str,
    base: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[VersionedTable, VersionedTable]:
    """Append the streamed rows to both tables, and publish the report of ids already present.

    The paths hold the tables as they were before the load into ``base``; their files
    are read where they lie, and only new rows are written.  ``finish``, if given, may
    change any demographics row, so that table is then written whole, once.  Returns
    the salary and the demographics table.
    """
    pay = VersionedTable(spark, f"{base}/employee_salary", SALARY_SCHEMA)
    people = VersionedTable(spark, f"{base}/employee_demographics", DEMOGRAPHICS_SCHEMA)
    pay.adopt(salary_path)
    pay.append(added_pay_rows(spark, base), load="salary_inserts")
    added = added_demographics(spark, base)
    if finish is None:
        people.adopt(demographics_path)
        people.append(added, load="salary_inserts")
    else:
        before = spark.read.schema(DEMOGRAPHICS_SCHEMA).parquet(demographics_path)
        people.publish(finish(before.unionByName(added)), note="new employees")
    VersionedTable(spark, f"{base}/present_ids").publish(present_ids_report(spark, base))
    return pay, people

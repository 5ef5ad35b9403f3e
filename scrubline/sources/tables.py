"""Reading input tables with declared schemas.

Tables are Parquet files named ``<name>.parquet`` inside a data folder.  Raw
feeds are read with their declared schema rather than an inferred one, so a
feed whose file drifted (a renamed or retyped column) fails at read time
instead of silently changing meaning downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# How CSV feeds write times.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Stands for a missing field while CSV is read: Unicode reserves it, so no text holds it.
_NO_TEXT = "\uffff"

S = T.StringType()
I = T.IntegerType()
L = T.LongType()

# Older layoff feed: counts and funds typed, fraction and date still text.
FEED_A_SCHEMA = T.StructType(
    [
        T.StructField("company", S),
        T.StructField("location", S),
        T.StructField("industry", S),
        T.StructField("total_laid_off", I),
        T.StructField("percentage_laid_off", S),
        T.StructField("date", S),
        T.StructField("stage", S),
        T.StructField("country", S),
        T.StructField("funds_raised_millions", I),
    ]
)

# Newer layoff feed: all text, columns in another order, three extra columns.
FEED_B_SCHEMA = T.StructType(
    [
        T.StructField("date_added", T.TimestampNTZType()),
        T.StructField("source", S),
        T.StructField("company", S),
        T.StructField("country", S),
        T.StructField("location", S),
        T.StructField("industry", S),
        T.StructField("stage", S),
        T.StructField("total_laid_off", S),
        T.StructField("percentage_laid_off", S),
        T.StructField("date", S),
        T.StructField("funds_raised_millions", S),
        T.StructField("notes", S),
    ]
)

# The cleaned layoff table.
CLEAN_LAYOFF_SCHEMA = T.StructType(
    [
        T.StructField("company", S),
        T.StructField("location", S),
        T.StructField("industry", S),
        T.StructField("total_laid_off", I),
        T.StructField("percentage_laid_off", T.DecimalType(5, 4)),
        T.StructField("date", T.DateType()),
        T.StructField("stage", S),
        T.StructField("country", S),
        T.StructField("funds_raised_millions", I),
    ]
)

# Hand-entered corrections of published events; measures and dates are text.
CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", L),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("company", S),
        T.StructField("location", S),
        T.StructField("date", S),
        T.StructField("withdrawn", T.BooleanType()),
        T.StructField("total_laid_off", S),
        T.StructField("percentage_laid_off", S),
    ]
)

RECODE_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", I),
        T.StructField("priority", I),
        T.StructField("target_column", S),
        T.StructField("match_column", S),
        T.StructField("match_kind", S),
        T.StructField("match_value", S),
        T.StructField("new_value", S),
    ]
)

ENTITY_OVERRIDES_SCHEMA = T.StructType(
    [
        T.StructField("company", S),
        T.StructField("column_name", S),
        T.StructField("new_value", S),
    ]
)

DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", L),
        T.StructField("first_name", S),
        T.StructField("last_name", S),
        T.StructField("age", I),
        T.StructField("gender", S),
        T.StructField("birth_date", T.DateType()),
    ]
)

SALARY_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", L),
        T.StructField("first_name", S),
        T.StructField("last_name", S),
        T.StructField("occupation", S),
        T.StructField("salary", I),
        T.StructField("dept_id", I),
    ]
)

SALARY_INSERTS_SCHEMA = T.StructType(
    SALARY_SCHEMA.fields + [T.StructField("inserted_at", T.TimestampNTZType())]
)

DEMOGRAPHIC_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", L),
        T.StructField("age", I),
        T.StructField("birth_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [T.StructField("department_id", I), T.StructField("department_name", S)]
)

DECLARED = {
    "layoff_feed_a": FEED_A_SCHEMA,
    "layoff_feed_b": FEED_B_SCHEMA,
    "layoff_corrections": CORRECTIONS_SCHEMA,
    "recode_rules": RECODE_RULES_SCHEMA,
    "entity_overrides": ENTITY_OVERRIDES_SCHEMA,
    "employee_demographics": DEMOGRAPHICS_SCHEMA,
    "employee_salary": SALARY_SCHEMA,
    "salary_inserts": SALARY_INSERTS_SCHEMA,
    "demographic_updates": DEMOGRAPHIC_UPDATES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Where a file stream finds table ``name``, whether it is one file or a folder of files.

    Spark streams files from a folder or a pattern, not from the path of one file, so this is
    a pattern that only the table matches.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema if known."""
    reader = spark.read
    schema = DECLARED.get(name) if declared else None
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType, null_token: str | None = None) -> DataFrame:
    """Read a raw CSV feed whose header names the columns of ``schema``.

    An unquoted empty field is NULL and a quoted one is empty text; the text
    ``null_token``, if given, is NULL as well.  Everything else comes back
    character for character, line breaks inside quotes included; a quotation
    mark inside a field is doubled.  As fields may hold line breaks, each file is
    read by one task: deliver a large feed as many files.  A file with another
    header or a row that does not fit fails the read.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("nullValue", _NO_TEXT if null_token is None else null_token)
        .option("emptyValue", "")
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )

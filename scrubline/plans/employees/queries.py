"""Queries over the employee database as functions of ``(spark, data_dir)``.

Tables: ``employee_demographics`` (one row per employee), ``employee_salary``
(pay rows, may repeat) and ``departments``.  Genders, occupations and names
compare ignoring case and accents; a group is labelled with its least spelling
and NULL is a group of its own.  Means of integers are exact decimals rounded
half away from zero to four places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.numbers import exact_mean
from scrubline.functions.text import (
    byte_length,
    ci,
    ci_contains,
    ci_equals,
    ci_locate,
    replace_literal,
)
from scrubline.operators.analytics import global_positions, group_values, running_total
from scrubline.operators.dedupe import distinct_rows
from scrubline.operators.keys import collated_label_groups
from scrubline.session import cut_lineage
from scrubline.sources.tables import read_table, stream_path, table_path

DEM = "employee_demographics"
SAL = "employee_salary"
DEPT = "departments"


def _dem(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEM)


def _sal(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SAL)


def _dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEPT)


def joined_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of demographics and pay rows on employee id (one row per pair)."""
    dem = _dem(spark, data_dir)
    sal = _sal(spark, data_dir)
    return dem.join(sal.select("employee_id", "occupation", "salary", "dept_id"), "employee_id")


# -- filters, sorts and projections -------------------------------------------------


def salary_at_least(spark: SparkSession, data_dir: str, threshold: int = 50_000) -> DataFrame:
    """Saved report: pay rows with a salary of at least ``threshold``."""
    return _sal(spark, data_dir).where(F.col("salary") >= threshold)


def salary_at_least_50k(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_at_least(spark, data_dir, 50_000)


def demographics_nested_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not female, and born after 1985-01-01 or with an id below 10 (three-valued logic)."""
    dem = _dem(spark, data_dir)
    not_female = ~ci_equals("gender", "Female")
    return dem.where(not_female & ((F.col("birth_date") > F.lit("1985-01-01").cast("date")) | (F.col("employee_id") < 10)))


def birth_year_prefix(spark: SparkSession, data_dir: str, year: int = 1989) -> DataFrame:
    """Employees whose written birth date starts with ``year``.

    Expressed as a date range so the filter reaches the Parquet scan.
    """
    dem = _dem(spark, data_dir)
    lo = F.lit(f"{year:04d}-01-01").cast("date")
    hi = F.lit(f"{year:04d}-12-31").cast("date")
    return dem.where(F.col("birth_date").between(lo, hi))


def demographics_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dem(spark, data_dir).select(
        "employee_id", "first_name", "last_name", "birth_date", "age", (F.col("age") + F.lit(10)).alias("10_years_older")
    )


def third_oldest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest first (NULL ages last, ties by id): skip two rows, take one."""
    dem = _dem(spark, data_dir)
    return dem.orderBy(F.col("age").desc_nulls_last(), F.col("employee_id").asc()).offset(2).limit(1)


def demographics_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with its place in the order gender, oldest first, id."""
    dem = _dem(spark, data_dir)
    order = [ci("gender").asc_nulls_first(), F.col("age").desc_nulls_last(), F.col("employee_id").asc()]
    return global_positions(dem, order, "sort_position").select(*dem.columns, F.col("sort_position").cast("long"))


def distinct_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    return collated_label_groups(_dem(spark, data_dir).select("gender"), ["gender"], [])


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band per employee; the first matching band wins (50 is 'Old')."""
    age = F.col("age")
    band = (
        F.when(age <= 30, F.lit("Young"))
        .when(age.between(31, 50), F.lit("Old"))
        .when(age >= 50, F.lit("On Death's Door"))
    )
    return _dem(spark, data_dir).select("employee_id", "first_name", "last_name", band.alias("age_range"))


def name_string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte length, upper case, slices, replace, locate and concatenation of names."""
    dem = _dem(spark, data_dir)
    first = F.col("first_name")
    return dem.select(
        "employee_id",
        "first_name",
        byte_length(first).alias("name_bytes"),
        F.upper(first).alias("upper_name"),
        F.left(first, F.lit(4)).alias("left4"),
        F.right(first, F.lit(4)).alias("right4"),
        F.substring(first, 3, 2).alias("mid2"),
        F.date_format("birth_date", "MM").alias("birth_month"),
        replace_literal(first, "a", "z").alias("replaced"),
        ci_locate("An", first).alias("pos_an"),
        F.concat(first, F.lit(" "), F.col("last_name")).alias("full_name"),
    )


# -- aggregates -------------------------------------------------------------------------


def _gender_groups(df: DataFrame, *aggs) -> DataFrame:
    return collated_label_groups(df, ["gender"], list(aggs))


def gender_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    dem = _dem(spark, data_dir)
    return _gender_groups(
        dem,
        exact_mean("age").alias("avg_age"),
        F.max("age").alias("max_age"),
        F.min("age").alias("min_age"),
        F.count("age").alias("count_age"),
    )


def gender_avg_age_having(spark: SparkSession, data_dir: str, above: int = 40) -> DataFrame:
    """Gender groups whose exact mean age is strictly above ``above``."""
    dem = _dem(spark, data_dir)
    g = _gender_groups(
        dem,
        exact_mean("age").alias("avg_age"),
        F.sum("age").alias("_sum"),
        F.count("age").alias("_n"),
    )
    return g.where((F.col("_n") > 0) & (F.col("_sum") > F.lit(above) * F.col("_n"))).select("gender", "avg_age")


def manager_avg_salary(spark: SparkSession, data_dir: str, above: int = 75_000) -> DataFrame:
    """Occupations containing 'manager' whose exact mean salary is above ``above``."""
    sal = _sal(spark, data_dir).where(ci_contains("occupation", "manager"))
    g = collated_label_groups(
        sal,
        ["occupation"],
        [exact_mean("salary").alias("avg_salary"), F.sum("salary").alias("_sum"), F.count("salary").alias("_n")],
    )
    return g.where((F.col("_n") > 0) & (F.col("_sum") > F.lit(above) * F.col("_n"))).select("occupation", "avg_salary")


def mean_of_group_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean over gender groups of each group's maximum age."""
    maxima = _gender_groups(_dem(spark, data_dir), F.max("age").alias("max_age"))
    return maxima.agg(exact_mean("max_age").alias("avg_max_age"))


def gender_salary_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gender_groups(joined_pay(spark, data_dir), exact_mean("salary").alias("avg_salary"))


def mean_of_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean over gender groups of each group's exact mean salary."""
    exact = F.sum(F.col("salary").cast("decimal(20,0)")) / F.count("salary").cast("decimal(20,0)")
    means = _gender_groups(joined_pay(spark, data_dir), exact.alias("_mean"))
    return means.agg(F.avg("_mean").cast("double").alias("avg_of_avg_sal"))


def cte_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gender salary statistics; output names are given positionally."""
    stats = _gender_groups(
        joined_pay(spark, data_dir),
        exact_mean("salary").alias("a"),
        F.max("salary").alias("b"),
        F.min("salary").alias("c"),
        F.count("salary").alias("d"),
    )
    return stats.toDF("gender", "avg_sal", "max_sal", "min_sal", "count_sal")


def salary_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay row beside the overall mean salary (a scalar subquery)."""
    sal = _sal(spark, data_dir)
    mean = sal.agg(exact_mean("salary")).scalar()
    return sal.select("first_name", "salary", mean.alias("avg_salary"))


# -- joins and unions --------------------------------------------------------------------


def employee_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    dem = _dem(spark, data_dir)
    sal = _sal(spark, data_dir)
    return dem.join(sal, dem["employee_id"] == sal["employee_id"]).select(
        dem["employee_id"], dem["age"], sal["occupation"]
    )


def employee_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay row with its demographics (dem_ columns) or NULLs."""
    return pay_with_demographics(_sal(spark, data_dir), _dem(spark, data_dir))


def pay_with_demographics(sal: DataFrame, dem: DataFrame) -> DataFrame:
    """Every row of ``sal`` (columns ``sal_``) beside its employee's row of ``dem`` (``dem_``), if any."""
    d = dem.select(*[F.col(c).alias(f"dem_{c}") for c in dem.columns])
    s = sal.select(*[F.col(c).alias(f"sal_{c}") for c in sal.columns])
    return d.join(s, d["dem_employee_id"] == s["sal_employee_id"], "right")


def salary_next_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of pay rows whose employee ids differ by exactly one (an equi-join on id + 1)."""
    sal = _sal(spark, data_dir)
    a = sal.select(
        F.col("employee_id").alias("emp_santa"),
        F.col("first_name").alias("first_name_santa"),
        F.col("last_name").alias("last_name_santa"),
        (F.col("employee_id") + F.lit(1)).alias("_next"),
    )
    b = sal.select(F.col("employee_id").alias("emp_id"), "first_name", "last_name")
    return a.join(b, a["_next"] == b["emp_id"]).drop("_next")


def employee_department_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics, pay row and department name for employees in all three tables."""
    dem = _dem(spark, data_dir)
    sal = _sal(spark, data_dir).select("employee_id", "occupation", "salary", "dept_id")
    dept = _dept(spark, data_dir)
    return dem.join(sal, "employee_id").join(dept, F.col("dept_id") == F.col("department_id")).select(
        *dem.columns, "occupation", "salary", "dept_id", "department_name"
    )


def names_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    dem = _dem(spark, data_dir).select("first_name", "last_name")
    sal = _sal(spark, data_dir).select("first_name", "last_name")
    return dem.unionAll(sal)


def labelled_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older men, older women and highly paid employees; distinct labelled names."""
    dem = _dem(spark, data_dir)
    sal = _sal(spark, data_dir)
    men = dem.where((F.col("age") > 40) & ci_equals("gender", "Male")).select("first_name", "last_name", F.lit("Old Man").alias("label"))
    women = dem.where((F.col("age") > 40) & ci_equals("gender", "Female")).select("first_name", "last_name", F.lit("Old Lady").alias("label"))
    paid = sal.where(F.col("salary") > 70_000).select("first_name", "last_name", F.lit("highly paid employee").alias("label"))
    return distinct_rows(men.unionAll(women).unionAll(paid))


def raise_and_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered raise (none at exactly 50,000) and a Finance bonus, as exact decimals."""
    sal = _sal(spark, data_dir)
    dept = _dept(spark, data_dir)
    joined = sal.join(dept, sal["dept_id"] == dept["department_id"], "left")
    pay = F.col("salary").cast("decimal(10,0)")
    new_salary = F.when(F.col("salary") < 50_000, pay * F.lit(Decimal("1.05"))).when(
        F.col("salary") > 50_000, pay * F.lit(Decimal("1.07"))
    )
    bonus = F.when(ci_equals("department_name", "Finance"), pay * F.lit(Decimal("0.10")))
    return joined.select(
        "first_name",
        "last_name",
        "salary",
        "department_name",
        new_salary.cast("decimal(13,2)").alias("new_salary"),
        bonus.cast("decimal(13,2)").alias("bonus"),
    )


def dept_members_in(spark: SparkSession, data_dir: str, dept_id: int = 1) -> DataFrame:
    """Demographics of employees with a pay row in ``dept_id`` (a semi-join)."""
    dem = _dem(spark, data_dir)
    members = _sal(spark, data_dir).where(F.col("dept_id") == dept_id).select("employee_id")
    return dem.join(members, "employee_id", "left_semi")


def cte_joined_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    dem = _dem(spark, data_dir).where(F.col("birth_date") > F.lit("1985-01-01").cast("date"))
    sal = _sal(spark, data_dir).where(F.col("salary") > 50_000)
    return dem.join(sal, "employee_id").select("employee_id", "gender", "birth_date", "salary")


# -- per-gender values on every row --------------------------------------------------------


def _pay_by_gender(spark: SparkSession, data_dir: str, **values: Column) -> DataFrame:
    """Joined pay rows, each with its gender's label and further values of the gender.

    The join is written once, as the rows and their groups both read it.
    """
    pay = cut_lineage(joined_pay(spark, data_dir))
    return group_values(pay, ["gender"], {"gender": F.min("gender"), **values})


def window_gender_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _pay_by_gender(spark, data_dir, avg_gender_salary=exact_mean("salary"))
    return j.select("first_name", "last_name", "gender", "salary", "avg_gender_salary")


def window_gender_salary_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _pay_by_gender(spark, data_dir, sum_gender_salary=F.sum("salary"))
    return j.select("first_name", "last_name", "gender", "salary", "sum_gender_salary")


def running_salary_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running salary total per gender group in employee id order."""
    j = _pay_by_gender(spark, data_dir)
    j = running_total(j, "salary", "employee_id", ["gender"], "rolling_total")
    return j.select("employee_id", "first_name", "last_name", "gender", "salary", "rolling_total")


def global_running_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running salary total over all joined rows in employee id order."""
    j = _pay_by_gender(spark, data_dir)
    j = running_total(j, "salary", "employee_id", [], "rolling_total")
    return j.select("employee_id", "first_name", "last_name", "gender", "salary", "rolling_total")


def salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number, rank and dense rank of salary within each gender group."""
    from scrubline.operators.ranking import ranks_within

    j = _pay_by_gender(spark, data_dir)
    return ranks_within(j, ["gender"], "salary", "employee_id").select(
        "employee_id", "first_name", "last_name", "gender", "salary", "row_num", "rank_num", "dense_rank_num"
    )


# -- saved and parameterised reports -----------------------------------------------------


def salary_snapshot(spark: SparkSession, data_dir: str, threshold: int = 50_000, view: str = "salary_snapshot_50k") -> DataFrame:
    """Materialise pay rows at or above ``threshold`` once; later reads reuse them."""
    snap = cut_lineage(_sal(spark, data_dir).where(F.col("salary") >= threshold))
    snap.createOrReplaceTempView(view)
    return snap


def salary_snapshot_50k(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_snapshot(spark, data_dir, 50_000)


def multi_threshold_report(spark: SparkSession, data_dir: str, thresholds=(50_000, 10_000)) -> DataFrame:
    """Several result sets in one call, tagged 1, 2, ... in threshold order."""
    sal = _sal(spark, data_dir)
    parts = [
        sal.where(F.col("salary") >= t).select(F.lit(i).cast("int").alias("result_set"), *sal.columns)
        for i, t in enumerate(thresholds, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


SALARY_LOOKUP_SQL = "SELECT first_name, last_name, salary FROM {pay} WHERE employee_id = :p_id"


def salary_lookup(spark: SparkSession, data_dir: str, p_id: int) -> DataFrame:
    """Name and salary of the pay rows of employee ``p_id`` (a bound parameter)."""
    return spark.sql(SALARY_LOOKUP_SQL, args={"p_id": int(p_id)}, pay=_sal(spark, data_dir))


def salary_lookup_of_first_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup for the lowest employee id that has a pay row."""
    first_id = _sal(spark, data_dir).agg(F.min("employee_id")).first()[0]
    return salary_lookup(spark, data_dir, first_id)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared constraints, one row per rule (zeros listed)."""
    from scrubline.operators.constraints import Rule, count_violations

    rules = [
        Rule(DEM, "not_null", "employee_id"),
        Rule(SAL, "not_null", "employee_id"),
        Rule(SAL, "not_null", "first_name"),
        Rule(SAL, "not_null", "last_name"),
        Rule(DEPT, "not_null", "department_id"),
        Rule(DEPT, "not_null", "department_name"),
        Rule(DEM, "unique", "employee_id"),
        Rule(DEPT, "unique", "department_id"),
        Rule(DEM, "max_length", "first_name", 50),
        Rule(DEM, "max_length", "last_name", 50),
        Rule(DEM, "max_length", "gender", 10),
        Rule(SAL, "max_length", "first_name", 50),
        Rule(SAL, "max_length", "last_name", 50),
        Rule(SAL, "max_length", "occupation", 50),
        Rule(DEPT, "max_length", "department_name", 50),
    ]
    tables = {DEM: _dem(spark, data_dir), SAL: _sal(spark, data_dir), DEPT: _dept(spark, data_dir)}
    return count_violations(tables, rules)


def trigger_propagate_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed pay rows and new employees to their tables; return the employees added."""
    from scrubline.session import new_run_path
    from scrubline.streaming.salary_inserts import added_demographics, publish_tables, run_insert_stream

    base = new_run_path(spark, "salary_inserts")
    run_insert_stream(spark, stream_path(data_dir, "salary_inserts"), _dem(spark, data_dir), base, glob="*")
    publish_tables(spark, table_path(data_dir, "employee_salary"), table_path(data_dir, "employee_demographics"), base)
    return added_demographics(spark, base)


def salary_inserts_present_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed pay rows whose employee already had demographics (reported, not added)."""
    from scrubline.session import new_run_path
    from scrubline.streaming.salary_inserts import present_ids_report, run_insert_stream

    base = new_run_path(spark, "salary_inserts")
    run_insert_stream(spark, stream_path(data_dir, "salary_inserts"), _dem(spark, data_dir), base, glob="*")
    return present_ids_report(spark, base)

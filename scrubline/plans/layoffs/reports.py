"""Exploratory reports over the cleaned layoff table.

Each report is a function of the cleaned table.  Text groups compare ignoring
case and accents and are labelled with their least spelling; NULL is a group of
its own.  Sums of INT counts are BIGINT and are NULL when every value in a
group is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from scrubline.functions.dates import year_month
from scrubline.functions.text import FOLDED, ci
from scrubline.operators.keys import collated_label_groups


def peaks(df: DataFrame) -> DataFrame:
    """Largest count and largest fraction, each taken on its own."""
    return df.agg(
        F.max("total_laid_off").alias("max_total_laid_off"),
        F.max("percentage_laid_off").alias("max_percentage_laid_off"),
    )


def date_range(df: DataFrame) -> DataFrame:
    """Earliest and latest non-NULL date."""
    return df.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def total_by(df: DataFrame, *by: str, collation: str | None = FOLDED) -> DataFrame:
    """Total laid off per group of ``by`` (largest first for presentation)."""
    out = collated_label_groups(df, by, [F.sum("total_laid_off").alias("total_letgo")], collation)
    return out.orderBy(F.col("total_letgo").desc_nulls_last())


def total_by_industry(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    return total_by(df, "industry", collation=collation)


def total_by_country_industry(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    return total_by(df, "country", "industry", collation=collation)


def total_by_stage(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    return total_by(df, "stage", collation=collation)


def exact_mean_rounded(col: str, scale: int, out_type: str):
    """Unweighted mean of a decimal column, computed exactly, rounded half away from zero."""
    total = F.sum(col)
    count = F.count(col).cast("decimal(20,0)")
    return F.round(total / count, scale).cast(out_type)


def avg_fraction_by_stage(df: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """Plain mean fraction per stage, to two decimals."""
    agg = exact_mean_rounded("percentage_laid_off", 2, "decimal(6,2)").alias("percent_letgo")
    out = collated_label_groups(df, ["stage"], [agg], collation)
    return out.orderBy(F.col("percent_letgo").desc_nulls_last())


def monthly_total(df: DataFrame) -> DataFrame:
    """Total per calendar month ``yyyy-MM``; months without dated rows are absent."""
    return (
        df.where(F.col("date").isNotNull())
        .groupBy(year_month("date").alias("month"))
        .agg(F.sum("total_laid_off").alias("total_layoffs"))
    )


def cumulative_monthly(df: DataFrame) -> DataFrame:
    """Running total of the monthly totals in month order.

    The window runs over the monthly table (one row per calendar month), which
    stays tiny however many rows the cleaned table has.
    """
    months = monthly_total(df)
    w = W.orderBy("month").rowsBetween(W.unboundedPreceding, W.currentRow)
    return months.select("month", F.sum("total_layoffs").over(w).alias("total_mom"))


def company_year_total(df: DataFrame, collation: str | None = FOLDED, with_industry: bool = False) -> DataFrame:
    """Total per company and calendar year, keeping the NULL year."""
    aggs = [F.sum("total_laid_off").alias("total_letgo")]
    if with_industry:
        aggs.append(F.min("industry").alias("industry"))
    return (
        df.groupBy(ci("company", collation).alias("_ck"), F.year("date").alias("years"))
        .agg(F.min("company").alias("company"), *aggs)
        .withColumn("company", F.min("company").over(W.partitionBy("_ck")))  # one label in all years
        .select("company", *(["industry"] if with_industry else []), F.col("years").cast("int"), "total_letgo")
    )


def top_companies_per_year(df: DataFrame, k: int = 5, collation: str | None = FOLDED) -> DataFrame:
    """Companies dense-ranked 1..k by total within each year; ties share a rank.

    The industry shown is the least non-NULL industry of the company's rows in
    that year; it never splits a company's total.  Filtering on the rank lets
    Spark keep only the top candidates of each year before the shuffle.
    """
    totals = company_year_total(df, collation, with_industry=True).where(F.col("years").isNotNull())
    w = W.partitionBy("years").orderBy(F.col("total_letgo").desc_nulls_last())
    ranked = totals.withColumn("ranking", F.dense_rank().over(w))
    return ranked.where(F.col("ranking") <= k).select(
        "company", "industry", "years", "total_letgo", F.col("ranking").cast("int")
    )


def completeness_profile(df: DataFrame) -> DataFrame:
    """Row count, non-NULL counts of key columns and the date range, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("records"),
        F.count("company").alias("companies"),
        F.count("stage").alias("non_null_stages"),
        F.count("location").alias("locations"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count("total_laid_off").alias("non_null_layoffs"),
        F.count("funds_raised_millions").alias("non_null_funds"),
    )


# Reports that group by text, and take the collation to compare it.
BY_TEXT = {total_by_industry, total_by_country_industry, total_by_stage, avg_fraction_by_stage, company_year_total, top_companies_per_year}

REPORTS = {
    "report_peaks": peaks,
    "report_date_range": date_range,
    "report_total_by_industry": total_by_industry,
    "report_total_by_country_industry": total_by_country_industry,
    "report_total_by_stage": total_by_stage,
    "report_avg_fraction_by_stage": avg_fraction_by_stage,
    "report_monthly_total": monthly_total,
    "report_cumulative_monthly": cumulative_monthly,
    "report_company_year_total": company_year_total,
    "report_top_companies_per_year": top_companies_per_year,
}

"""How the newer feed grows, from stored monthly profiles that can be combined.

A month's profile holds its number of rows and two sketches: one of the different
companies, one of the distribution of counts.  Profiles of two loads, or of many
months, combine into that of all their rows without reading these again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scrubline.functions.dates import year_month
from scrubline.functions.numbers import parse_int_text
from scrubline.functions.text import FOLDED, ci, trim_spaces

# Sizes of the sketches: numbers of companies are off by 0.8 % as a standard error, and
# ranks of counts by under 0.5 %.
COMPANY_BITS, COUNT_SIZE = 14, 800


def monthly_profiles(feed: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """One profile for each month in which rows of the newer feed were added."""
    company = ci(trim_spaces("company"), collation)
    return feed.groupBy(year_month("date_added").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg(company, F.lit(COMPANY_BITS)).alias("companies"),
        F.kll_sketch_agg_bigint(parse_int_text("total_laid_off").cast("long"), F.lit(COUNT_SIZE)).alias("counts"),
    )


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """One profile for each month, from those of several loads."""
    sketches = [F.hll_union_agg("companies").alias("companies"), F.kll_merge_agg_bigint("counts").alias("counts")]
    return profiles.groupBy("month").agg(F.sum("n_rows").alias("n_rows"), *sketches)


def running_profile(profiles: DataFrame) -> DataFrame:
    """Rows, companies and median count up to and including each month.

    The window runs over one row per calendar month, however large the feed is.
    """
    so_far = W.orderBy("month").rowsBetween(W.unboundedPreceding, W.currentRow)
    counts = F.kll_merge_agg_bigint("counts").over(so_far)
    running = profiles.select(
        "month",
        F.sum("n_rows").over(so_far).alias("rows_so_far"),
        F.hll_sketch_estimate(F.hll_union_agg("companies").over(so_far)).alias("companies_so_far"),
        counts.alias("counts"),
    )
    median = F.when(F.kll_sketch_get_n_bigint("counts") > 0, F.kll_sketch_get_quantile_bigint("counts", F.lit(0.5)))
    return running.select("month", "rows_so_far", "companies_so_far", median.cast("int").alias("median_so_far"))

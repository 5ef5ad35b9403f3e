"""Tables that grow with the feed: live totals, monthly profiles, buckets and side tables.

All reports of layoffs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from scrubline.operators.fill import fill_from_peers
from scrubline.plans.layoffs import queries as L
from scrubline.plans.layoffs.growth import merged_profiles, monthly_profiles, running_profile
from scrubline.plans.layoffs.queries import side_table
from scrubline.sources.layout import write_bucketed
from scrubline.sources.tables import DECLARED, FEED_B_SCHEMA
from scrubline.streaming.monthly_totals import reported_events, stream_monthly_totals, take_in
from tests.conftest import rows
from tests.test_plans import plan_text


def report(day, company, location, date, count):
    values = dict(date_added=dt.datetime(2024, 1, day), company=company, location=location, date=date, total_laid_off=count)
    return tuple(values.get(f.name) for f in FEED_B_SCHEMA.fields)


FIRST = [
    report(1, "Acme ", "Lyon", "1/2/2023", "10"), report(1, "Borel", "Oslo, Non-U.S.", "1/9/2023", None), report(1, "Corvo", None, "1/9/2023", "99"),
]
THEN = [report(3, "ACME", "LYON", "01/02/2023", " 30 "), report(2, "Acme", "Lyon", "1/2/2023", "20"), report(3, "Acme", "Lyon", "1/2/2023", "many")]
LATE = [report(1, "borel", "oslo", "1/9/2023", "5"), report(4, "Acme", "Lyon", "2/2/2023", "")]


def test_live_totals_follow_later_reports(spark, scratch):
    source, base = os.path.join(scratch, "feed"), os.path.join(scratch, "totals")
    states = []
    for reports in (FIRST, THEN, LATE):
        spark.createDataFrame(reports, FEED_B_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        states.append(rows(stream_monthly_totals(spark, source, base)))
    assert states == [[("2023-01", 2, 10)], [("2023-01", 2, 30)], [("2023-01", 2, 35), ("2023-02", 1, None)]]
    assert rows(stream_monthly_totals(spark, source, base)) == states[-1]
    # A batch that comes again after a stop is known by its number.
    take_in(spark, base, reported_events(spark.createDataFrame(LATE, FEED_B_SCHEMA)), 2)
    assert rows(stream_monthly_totals(spark, source, base)) == states[-1]


def test_profiles_of_two_loads_match_one_over_both(spark):
    rng = random.Random(7)
    month = lambda i: dt.datetime(2024, 1 + i % 4, 3)
    reports = [(month(i), f"{rng.choice('éeE')}co {rng.randrange(3000)} ", str(rng.randrange(1, 5000)) if i % 5 else None) for i in range(12_000)]
    feed = spark.createDataFrame(reports, "date_added timestamp_ntz, company string, total_laid_off string")
    loads = [monthly_profiles(feed.where(F.col("total_laid_off").cast("int") % 2 == i)) for i in (0, 1)]
    loads.append(monthly_profiles(feed.where("total_laid_off IS NULL")))
    merged = merged_profiles(loads[0].unionByName(loads[1]).unionByName(loads[2]))
    for got in (running_profile(merged), running_profile(monthly_profiles(feed))):
        for r in got.collect():
            seen = [x for x in reports if f"{x[0]:%Y-%m}" <= r["month"]]
            companies = len({x[1].replace("é", "e").lower() for x in seen})
            counts = [int(x[2]) for x in seen if x[2]]
            assert r["rows_so_far"] == len(seen) and abs(r["companies_so_far"] - companies) <= 0.05 * companies
            assert min(sum(c <= r["median_so_far"] for c in counts), sum(c >= r["median_so_far"] for c in counts)) >= 0.48 * len(counts)


def test_months_without_counts_have_no_median(spark):
    feed = spark.createDataFrame([(dt.datetime(2024, 1, 1), None, "")], "date_added timestamp_ntz, company string, total_laid_off string")
    assert rows(running_profile(monthly_profiles(feed))) == [("2024-01", 1, 0, None)]


def test_fills_on_buckets_do_not_move_the_rows(spark, scratch):
    day = dt.date(2023, 1, 2)
    data = [(f"Firm {i % 40}" if i % 2 else f"FIRM {i % 40}", day + dt.timedelta(i % 3), i if i % 4 else None, "a" if i % 5 else None) for i in range(600)]
    df = spark.createDataFrame(data, "company string, date date, total int, stage string")
    table = write_bucketed(df, "bucketed_layoffs", os.path.join(scratch, "buckets"), "company", "date", 4)
    for column in ("total", "stage"):
        filled = fill_from_peers(table, ["company_key", "date"], [column], collation=None)
        assert "Exchange hashpartitioning" not in plan_text(filled)
        assert rows(filled.drop("company_key")) == rows(fill_from_peers(df, ["company", "date"], [column]))


def test_side_tables_are_found_by_name(spark, scratch):
    feed = [report(1, "Acme", "Lyon", "2/30/2023", "about 50")]
    for name, data in {"layoff_feed_a": [], "layoff_feed_b": feed, "recode_rules": [], "entity_overrides": []}.items():
        spark.createDataFrame(data, DECLARED[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    L.feed_count_retype(spark, scratch)
    L.layoff_parse_values(spark, scratch)
    assert rows(side_table(spark, "count_errors").read(), "company", "raw_total_laid_off") == [("Acme", "about 50")]
    assert rows(side_table(spark, "quarantine").read(), "company", "raw_date") == [("Acme", "2/30/2023")]

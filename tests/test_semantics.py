"""Unit tests of the comparison, parsing and cleaning rules, on small invented rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.dates import parse_date_text
from scrubline.functions.numbers import parse_fraction_text, parse_int_text
from scrubline.functions.text import ci_contains, ci_equals, ci_locate, replace_literal, trim_spaces
from scrubline.operators import clean
from scrubline.operators.dedupe import dedupe_keep_best, distinct_rows, duplicate_positions
from scrubline.operators.fill import fill_from_peers
from scrubline.operators.keys import collated_label_groups, desc
from scrubline.plans.layoffs.pipeline import drop_measureless, fill_measures, fill_stage
from scrubline.sources.tables import FEED_A_SCHEMA, RECODE_RULES_SCHEMA, csv_ingest
from tests.conftest import rows


def test_text_equality_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame(
        [("Düsseldorf",), ("dusseldorf",), ("DÜSSELDORF",), ("Düsseldorf ",), ("Øre",), ("ore",), (None,), (None,)],
        "city string",
    )
    out = rows(distinct_rows(df))
    assert out == sorted([("DÜSSELDORF",), ("Düsseldorf ",), ("ore",), (None,)], key=repr)
    labels = rows(collated_label_groups(df, ["city"], [F.count(F.lit(1)).alias("n")]))
    assert ("DÜSSELDORF", 3) in labels and ("Düsseldorf ", 1) in labels and (None, 2) in labels


def test_functions_that_keep_or_ignore_case(spark):
    df = spark.createDataFrame([("Anna",), ("ANNA",), ("Hannah",), (None,)], "n string")
    got = df.select(
        replace_literal("n", "a", "z").alias("r"),
        ci_locate("An", "n").alias("pos"),
        ci_contains("n", "ANN").alias("has"),
        ci_equals("n", "anna").alias("eq"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Annz", 1, True, True),
        ("ANNA", 1, True, True),
        ("Hznnzh", 2, True, False),
        (None, None, None, None),
    ]


@pytest.mark.parametrize(
    "text,expected",
    [(" 30 ", 30), ("30.0", 30), ("2.5", 3), ("-2.5", -3), ("2.4999999", 2), ("", None), (None, None),
     ("abc", None), ("1,000", None), ("99999999999", None), ("+7", 7), ("\t30", None)],
)
def test_count_text_to_int(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_int_text("t")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [("0.1", "0.1000"), ("0.12345", "0.1235"), ("0.1234499", "0.1234"), ("1", "1.0000"), ("9.99996", None),
     ("", None), (" 0.25 ", "0.2500"), ("x", None)],
)
def test_fraction_text_to_decimal(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_fraction_text("t")).first()[0]
    assert got == (None if expected is None else Decimal(expected))


@pytest.mark.parametrize(
    "text,expected",
    [("3/1/2022", dt.date(2022, 3, 1)), ("03/01/2022", dt.date(2022, 3, 1)), ("2/30/2024", None),
     ("13/05/2023", None), ("1/1/20", None), (" 1/1/2020", None), ("", None), (None, None)],
)
def test_month_day_year_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_date_text("t")).first()[0]
    assert got == expected


def test_trim_removes_spaces_only(spark):
    got = spark.createDataFrame([("  Acme \t",), (" B ",)], "c string").select(trim_spaces("c")).collect()
    assert [r[0] for r in got] == ["Acme \t", "B"]


def test_csv_ingest_keeps_blank_apart_from_null(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w") as fh:
        fh.write('company,industry,total_laid_off\n"Acme","",10\nBorel,NULL,\nCorvo,,5\n')
    schema = T.StructType([T.StructField("company", T.StringType()), T.StructField("industry", T.StringType()),
                           T.StructField("total_laid_off", T.StringType())])
    got = rows(csv_ingest(spark, path, schema, null_token="NULL"))
    assert got == sorted([("Acme", "", "10"), ("Borel", None, None), ("Corvo", None, "5")], key=repr)


def test_csv_text_comes_back_character_for_character(spark, scratch):
    texts = [None, "", "NULL", " 30 ", 'a "quoted", word', '"', "back\\slash\\", "two\nlines\r\nthree\rfour", "Łódź,", "#x", "'"]
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("n,text\n")
        for n, text in enumerate(texts):
            fh.write(f"{n}," + ("" if text is None else '"' + text.replace('"', '""') + '"') + "\n")
    got = csv_ingest(spark, path, T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType())]))
    assert [r["text"] for r in got.orderBy("n").collect()] == texts


def test_align_to_schema_matches_names_ignoring_case(spark):
    src = spark.createDataFrame([("x", " 12 ", "Acme", "n")], "LOCATION string, Total_Laid_Off string, company string, notes string")
    target = T.StructType([T.StructField("company", T.StringType()), T.StructField("location", T.StringType()),
                           T.StructField("total_laid_off", T.IntegerType()), T.StructField("stage", T.StringType())])
    out = clean.align_to_schema(src, target)
    assert out.columns == ["company", "location", "total_laid_off", "stage"]
    assert tuple(out.first()) == ("Acme", "x", 12, None)


def test_align_to_schema_fails_without_shared_columns(spark):
    src = spark.createDataFrame([(1,)], "other int")
    with pytest.raises(ValueError):
        clean.align_to_schema(src, FEED_A_SCHEMA)


def test_dedupe_keeps_best_row_regardless_of_partitioning(spark):
    data = [("Acme", "Austin", 10), ("ACME", "austin", 70), ("acme", "Austin", None), ("Borel", "Oslo", None), ("Borel", "Oslo", None)]
    df = spark.createDataFrame(data, "company string, location string, funds int")
    expected = [("ACME", "austin", 70), ("Borel", "Oslo", None)]
    for parts in (1, 3, 7):
        got = rows(dedupe_keep_best(df.repartition(parts), ["company", "location"], [desc("funds")]))
        assert got == sorted(expected, key=repr)
    # running it on its own output changes nothing
    once = dedupe_keep_best(df, ["company", "location"], [desc("funds")])
    assert rows(dedupe_keep_best(once, ["company", "location"], [desc("funds")])) == rows(once)


def test_duplicate_positions_cover_every_removed_row(spark, monkeypatch):
    import scrubline.operators.dedupe as dedupe

    monkeypatch.setattr(dedupe, "POSITION_CHUNK", 3)
    data = [("Acme", 5)] * 8 + [("acme", 9), ("Borel", 1)]
    df = spark.createDataFrame(data, "company string, funds int")
    removed = duplicate_positions(df, ["company"], [desc("funds")])
    got = rows(removed)
    assert got == sorted([("Acme", 5, i) for i in range(2, 10)], key=repr)
    kept = dedupe_keep_best(df, ["company"], [desc("funds")])
    assert kept.count() + removed.count() == df.count()


def test_fill_from_peers_rules(spark):
    data = [
        ("Acme", dt.date(2023, 1, 1), None),
        ("ACME", dt.date(2023, 1, 1), 10),
        ("acmé", dt.date(2023, 1, 1), 30),
        ("Acme", None, None),
        (None, dt.date(2023, 1, 1), None),
        ("Borel", dt.date(2023, 1, 1), None),
        ("Borel", dt.date(2023, 1, 1), 4),
    ]
    df = spark.createDataFrame(data, "company string, date date, total int")
    got = rows(fill_from_peers(df.repartition(3), ["company", "date"], ["total"]))
    assert ("Acme", dt.date(2023, 1, 1), 30) in got  # greatest donor
    assert ("Acme", None, None) in got  # NULL key is never filled
    assert (None, dt.date(2023, 1, 1), None) in got
    assert ("Borel", dt.date(2023, 1, 1), 4) in got and len(got) == len(data)
    again = fill_from_peers(spark.createDataFrame(got, df.schema), ["company", "date"], ["total"])
    assert rows(again) == got  # idempotent


def test_overrides_replace_values_unless_only_if_null(spark):
    df = spark.createDataFrame([("Lumora AI", "India"), ("LUMORA AI", None), ("Other", "Chile")], "company string, country string")
    fixes = spark.createDataFrame([("lumora ai", "country", "Israel")], "company string, column_name string, new_value string")
    got = rows(clean.apply_overrides(df, fixes, "company", {"country": T.StringType()}))
    assert got == sorted([("Lumora AI", "Israel"), ("LUMORA AI", "Israel"), ("Other", "Chile")], key=repr)
    got = rows(clean.apply_overrides(df, fixes, "company", {"country": T.StringType()}, only_if_null=True))
    assert ("Lumora AI", "India") in got and ("LUMORA AI", "Israel") in got


def test_recode_rules_first_match_wins_and_may_test_other_columns(spark):
    df = spark.createDataFrame([("Tamsin Learning", "Zürchenberg"), ("X", "Zurchen"), ("Y", "Lyon")], "company string, location string")
    rules = spark.createDataFrame(
        [
            (2, 20, "location", "location", "prefix", "Zürch", "Zurchenberg"),
            (1, 10, "location", "company", "equals", "tamsin learning", "Kesselheim"),
            (3, 20, "location", "location", "suffix", "CHEN", "too late"),
            (4, 30, "location", "region", "equals", "Lyon", "no such column"),
        ],
        RECODE_RULES_SCHEMA,
    )
    got = rows(clean.recode_by_rules(df, "location", rules))
    assert got == sorted([("Tamsin Learning", "Kesselheim"), ("X", "Zurchenberg"), ("Y", "Lyon")], key=repr)


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([(61,), (None,), (30,)], "age int")
    assert rows(clean.delete_where(df, F.col("age") >= 60)) == sorted([(None,), (30,)], key=repr)


def test_rows_without_a_complete_key_take_no_part_in_the_fill(spark):
    """However many rows have no company, none of them is aggregated or joined."""
    data = [(None, dt.date(2023, 1, 1), None)] * 500 + [("Acme", dt.date(2023, 1, 1), 5), ("ACME", dt.date(2023, 1, 1), None)]
    df = spark.createDataFrame(data, "company string, date date, total int")
    filled = fill_from_peers(df, ["company", "date"], ["total"])
    assert sorted(r["total"] for r in filled.where("company IS NOT NULL").collect()) == [5, 5]
    assert filled.where("company IS NULL AND total IS NULL").count() == 500
    assert "isnotnull(company" in filled._jdf.queryExecution().optimizedPlan().toString()


def test_final_dedupe_takes_the_least_stage_of_equal_rows(spark):
    from scrubline.plans.layoffs.pipeline import dedupe_final

    data = [("ACME", "X", "Food", 5, None, dt.date(2023, 1, 1), "Series B", "US", 1), ("Acme", "X", "Food", 5, None, dt.date(2023, 1, 1), "Seed", "US", 1)]
    names = "company string, location string, industry string, total_laid_off int, percentage_laid_off decimal(5,4)"
    df = spark.createDataFrame(data, f"{names}, date date, stage string, country string, funds_raised_millions int")
    assert [r["stage"] for r in dedupe_final(df).collect()] == ["Seed"]


def test_a_group_has_one_label_in_all_years_and_pairs(spark):
    from scrubline.plans.layoffs import reports

    data = [("Acme", "FOOD", "US", dt.date(2021, 1, 1), 1), ("ACME", "Food", "France", dt.date(2022, 1, 1), 2), ("ACME", "Food", "US", None, 4)]
    df = spark.createDataFrame(data, "company string, industry string, country string, date date, total_laid_off int")
    assert {r["company"] for r in reports.company_year_total(df).collect()} == {"ACME"}
    assert {r["company"] for r in reports.top_companies_per_year(df).collect()} == {"ACME"}
    assert rows(reports.total_by_country_industry(df)) == [("France", "FOOD", 2), ("US", "FOOD", 5)]


def test_stage_is_filled_from_the_peers_found_for_the_measures(spark):
    df = spark.createDataFrame(
        [
            ("Acme", "2023-01-01", None, None, "Seed"),
            ("ACME", "2023-01-01", 5, None, None),
            ("acme", "2023-01-01", None, "0.5", "Series A"),
            ("Bolt", "2023-01-01", None, None, "Seed"),  # no peer has a measure, so all are dropped
            ("Bolt", "2023-01-01", None, None, None),
            (None, "2023-01-01", 7, None, None),
            ("Cove", None, 7, None, None),
            ("Cove", None, 8, None, "Seed"),
        ],
        "company string, date string, total_laid_off int, percentage_laid_off string, stage string",
    )
    noted = fill_measures(df, later=["stage"])
    assert rows(noted, *df.columns) == rows(fill_measures(df))
    assert rows(fill_stage(drop_measureless(noted))) == rows(fill_stage(drop_measureless(fill_measures(df))))
    assert ("ACME", "2023-01-01", 5, "0.5", "Series A") in rows(fill_stage(drop_measureless(noted)))

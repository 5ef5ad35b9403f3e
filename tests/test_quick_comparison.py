"""Texts of ASCII and accented Latin letters compare quickly, and as under the collation."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scrubline.functions.text import _ACCENTED, FOLDED, LATIN, ci, ci_equals, ci_startswith, quickest_collation
from scrubline.operators.dedupe import distinct_rows
from scrubline.plans.layoffs import incremental, queries
from scrubline.plans.layoffs.pipeline import clean_steps, dedupe_first, read_inputs
from tests.conftest import rows
from tests.test_plans import plan_text


def test_latin_gives_the_classes_of_the_collation(spark):
    plain = [chr(i) for i in range(32, 127)]
    texts = spark.createDataFrame([(a + b,) for a in [*plain, *_ACCENTED, ""] for b in ["", "l", "E ", "'s"]], "t string")
    assert quickest_collation(texts) == LATIN
    classes = texts.agg(*[F.count_distinct(*keys) for keys in ([ci("t", FOLDED)], [ci("t", LATIN)], [ci("t", FOLDED), ci("t", LATIN)])]).first()
    assert len(set(classes)) == 1 and classes[0] > 95
    assert texts.where(ci_startswith("t", "E", FOLDED) != ci_startswith("t", "E", LATIN)).count() == 0
    assert texts.where(ci_equals("t", "É", FOLDED) != ci_equals("t", "É", LATIN)).count() == 0


def test_crossed_letters_and_typographic_marks_compare_quickly(spark):
    # Names made up for the test.
    pairs = [("Łódź Ørsted", "LODZ ORSTED"), ("Đuro’s “Fish”", "duro's \"fish\""), ("Garðar\u00a0AB\u202fX", "Gardar AB X"), ("Łomax", "Tomax")]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert quickest_collation(df) == LATIN
    for collation in (LATIN, FOLDED):
        assert [r[0] for r in df.select(ci("a", collation) == ci("b", collation)).collect()] == [True, True, True, False]


def test_other_characters_are_left_to_the_collation(spark):
    for text in ["Straße", "e\u0301", "a\tb", "Ж"]:
        assert quickest_collation(spark.createDataFrame([("plain",), (None,), (text,)], "t string")) == FOLDED


def test_cleaning_compares_plain_keys(spark, small_dir):
    run = clean_steps(read_inputs(spark, small_dir), upto="layoff_parse_values")
    assert run.collation == LATIN
    assert FOLDED.lower() not in plan_text(dedupe_first(run.steps["layoff_parse_values"], run.collation)).lower()


def test_odd_names_are_cleaned_as_before(spark, small_dir):
    inputs = read_inputs(spark, small_dir)
    # Two spellings of one event, made up for the test.
    made_up = [(name, "Köln", "Retail", 5, "0.5", "1/2/2023", "Seed", "Germany", 1) for name in ("Straße AG", "STRASSE AG")]
    inputs.feed_a = spark.createDataFrame(made_up, inputs.feed_a.schema)
    inputs.feed_b = inputs.feed_b.limit(0)
    run = clean_steps(inputs)
    assert run.collation == FOLDED and run.final.count() == 1


def test_texts_under_one_key_stay_apart(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("AB", "Ç"), ("", None), (None, ""), ("", ""), (None, None), (None, None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    found = distinct_rows(df, LATIN)
    assert rows(found) == rows(distinct_rows(df, FOLDED)) and found.count() == 6
    assert "_texts" in plan_text(found)


def test_refresh_compares_plain_keys(spark, small_dir, monkeypatch):
    used = []
    monkeypatch.setattr(incremental, "clean_layoffs", lambda inputs, collation, *_: used.append(collation))
    monkeypatch.setattr(incremental, "publish_final", lambda *_, **__: None)
    inputs = read_inputs(spark, small_dir)
    incremental.refresh_with_new_rows(spark, SimpleNamespace(read=lambda: None), inputs, inputs.feed_b.limit(1))
    assert used == [LATIN]

"""Column expressions: collation-aware text, number and date parsing."""

from scrubline.functions.dates import parse_date_text, year_month
from scrubline.functions.numbers import (
    exact_mean,
    is_number_text,
    parse_fraction_text,
    parse_int_text,
    round_number_text,
)
from scrubline.functions.text import (
    FOLDED,
    blank_to_null,
    byte_length,
    ci,
    ci_contains,
    ci_endswith,
    ci_equals,
    ci_locate,
    ci_startswith,
    has_odd_characters,
    replace_literal,
    strip_trailing,
    trim_spaces,
)

__all__ = [
    "FOLDED",
    "blank_to_null",
    "byte_length",
    "ci",
    "ci_contains",
    "ci_endswith",
    "ci_equals",
    "ci_locate",
    "ci_startswith",
    "exact_mean",
    "has_odd_characters",
    "is_number_text",
    "parse_date_text",
    "parse_fraction_text",
    "parse_int_text",
    "replace_literal",
    "round_number_text",
    "strip_trailing",
    "trim_spaces",
    "year_month",
]

"""Cleaning operators: each takes a DataFrame and returns a new one.

Rules and corrections are arguments, never hard-coded.  Text equality follows
the collation passed in (case- and accent-insensitive by default).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.dates import ISO_DATE, parse_date_text
from scrubline.functions.numbers import parse_fraction_text, parse_int_text, to_int_value
from scrubline.functions.text import (
    FOLDED,
    blank_to_null,
    ci,
    replace_literal,
    strip_trailing,
    trim_spaces,
)
from scrubline.session import cut_lineage

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


# ---------------------------------------------------------------------------
# Generic row and column edits
# ---------------------------------------------------------------------------


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; other rows keep their values."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def blank_columns_to_null(df: DataFrame, cols: Sequence[str], trim: bool = False) -> DataFrame:
    """Empty text becomes NULL in ``cols``; other text is untouched unless ``trim``."""
    return df.withColumns({c: blank_to_null(c, trim) for c in cols})


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove spaces (U+0020) at both ends of ``cols``."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def drop_if_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``cols`` is not NULL (NaN counts as a value)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def fill_default(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace remaining NULLs with a fixed value per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def strip_marker(df: DataFrame, col: str, marker: str) -> DataFrame:
    """Remove every literal, case-sensitive occurrence of ``marker``."""
    return df.withColumn(col, replace_literal(col, marker, ""))


def strip_trailing_where(df: DataFrame, col: str, ch: str, cond: Column) -> DataFrame:
    """Remove trailing ``ch`` characters from ``col`` on rows where ``cond`` holds."""
    return update_where(df, cond, {col: strip_trailing(col, ch)})


# ---------------------------------------------------------------------------
# Retyping and schema alignment
# ---------------------------------------------------------------------------


def retype_int(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Retype text column ``col`` to INT and report the rows it could not read.

    Spaces at both ends are removed; NULL or empty text gives NULL; a number is
    rounded half away from zero.  Text that is not a number, or out of INT
    range, gives NULL and its row, with the raw text in ``raw_<col>``, is
    returned as the second frame.
    """
    raw = f"raw_{col}"
    parsed = df.withColumn(raw, F.col(col)).withColumn(col, parse_int_text(col))
    bad = parsed.where(
        F.col(raw).isNotNull() & (trim_spaces(raw) != F.lit("")) & F.col(col).isNull()
    )
    return parsed.drop(raw), bad


def shared_columns(base: T.StructType, other: T.StructType) -> list[str]:
    """Names of ``base`` that also occur in ``other`` ignoring case, in base order."""
    others = {f.name.lower() for f in other.fields}
    return [f.name for f in base.fields if f.name.lower() in others]


def align_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Map ``df`` onto ``target``'s columns, by name ignoring case, in target order.

    An integer target takes the source value, parsing text (trimmed, empty is
    NULL, numbers rounded half away from zero).  A text target copies text
    unchanged, blanks included.  Unmatched source columns are dropped and a
    target without a source is all NULL.  Raises ``ValueError`` before any job
    runs when no name is shared.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    if not shared_columns(target, df.schema):
        raise ValueError("no column of the source matches the target schema")
    cols = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, _INTEGRAL):
            value = to_int_value(F.col(src.name), src.dataType)
            cols.append(value.try_cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(src.name).cast(T.StringType()).alias(f.name))
        else:
            cols.append(F.col(src.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def parse_typed_values(
    df: DataFrame,
    fraction_col: str = "percentage_laid_off",
    date_col: str = "date",
    date_format: str = "M/d/yyyy",
) -> tuple[DataFrame, DataFrame]:
    """Parse fraction text to DECIMAL(5,4) and date text to DATE.

    Returns the parsed rows and, separately, the rows whose fraction or date
    text could not be read, with the raw texts in ``raw_<col>``.  Both frames
    come from one projection, so a caller writing them reads the input once.
    """
    frac = parse_fraction_text(fraction_col)
    day = parse_date_text(date_col, date_format)
    raw_f, raw_d = f"raw_{fraction_col}", f"raw_{date_col}"
    staged = df.withColumns({raw_f: F.col(fraction_col), raw_d: F.col(date_col)}).withColumns(
        {fraction_col: frac, date_col: day}
    )
    bad_fraction = (
        F.col(raw_f).isNotNull() & (trim_spaces(raw_f) != F.lit("")) & F.col(fraction_col).isNull()
    )
    bad_date = F.col(raw_d).isNotNull() & F.col(date_col).isNull()
    quarantine = staged.where(bad_fraction | bad_date)
    return staged.drop(raw_f, raw_d), quarantine


# ---------------------------------------------------------------------------
# Rule-driven recoding
# ---------------------------------------------------------------------------


def first_matching_rules(values: DataFrame, rules: DataFrame, collation: str | None = FOLDED) -> DataFrame:
    """The first of the ``rules`` that matches each text: ``column``, ``value`` and ``rule``.

    ``values`` lists different texts with the ``column`` they stand in; ``rule`` is NULL
    for those that none matches.  Spark reads the rules as one sorted array.
    """
    fields = ["priority", "rule_id", "match_column", "match_kind", "match_value", "new_value"]
    in_order = rules.agg(F.sort_array(F.collect_list(F.struct(*fields)))).scalar()
    text = ci("value", collation)

    def matches(rule: Column) -> Column:
        wanted = ci(rule["match_value"], collation)
        hit = (
            F.when(rule["match_kind"] == "prefix", text.startswith(wanted))
            .when(rule["match_kind"] == "suffix", text.endswith(wanted))
            .when(rule["match_kind"] == "equals", text == wanted)
        )
        return (rule["match_column"] == F.col("column")) & F.coalesce(hit, F.lit(False))

    ruled = values.withColumn("_rules", in_order)
    return ruled.select("column", "value", F.get(F.filter("_rules", matches), F.lit(0)).alias("rule"))


def recode_by_rules(
    df: DataFrame,
    col: str,
    rules: DataFrame,
    collation: str | None = FOLDED,
    texts_in: DataFrame | None = None,
) -> DataFrame:
    """Apply a table of ordered rules to ``col``: the first rule that matches sets the value.

    A rule matches when the text column named ``match_column`` begins with, ends
    with or equals ``match_value`` (``match_kind`` ``prefix``, ``suffix`` or
    ``equals``), ignoring case and accents; ``col`` then becomes ``new_value``.
    Rules apply by ``priority``, then ``rule_id``.  Unmatched rows keep their
    value, and a rule of another kind or about a column that ``df`` lacks never
    matches.

    Rules are tried on the different texts of each tested column, not on every row;
    rows then look their texts up.  So ``df`` is read twice, unless ``texts_in`` is a
    table that has all its texts in the same columns and costs less to read.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    # At most one name for each text column comes back.
    tested = sorted(r[0] for r in rules.where(F.col("match_column").isin(texts)).select("match_column").distinct().collect())
    if not tested:
        return df
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in tested]))
    # Texts without a rule are left out only when read back: Spark would move that filter in
    # front of ``distinct`` and try the rules on every row.
    found = cut_lineage(first_matching_rules((df if texts_in is None else texts_in).select(pairs.alias("_p")).select("_p.*").distinct(), rules, collation))
    ruled = df
    for i, c in enumerate(tested):
        rule = found.where((F.col("column") == c) & F.col("rule").isNotNull()).select(F.col("value").alias(f"_t{i}"), F.col("rule").alias(f"_rule{i}"))
        ruled = ruled.join(rule, ruled[c] == rule[f"_t{i}"], "left")
    first = F.array_min(F.array(*[F.col(f"_rule{i}") for i in range(len(tested))]))
    value = F.when(first.isNull(), F.col(col)).otherwise(first["new_value"])
    return ruled.select(*[value.alias(c) if c == col else F.col(c) for c in df.columns])


# ---------------------------------------------------------------------------
# Researched corrections per entity
# ---------------------------------------------------------------------------


def apply_overrides(
    df: DataFrame,
    overrides: DataFrame,
    key: str,
    columns: Mapping[str, T.DataType],
    collation: str | None = FOLDED,
    only_if_null: bool = False,
) -> DataFrame:
    """Apply per-entity corrections from a ``(key, column_name, new_value)`` table.

    Every row whose ``key`` equals an override's key (under ``collation``) gets
    that override's value in ``column_name``, replacing the old value unless
    ``only_if_null``.  Dates are read as ``yyyy-MM-dd``.  The corrections are
    pivoted to one row per key and written, so that Spark joins them by their
    measured size.
    """
    pivot_aggs = []
    for c, dtype in columns.items():
        value = F.when(F.col("column_name") == c, F.col("new_value"))
        if isinstance(dtype, T.DateType):
            value = parse_date_text(value, ISO_DATE)
        else:
            value = value.try_cast(dtype) if not isinstance(dtype, T.StringType) else value
        pivot_aggs.append(F.max(value).alias(f"_fix_{c}"))
    fixes = overrides.where(F.col(key).isNotNull()).groupBy(ci(key, collation).alias("_ok")).agg(*pivot_aggs)
    fixes = cut_lineage(fixes)
    joined = df.join(fixes, ci(df[key], collation) == fixes["_ok"], "left")
    out = {}
    for c in columns:
        fix = F.col(f"_fix_{c}")
        out[c] = F.coalesce(F.col(c), fix) if only_if_null else F.coalesce(fix, F.col(c))
    return joined.withColumns(out).select(*df.columns)

"""Building blocks shared by keyed operators.

* Comparison keys: text columns compare under a collation, other columns by
  value; NULL keys group together.
* Row orders as sortable structs, so "the best row per group" is a ``min``
  aggregate.  Aggregates combine partially on the map side, so a group holding
  a large share of all rows never lands whole in one task, unlike a window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql import types as T

from scrubline.functions.text import FOLDED, ci


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def is_exact(df: DataFrame, name: str) -> bool:
    """Whether values of column ``name`` that group together are the same in every bit."""
    return isinstance(df.schema[name].dataType, (T.IntegralType, T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType, T.BinaryType))


def key_expr(df: DataFrame, name: str, collation: str | None = FOLDED) -> Column:
    """Comparison key of column ``name``: collated if text, else the value."""
    return ci(name, collation) if is_text(df, name) else F.col(name)


def key_exprs(df: DataFrame, names: Iterable[str], collation: str | None = FOLDED, prefix: str = "_k") -> list[Column]:
    return [key_expr(df, n, collation).alias(f"{prefix}{i}") for i, n in enumerate(names)]


@dataclass(frozen=True)
class Order:
    """One sort key: column, direction and where NULL goes."""

    column: str
    descending: bool = False
    nulls_last: bool | None = None

    def nulls_go_last(self) -> bool:
        # Spark's default: NULL first ascending, last descending.
        return self.descending if self.nulls_last is None else self.nulls_last


def asc(column: str, nulls_last: bool = False) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def _negated(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -col.cast("long")
    if isinstance(dtype, T.LongType):
        return -col.cast(T.DecimalType(20, 0))
    if isinstance(dtype, T.DecimalType):
        return -col.cast(T.DecimalType(min(38, dtype.precision + 1), dtype.scale))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return -col
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(col.cast("timestamp"))
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported; column {name}")


def _keyed_fields(df: DataFrame, orders: Sequence[Order]) -> Iterator[tuple[Column, Order | None]]:
    """The fields of ``order_fields``, each with its sort key; flags for NULL have none."""
    for i, o in enumerate(orders):
        col = F.col(o.column)
        # NULL already sorts first inside a struct, so no flag is needed then.
        if o.nulls_go_last():
            yield col.isNull().alias(f"_n{i}"), None
        value = _negated(df, o.column) if o.descending else col
        yield value.alias(f"_v{i}"), o


def order_fields(df: DataFrame, orders: Sequence[Order]) -> list[Column]:
    """Struct fields whose ascending comparison is the order ``orders``.

    Struct comparison is left to right with NULL first, so each key becomes its
    value (negated for descending keys), preceded by a NULL flag where NULL must
    sort last.
    """
    return [field for field, _ in _keyed_fields(df, orders)]


def complete_order(df: DataFrame, orders: Sequence[Order], text_first: bool = True) -> list[Order]:
    """``orders`` extended by every other column ascending, text columns first.

    After the stated keys, ties go to the row least in binary order of its text
    columns left to right, then of the remaining columns; identical rows are
    interchangeable.
    """
    named = {o.column for o in orders}
    rest = [c for c in df.columns if c not in named]
    if text_first:
        rest = [c for c in rest if is_text(df, c)] + [c for c in rest if not is_text(df, c)]
    return list(orders) + [asc(c) for c in rest]


def best_row_struct(df: DataFrame, orders: Sequence[Order]) -> Column:
    """A struct that sorts rows by ``orders`` and holds their columns under their own names.

    A column in ascending order is its own sort key, so only the others are held twice.
    """
    fields: list[Column] = []
    for field, o in _keyed_fields(df, orders):
        fields.append(field.alias(o.column) if o is not None and not o.descending else field)
    return F.struct(*fields, *[F.col(o.column) for o in orders if o.descending])


def collated_label_groups(
    df: DataFrame,
    by: Sequence[str],
    aggs: Sequence[Column],
    collation: str | None = FOLDED,
) -> DataFrame:
    """Group by ``by`` under ``collation`` and label each group.

    Text keys equal ignoring case and accents form one group, labelled with the
    least spelling in binary order; NULL is a group of its own.  Returns the
    labels under the original names followed by ``aggs``.
    """
    keys = key_exprs(df, by, collation)
    label_aggs = [F.min(c).alias(c) for c in by if is_text(df, c)]
    grouped = df.groupBy(*keys).agg(*label_aggs, *aggs)
    if len(by) > 1:
        # A label belongs to the value, not to the pair: the least spelling in all groups that have it.
        grouped = grouped.withColumns({c: F.min(c).over(W.partitionBy(f"_k{i}")) for i, c in enumerate(by) if is_text(df, c)})
    out = []
    for i, c in enumerate(by):
        out.append(F.col(c) if is_text(df, c) else F.col(f"_k{i}").alias(c))
    agg_names = [name for name in grouped.columns if not name.startswith("_k") and name not in by]
    return grouped.select(*out, *[F.col(n) for n in agg_names])


def folded_key_map(df: DataFrame, col: str, collation: str | None = FOLDED) -> DataFrame:
    """Map every distinct spelling of ``col`` to the key of its collation class.

    The key is the least spelling (binary order) among the spellings equal to it
    under ``collation``.  Only distinct spellings are compared with the
    collation, so rows can then be grouped, sorted and joined on a plain
    string: binary hashing and comparison instead of collation per row.
    The map is persisted, so joins choose their strategy from its measured size.
    """
    from scrubline.session import cut_lineage

    spellings = df.select(F.col(col).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    labels = spellings.groupBy(ci("_spelling", collation).alias("_class")).agg(F.min("_spelling").alias("_key"))
    joined = spellings.join(labels, ci(spellings["_spelling"], collation) == labels["_class"])
    return cut_lineage(joined.select(spellings["_spelling"], labels["_key"]))


def add_folded_key(
    df: DataFrame,
    col: str,
    out: str | None = None,
    collation: str | None = FOLDED,
    key_map: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` (default ``<col>__key``): a plain key equal for equal values of ``col``.

    NULL stays NULL.  With ``collation=None`` the key is the value itself.
    ``key_map`` may pass a map already built by :func:`folded_key_map`.
    """
    out = out or f"{col}__key"
    if collation is None:
        return df.withColumn(out, F.col(col))
    mapping = key_map if key_map is not None else folded_key_map(df, col, collation)
    joined = df.join(mapping, df[col] == mapping["_spelling"], "left")
    return joined.select(*[df[c] for c in df.columns], mapping["_key"].alias(out))

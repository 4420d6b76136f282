"""Scalar column expressions used across the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def valid_double(c: Column | str) -> Column:
    """The value as a double, with NaN turned into NULL (NULL stays NULL)."""
    x = F.col(c) if isinstance(c, str) else c
    x = x.cast("double")
    return F.when(~F.isnan(x), x)


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return x.isNull() | F.isnan(x)


def quote_text(c: Column) -> Column:
    """Wrap text in single quotes, escaping inner quotes with a backslash."""
    return F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("\\'")), F.lit("'"))


def recode(c: Column | str, mapping: Mapping[object, str]) -> Column:
    """Replace codes by labels; unmapped codes become their text, NULL stays NULL."""
    x = F.col(c) if isinstance(c, str) else c
    pairs = []
    for code, label in mapping.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), x), x.cast("string"))


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """CASE over ``(condition, label)`` rules; the first true condition wins."""
    expr = None
    for cond, label in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def type_label(dtype: T.DataType) -> str:
    """Contract type of a Spark type: INT, FLOAT, STRING, else the upper-cased type name."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "INT"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "FLOAT"
    if isinstance(dtype, T.StringType):
        return "STRING"
    return dtype.simpleString().upper()


def long_form(df: DataFrame, columns: Iterable[str], value_type: str = "double",
              ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(*ids, feature, value)`` rows, values cast to one type."""
    cols = list(columns)
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return casted.unpivot(list(ids), cols, "feature", "value")


def names_frame(spark, names: Sequence[str], column: str = "feature", with_order: bool = False) -> DataFrame:
    """A small frame of the given names (a parameter list, not data)."""
    if with_order:
        return spark.createDataFrame([(n, i) for i, n in enumerate(names)],
                                     f"{column} string, ordinal int")
    return spark.createDataFrame([(n,) for n in names], f"{column} string")


def array_sum(a: Column) -> Column:
    """Sum of a numeric array, NULL when any element is NULL."""
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v)

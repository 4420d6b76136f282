"""Header CSV readers: with inferred column types, or bound to a contract schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _text_frame(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("nullValue", "").option("mode", "FAILFAST").csv(path))


def infer_column_types(text: DataFrame) -> dict[str, str]:
    """Per column: bigint if every non-empty field is an integer, else double if every one is a
    number (NaN included), else string.  Date-like text stays string.  One aggregate pass."""
    aggs = []
    for c in text.columns:
        x = F.col(f"`{c}`")
        present = x.isNotNull()
        is_int = x.rlike(INTEGER_TEXT) & x.try_cast("bigint").isNotNull()
        aggs += [F.count_if(present & ~is_int).alias(f"{c}__not_int"),
                 F.count_if(present & ~x.rlike(NUMBER_TEXT)).alias(f"{c}__not_num")]
    if not aggs:
        return {}
    row = text.agg(*aggs).first()
    out = {}
    for c in text.columns:
        if row[f"{c}__not_int"] == 0:
            out[c] = "bigint"
        elif row[f"{c}__not_num"] == 0:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV and infer each column's type from its text; empty fields become NULL."""
    text = _text_frame(spark, path)
    types = infer_column_types(text)
    return text.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()])


def read_csv_with_contract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV by the schema's column order and types.

    Each file's header must name the schema's columns in order, and every
    field must parse as its declared type; otherwise the read fails
    (FAILFAST) instead of returning rows.
    """
    typed = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
             .option("mode", "FAILFAST").option("nullValue", "")
             .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
             .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
             .csv(path))
    # A later query parses only the columns that it uses, so all are parsed once here.
    typed.agg(*[F.count(F.col(f"`{c}`")) for c in typed.columns]).collect()
    return typed

"""Column profile of the warehouse tables: gaps, blanks and inconsistent spellings.

Every value becomes one (column, value) row, which is counted before it is shuffled, so a
frequent value costs no more than a rare one.  Distinct counts are exact and need no
set of values in any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas as S
from eventlake.sources.tables import read_table

Values = Callable[[Column], Column]


def _as_text(value: Column, kind: T.DataType) -> Column:
    """Text that is equal exactly for equal values."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)      # makes a negative zero positive
    elif isinstance(kind, T.TimestampType):
        value = F.unix_micros(value)
    elif isinstance(kind, T.BinaryType):
        value = F.hex(value)
    return value.cast("string")


def _plain_columns(name: str, kind: T.DataType) -> Iterator[tuple[str, bool, Values]]:
    """Name, whether it is text, and the array of values in a row, for each plain column
    within a column."""
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            for inner, text, values in _plain_columns(f"{name}.{field.name}", field.dataType):
                yield inner, text, lambda c, f=field.name, v=values: v(c[f])
    elif isinstance(kind, T.ArrayType):
        for inner, text, values in _plain_columns(name, kind.elementType):
            yield inner, text, lambda c, v=values: F.coalesce(
                F.flatten(F.transform(c, lambda x: v(x))), F.array().cast("array<string>"))
    else:
        yield name, isinstance(kind, T.StringType), lambda c: F.array(_as_text(c, kind))


def profile(table: DataFrame) -> DataFrame:
    """One row per plain column of ``table``, fields of structs and lists included:
    ``rows``, ``nulls``, ``blanks``, ``distinct_values`` and ``spellings`` (values that
    differ from another only in case or surrounding spaces).  A column without values,
    as in an empty table, has zeros."""
    columns = [(name, text, values(F.col(f"`{field.name}`"))) for field in table.schema.fields
               for name, text, values in _plain_columns(field.name, field.dataType)]
    # A task that reads a large part of a file would hold the distinct values of all its rows.
    cells = (table.hint("rebalance").select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("column_name"), F.lit(text).alias("text"), values.alias("values"))
        for name, text, values in columns])).alias("column"))
             .select("column.column_name", "column.text", F.explode("column.values").alias("value")))

    trimmed = F.trim("value")
    spelling = F.when(F.col("text"), F.translate(trimmed, ascii_uppercase, ascii_lowercase)).otherwise(
        F.col("value"))
    by_value = cells.groupBy("column_name", "text", "value").agg(F.count("*").alias("n"))
    by_spelling = by_value.groupBy("column_name", spelling.alias("spelling")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("text") & (trimmed == ""), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"))
    counts = by_spelling.select(
        "column_name", "rows", "nulls", "blanks", "distinct_values",
        (F.col("distinct_values") - F.col("spelling").isNotNull().cast("long")).alias("spellings"))
    sums = counts.columns[1:]
    names = table.sparkSession.createDataFrame([(name,) for name, _, _ in columns], "column_name string")
    zeros = names.select("column_name", *[F.lit(0).cast("long").alias(c) for c in sums])
    return counts.unionByName(zeros).groupBy("column_name").agg(*[F.sum(c).alias(c) for c in sums])


def warehouse_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every plain column of the three warehouse tables."""
    return reduce(DataFrame.unionByName, [
        profile(read_table(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in S.STORED_TABLES])

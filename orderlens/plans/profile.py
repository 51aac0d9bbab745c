"""Profiles of loaded tables: gaps, blanks, distinct values, range, top value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType


def _text(c: Column, f: StructField) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(f.dataType, TimestampNTZType) else c.cast("string")


def _profile(table: str, df: DataFrame, f: StructField) -> DataFrame:
    """The profile of one column, as one row."""
    value, n = F.col("value"), F.col("n")
    blank = F.trim(value) == "" if isinstance(f.dataType, StringType) else F.lit(False)
    rows_where = lambda cond: F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), "value")))
    return (df.select(F.col(f"`{f.name}`").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
            .agg(rows_where(F.lit(True)).alias("rows"), rows_where(value.isNull()).alias("nulls"),
                 rows_where(blank).alias("blanks"), F.count("value").alias("distinct_values"),
                 F.min("value").alias("low"), F.max("value").alias("high"), top.alias("top"))
            .select(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), "rows", "nulls", "blanks",
                    "distinct_values", _text(F.col("low"), f).alias("min_value"), _text(F.col("high"), f).alias("max_value"),
                    _text(F.col("top.value"), f).alias("top_value"),
                    F.coalesce(-F.col("top.n"), F.lit(0)).cast("bigint").alias("top_rows")))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the named tables.

    Each column is read and counted by itself, so a task holds the distinct values
    of one column, in their own type, and frequent values cost one row per task.
    Text is compared exactly and ordered by code point; on a tie the smallest
    value is the top one.
    """
    return reduce(DataFrame.unionByName, [_profile(name, df, f) for name, df in tables.items() for f in df.schema.fields])

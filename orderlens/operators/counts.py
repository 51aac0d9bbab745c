"""Several row counts in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tagged_union(parts: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Union of narrow projections of several tables, each row tagged with its
    table name in column ``_table``.

    ``columns`` maps output column name to its type; a part that lacks a
    column gets NULL there. One aggregate over the result then counts all
    tables in one job with one scan of each, instead of one job per count.
    """
    out = None
    for tag, df in parts.items():
        cols = [F.lit(tag).alias("_table")] + [
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
            for c, t in columns.items()]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def from_table(tag: str) -> Column:
    return F.col("_table") == F.lit(tag)

"""Repeated rows: distinct rows with their copy counts, and the tagging of
all copies but one.

Copies are counted with a grouping aggregate, so a group of millions of
identical rows costs one partial row per task. Expanding the counts back to
one row per copy is split into chunks that are spread over tasks before
being expanded, so no single task emits a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Copies expanded per chunk when turning counts back into rows.
CHUNK = 100_000


def distinct_with_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per distinct row of ``df`` (NULLs equal each other) with the
    number of input rows equal to it."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))


def distinct_within(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``df``, dealt and sorted by ``key``.

    For tables whose rows hardly repeat: the rows are sorted, which a join on
    ``key`` can use as well, instead of being kept in a table in memory.
    """
    copies = Window.partitionBy(key, *[c for c in df.columns if c != key]).orderBy(key)
    return (df.repartition(key).withColumn("_copy", F.row_number().over(copies))
            .where("_copy = 1").drop("_copy"))


def expand_copies(df: DataFrame, copies_col: str, copy_no_col: str = "copy_no",
                  chunk: int = CHUNK) -> DataFrame:
    """Turn each row with ``copies = k`` back into ``k`` rows numbered 1..k.

    Every group is cut into chunks of at most ``chunk`` copies; the chunks are
    dealt out evenly before they are expanded, so that the copies of a huge
    group are made by many tasks.
    """
    k = F.col(copies_col)
    last = F.floor((k - 1) / chunk).cast("bigint")
    chunks = (df.where(k > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
              .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    start = F.col("_chunk") * chunk + 1
    end = F.least(k, start + chunk - 1)
    return chunks.withColumn(copy_no_col, F.explode(F.sequence(start, end))).drop("_chunk")

"""Ranked top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, order: list[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with their rank 1..k.

    The sort is a top-k (each task keeps only its best ``k`` rows), so only
    ``k`` rows per task ever leave it; the rank is numbered over those ``k``
    rows. ``order`` must be a total order for the result to be deterministic.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def sorted_small(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` ordered by ``order``, for results known to be small (a report
    over a handful of groups).

    The rows are gathered into one partition and sorted there, which spares
    the sampling job a global sort runs to choose its range boundaries. Only
    the final, already aggregated rows are gathered; the shuffle before them
    keeps its parallelism.
    """
    return df.coalesce(1).sortWithinPartitions(*order)

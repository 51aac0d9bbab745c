"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialise


def linked_groups(links: DataFrame) -> DataFrame:
    """The groups that ``links`` (columns ``a`` and ``b``, integers) connect.

    Returns each linked ``node`` with its ``group``, the smallest node that it
    can reach. Every pass lets all neighbours of a node know its smallest one,
    first those above the node, then those below, until each group is a star
    around its smallest node. Each pass shortens chains by a factor, so few are
    needed; neighbours are only ever aggregated, so a node may have any number.
    """
    def hang(pairs: DataFrame, upper: bool) -> DataFrame:
        """Move the neighbours above (or not above) each node to the smallest one."""
        near = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upper else pairs
        least = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = near.join(least, "a")
        if upper:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return (moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .unionByName(least.select("a", F.col("low").alias("b"))).distinct())

    stars = materialise(links.where("a != b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        after = materialise(hang(hang(stars, upper=True), upper=False))
        if after.exceptAll(stars).isEmpty() and stars.exceptAll(after).isEmpty():
            break
        stars = after
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("group"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()))

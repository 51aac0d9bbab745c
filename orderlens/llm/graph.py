"""Connected components of a graph of links, without collecting it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``: integers), the smallest node
    that links lead to: columns ``node`` and ``component``.

    Every pass hangs the larger neighbours of a node onto its smallest one,
    then does the same with the smaller neighbours, until each component is a
    star around its smallest node. The number of passes grows with the
    logarithm of the graph's size. Neighbours are reduced to their minimum by
    aggregation and never gathered, so a node may have any number of them.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, state = stored(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .where("a != b").distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        pairs = stored(hung.join(least, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                       .select("e.a", "e.b").where("a != b").distinct(), "links")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == state:
            break
        state = now
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def smallest_linked(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows ``a`` and columns ``b`` of a matrix of links, the smallest id
    that each can reach within it."""
    top = np.iinfo(np.int64).max
    while True:
        na = np.minimum(a, np.where(linked, b[None, :], top).min(axis=1, initial=top))
        nb = np.minimum(b, np.where(linked, na[:, None], top).min(axis=0, initial=top))
        if (na == a).all() and (nb == b).all():
            return a, b
        a, b = na, nb

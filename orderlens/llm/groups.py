"""Shared parts of the similarity joins: bounded comparison tasks, and classes
of rows from the links that they find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.graph import components


class RowNumbers:
    """Numbers that no other row of the table gets, from within a task."""

    def __init__(self) -> None:
        self.next = TaskContext.get().partitionId() << 33

    def take(self, n: int) -> np.ndarray:
        self.next += n
        return np.arange(self.next - n, self.next, dtype=np.int64)


def blocks(n: Column, size: int) -> Column:
    """How many blocks of about ``size`` rows hold ``n`` rows."""
    return F.ceil(n / size).cast("int")


def block_of(row: Column, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), row), n_blocks).cast("int")


def sorted_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` laid out so that ``by_group`` sees each group as one run of rows."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def by_group(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The runs of rows with equal (integer) keys in a sorted partition."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        k = batch[keys].to_numpy(dtype=np.int64)
        cuts = [0, *(np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.iloc[a:b]
        rest = batch.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield rest


def distinct_members(members: DataFrame) -> DataFrame:
    """One row per distinct ``key``: its smallest ``row`` and ``id``, and ``copies``."""
    return (members.where("key IS NOT NULL").groupBy("key")
            .agg(F.min("row").alias("row"), F.min("id").alias("id"), F.count("*").alias("copies")))


def classes(members: DataFrame, found: DataFrame, id_col: str) -> DataFrame:
    """Per member its number of links and its class.

    ``members``: ``row``, ``id`` and ``key``; equal keys are copies and link to
    each other, a null key links to nothing. ``found``: ``row`` of a distinct
    member, ``links`` found in one task, and ``to``, a row that its links lead
    to. Copies are counted, never expanded into pairs.
    """
    reps = distinct_members(members)
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    linked = components(found.select(F.col("row").alias("a"), F.col("to").alias("b")))
    placed = (reps.join(links, "row", "left").join(linked, F.col("row") == F.col("node"), "left")
              .select("key", "id", F.coalesce("component", "row").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    names = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    placed = placed.join(names, "component").select("key", "links", "component_id")
    first = F.coalesce("component_id", "id")
    return (members.select("id", "key").join(placed, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    first.alias("component_id"), (F.col("id") == first).alias("kept")))

"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in half and each half has a codebook of its own; the pairs of
codewords form a grid of cells, much finer than the codebooks. A query visits
cells in the order of their distance (the multi-sequence algorithm) until the
target recall is reached, and every vector found there is verified by its
exact cosine.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import stored
from orderlens.llm.graph import smallest_linked
from orderlens.llm.groups import RowNumbers, block_of, blocks, by_group, classes, distinct_members, sorted_groups

THRESHOLD = 0.93
RECALL = 0.99
# Most vectors that the codebooks and the number of visits are fitted on.
SAMPLE = 20_000
# Vectors per cell that the size of the codebooks aims at.
PER_CELL = 512
BLOCK = 1024


def codebook(halves: np.ndarray, size: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Codewords by k-means; an empty one moves to a random vector."""
    random = np.random.default_rng(seed)
    words = halves[random.choice(len(halves), size, replace=len(halves) < size)]
    for _ in range(rounds):
        nearest = distances(halves, words).argmin(axis=1)
        n = np.bincount(nearest, minlength=size)
        total = np.zeros_like(words)
        np.add.at(total, nearest, halves)
        words = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], halves[random.integers(0, len(halves), size)])
    return words


def distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ words.T + (words**2).sum(1)[None, :]


def visit(left: np.ndarray, right: np.ndarray, most: int) -> list[int]:
    """The ``most`` cells nearest to a vector, nearest first, from its squared
    distances to both codebooks. A cell enters the queue once the two cells
    before it, in either direction, have been visited."""
    i, j = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    a, b = left[i].tolist(), right[j].tolist()
    queue, seen, out = [(a[0] + b[0], 0, 0)], set(), []
    while queue and len(out) < most:
        _, x, y = heapq.heappop(queue)
        seen.add((x, y))
        out.append(int(i[x]) * len(b) + int(j[y]))
        if x + 1 < len(a) and (y == 0 or (x + 1, y - 1) in seen):
            heapq.heappush(queue, (a[x + 1] + b[y], x + 1, y))
        if y + 1 < len(b) and (x == 0 or (x - 1, y + 1) in seen):
            heapq.heappush(queue, (a[x] + b[y + 1], x, y + 1))
    return out


def nearer_cells(left: np.ndarray, right: np.ndarray, i: int, j: int) -> int:
    """How many cells are visited before cell (``i``, ``j``), without walking them."""
    b = np.sort(right)
    n = np.searchsorted(b, left[i] + right[j] - left)
    n[i] = np.searchsorted(b, right[j])  # exact in the cell's own row
    return int(n.sum())


class MultiIndex:
    """The two codebooks, and how many cells a query visits."""

    def __init__(self, sample: np.ndarray, size: int, threshold: float, recall: float):
        self.cut = sample.shape[1] // 2
        self.left = codebook(sample[:, :self.cut], size)
        self.right = codebook(sample[:, self.cut:], size, seed=4)
        self.visits = self._visits_for(sample[:1000], threshold, recall)

    def tables(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return distances(x[:, :self.cut], self.left), distances(x[:, self.cut:], self.right)

    def cells(self, x: np.ndarray) -> np.ndarray:
        left, right = self.tables(x)
        return left.argmin(1) * len(self.right) + right.argmin(1)

    def _visits_for(self, x: np.ndarray, threshold: float, recall: float) -> int:
        """Visits that reach the cell of a neighbour exactly at the threshold, in
        a random direction, with probability ``recall``."""
        noise = np.random.default_rng(6).normal(size=x.shape)
        noise -= (noise * x).sum(1)[:, None] * x
        noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
        homes = self.cells(threshold * x + math.sqrt(1 - threshold**2) * noise)
        ranks = [nearer_cells(a, b, *divmod(home, len(self.right))) for a, b, home in zip(*self.tables(x), homes)]
        return int(np.quantile(ranks, recall, method="higher")) + 1


def _unit(raw: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(raw), "<f8").reshape(len(raw), -1)
    return x / np.linalg.norm(x, axis=1)[:, None]


def prepare(vectors: DataFrame, id_col: str, vector: str, label: str) -> DataFrame:
    """``row``, ``id``, ``part`` (label and length as a number), ``key`` (equal for
    equal vectors of a label) and the vector as doubles; the last three are
    null where a vector links with nothing."""
    kind = vectors.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = RowNumbers()
        for batch in batches:
            parts, keys, raw = [], [], []
            for value, name in zip(batch["vector"], batch["label"]):
                x = None if value is None or name is None else np.array(
                    [math.nan if v is None else v for v in value], "<f8") + 0.0
                if x is None or not len(x) or not np.isfinite(x).all() or not x.any():
                    parts.append(None), keys.append(None), raw.append(None)
                    continue
                part = hashlib.blake2b(f"{len(x)}/{name}".encode(), digest_size=7).digest()
                parts.append(int.from_bytes(part, "little"))
                keys.append(hashlib.blake2b(part + x.tobytes(), digest_size=16).digest())
                raw.append(x.tobytes())
            yield pd.DataFrame({"row": numbers.take(len(batch)), "id": batch["id"],
                                "part": pd.array(parts, dtype="Int64"), "key": keys, "vector": raw})

    return stored(vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"),
                                 F.col(label).cast("string").alias("label"))
                  .mapInPandas(read, f"row long, id {kind}, part long, key binary, vector binary"), "vectors")


def candidates(rows: DataFrame, index: dict[int, MultiIndex]) -> DataFrame:
    """Each vector once at home (``asks`` false) and once in each cell that it
    visits (``asks`` true)."""
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["vector"].map(len)
            for length, own in batch.groupby(lengths):
                grid = shared.value[length]
                x = _unit(own["vector"].tolist())
                yield pd.DataFrame({"row": own["row"].to_numpy(), "home": grid.cells(x), "visits": [
                    visit(a, b, grid.visits) for a, b in zip(*grid.tables(x))]})

    placed = rows.select("row", "vector").mapInPandas(place, "row long, home long, visits array<long>")
    asks = placed.select("row", F.lit(True).alias("asks"), F.explode("visits").alias("cell"))
    return asks.unionByName(placed.select("row", F.lit(False).alias("asks"), F.col("home").alias("cell")))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Classes of vectors with cosine ``threshold`` or more, one row per vector:
    the id, ``n_links`` (vectors linked directly), ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is its own).

    Only vectors with the same label and length are compared. Those that are
    null, empty or zero, hold null or non-finite numbers or have no label link
    with nothing. Equal vectors are linked without being compared; repeated
    rows are such copies.
    """
    every = prepare(vectors, id_col, vector, label)
    reps = distinct_members(every.select("row", "id", "key")).select("row", "copies")
    rows = stored(every.select("row", "part", "vector").join(reps, "row"), "distinct")

    index = {}
    for length, n in rows.groupBy(F.length("vector")).count().collect():
        sample = (rows.where(F.length("vector") == length).orderBy(F.xxhash64("vector"), "row")
                  .limit(SAMPLE).select("vector").collect())
        index[length] = MultiIndex(_unit([bytes(r.vector) for r in sample]),
                                   max(1, math.isqrt(n // PER_CELL)), threshold, recall)

    keys = ["part", "cell"]
    placed = stored(candidates(rows, index).join(rows.select("row", "part"), "row"), "cells")
    sizes = placed.groupBy(*keys).agg(
        blocks(F.count_if(~F.col("asks")), BLOCK).alias("homes"), blocks(F.count_if("asks"), BLOCK).alias("queries")
    ).where("homes > 0 AND queries > 0")
    # Both sides of a cell are cut into blocks, and every two blocks meet in a task.
    across = F.when(F.col("asks"), F.col("homes")).otherwise(F.col("queries"))
    own = block_of(F.col("row"), F.when(F.col("asks"), F.col("queries")).otherwise(F.col("homes")))
    tasks = (placed.join(sizes, keys).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), across - 1)))
             .select(*keys, F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("q"),
                     F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("h"), "asks", "row")
             .join(rows.select("row", "copies", "vector"), "row"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in by_group(batches, [*keys, "q", "h"]):
            asks = group["asks"].to_numpy(dtype=bool)
            if asks.all() or not asks.any():
                continue
            a, b = group[asks], group[~asks]
            cosine = _unit(a["vector"].tolist()) @ _unit(b["vector"].tolist()).T
            x, y = a["row"].to_numpy(), b["row"].to_numpy()
            # Of two vectors, the one with the smaller row looks for the other.
            linked = (cosine >= threshold) & (x[:, None] < y[None, :])
            if linked.any():
                to = smallest_linked(linked, x, y)
                out = pd.DataFrame({"row": np.append(x, y), "to": np.append(*to), "links": np.append(
                    linked @ b["copies"].to_numpy(), linked.T @ a["copies"].to_numpy())})
                yield out[out["links"] > 0]

    found = stored(sorted_groups(tasks, [*keys, "q", "h"]).mapInPandas(verify, "row long, to long, links long"), "links")
    return classes(every.select("row", "id", "key"), found, id_col)

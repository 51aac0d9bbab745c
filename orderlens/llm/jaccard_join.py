"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A chosen-path join: documents that share a sampled shingle meet in a bucket.
Large buckets, as a passage that many documents quote makes them, are split
again and again on further sampled shingles, which only similar documents go
on sharing. Small buckets, and large ones that do not fall apart because their
documents are all alike, are compared exhaustively in blocks of bounded size.
Independent runs from the top bring the recall to the target.

The shingles are sampled once per document: sample ``i`` is the shingle that
the ``i``-th hash function puts first, so two documents with similarity ``s``
agree on it with probability ``s``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import text_hashes as th
from orderlens.llm.common import finished, stored
from orderlens.llm.groups import (RowNumbers, block_of, blocks, by_group, classes, distinct_members,
                                  sorted_groups)

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
# Buckets up to this size are compared at once; larger ones are split first.
SMALL = 200
# Splits of a bucket: each takes BRANCHES of the SPREAD samples set aside for its level.
LEVELS, BRANCHES, SPREAD = 3, 2, 8
# Rows of one block; a comparison holds two.
BLOCK = 1024


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair at the threshold was missed with less than
    ``1 - recall``, even if its buckets were split at every level."""
    found = threshold * (1 - (1 - threshold) ** BRANCHES) ** LEVELS
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def shingles(texts: list[str], size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text as 64-bit hashes. A text with fewer
    words than ``size`` has one shingle of all its words, an empty one none."""
    codes, starts = th.characters(texts)
    words, places = th.word_hashes(codes)
    cuts = np.append(np.searchsorted(places, starts), len(words))
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0x100000001B3) + words[k:k + len(grams)]
    grams = th.mix(grams)
    out = []
    for a, b in zip(cuts, cuts[1:]):
        if b - a >= size:
            out.append(np.unique(grams[a:b - size + 1]))
        else:
            short = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(short, np.uint64) if b > a else np.zeros(0, np.uint64))
    return out


def shingle_sets(docs: DataFrame, samples: int, id_col: str, text: str) -> DataFrame:
    """Per document: ``row``, ``id``, ``key`` (equal for equal sets, null without
    words), ``n``, the ``samples`` and the sorted 32-bit ``tokens``."""
    kind = docs.schema[id_col].dataType.simpleString()
    random = np.random.default_rng(5)
    factors = random.integers(0, 2**63, (samples, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = RowNumbers()
        for batch in batches:
            for start, some in th.batches_of_texts([t or "" for t in batch["text"]]):
                sets = shingles(some)
                firsts = [[] if not len(s) else np.min(
                    [th.mix(s ^ f) for f in factors], axis=1).astype(np.int64) for s in sets]
                yield pd.DataFrame({
                    "row": numbers.take(len(some)), "id": batch["id"].iloc[start:start + len(some)].to_numpy(),
                    "key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "samples": firsts,
                    "tokens": [np.unique((s >> np.uint64(32)).astype("<u4")).tobytes() for s in sets]})

    return stored(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInPandas(
        prepare, f"row long, id {kind}, key binary, samples array<long>, tokens binary"), "shingles")


def chosen_paths(sampled: DataFrame, runs: int) -> DataFrame:
    """The buckets to compare: ``path``, ``row`` and the bucket's size ``n``."""
    paths = (sampled.select("row", F.posexplode(F.slice("samples", 1, runs)))
             .select("row", F.xxhash64("pos", "col").alias("path")))
    leaves = None
    for level in range(LEVELS + 1):
        paths = stored(paths, "paths")
        sizes = paths.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        ready = sizes.where(F.col("n") <= SMALL) if level < LEVELS else sizes
        large = None
        if level < LEVELS:
            first = runs + level * SPREAD
            pick = lambda k: F.pmod(F.xxhash64("path") + k * (SPREAD // BRANCHES), F.lit(SPREAD)).cast("int") + first
            split = stored(
                paths.join(sizes.where(F.col("n") > SMALL), "path").join(sampled, "row")
                .select("row", "path", "n", F.posexplode(F.array(*[
                    F.xxhash64("path", pick(k), F.get("samples", pick(k))) for k in range(BRANCHES)]))), "splits")
            # A bucket that mostly stays together is full of similar documents.
            alike = (split.groupBy("path", "n", "col").agg(F.count("*").alias("m"))
                     .where(F.col("m") * 2 > F.col("n")).select("path", "n").distinct())
            ready = ready.unionByName(alike)
            large = split.join(alike, "path", "left_anti").select("row", F.col("col").alias("path"))
        done = paths.join(ready, "path")
        leaves = done if leaves is None else leaves.unionByName(done)
        if large is None or large.isEmpty():
            break
        paths = large
    leaves = stored(leaves, "buckets")
    # Of buckets with the same documents, one is enough.
    same = leaves.groupBy("path", "n").agg(F.bit_xor(F.xxhash64("row")).alias("x"),
                                           F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("y"))
    return leaves.join(same.groupBy("n", "x", "y").agg(F.min("path").alias("path")).select("path"), "path", "left_semi")


def shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column = owner[common], (np.cumsum(times > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        total += has @ has.T
    return total


def similar_pairs(paths: DataFrame, copies: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare the documents of each bucket: ``row``, ``links``, and ``to``, the
    smallest row that links lead to.

    A pair counts in the first of the buckets that it shares. The token sets
    are by far the largest input, so the small sides are joined first, and the
    sets are merged in the same way at every size.
    """
    of_row = paths.groupBy("row").agg(F.array_sort(F.collect_list("path")).alias("paths"))
    n_blocks = blocks(F.col("n"), BLOCK)
    tasks = (paths.join(of_row, "row").join(copies, "row").join(sets.hint("merge"), "row")
             .withColumn("block", block_of(F.col("row"), n_blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
             .select("path", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "row", "copies", "paths", "tokens"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in by_group(batches, ["path", "low", "high"]):
            path, low, high = (group[c].iloc[0] for c in ("path", "low", "high"))
            tokens = [np.frombuffer(t, "<u4") for t in group["tokens"]]
            n = np.array([len(t) for t in tokens], np.float32)
            shared = shared_counts(tokens)
            linked = shared >= threshold * (n[:, None] + n[None, :] - shared) - 1e-3
            earlier = [p[p < path] for p in group["paths"].map(np.asarray)]
            if sum(map(len, earlier)):
                linked &= shared_counts(earlier) == 0
            np.fill_diagonal(linked, False)
            if low != high:
                block = group["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            links = linked @ group["copies"].to_numpy()
            if some := np.flatnonzero(links).tolist():
                rows = group["row"].to_numpy()[some]
                yield pd.DataFrame({"row": rows, "links": links[some],
                                    "to": smallest(linked[np.ix_(some, some)], rows)})

    return sorted_groups(tasks, ["path", "low", "high"]).mapInPandas(compare, "row long, links long, to long")


def smallest(linked: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each of ``rows``, the smallest that links between them lead to."""
    while True:
        best = np.minimum(rows, np.where(linked, rows[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (best == rows).all():
            return rows
        rows = best


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """Classes of documents whose shingle sets have Jaccard similarity
    ``threshold`` or more, one row per document: the id, ``n_links`` (documents
    linked directly), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is its own).

    Words are compared as they are written. Documents with equal shingles are
    linked without being compared. Null texts and texts without a word are
    linked with nothing. Repeated rows are copies of each other.
    """
    def find() -> DataFrame:
        runs = runs_for(recall, threshold)
        sets = shingle_sets(docs, runs + LEVELS * SPREAD, id_col, text)
        reps = stored(distinct_members(sets.select("row", "id", "key")).select("row", "copies"), "distinct")
        sampled = sets.select("row", "samples").join(reps.select("row"), "row", "left_semi")
        paths = stored(chosen_paths(sampled, runs), "buckets")
        found = stored(similar_pairs(paths, reps, sets.select("row", "tokens"), threshold), "links")
        return classes(sets.select("row", "id", "key"), found, id_col)

    # The shingles take as much room as the texts, so they don't outlive the result.
    return finished(docs.sparkSession, find, "classes")

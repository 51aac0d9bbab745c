"""A quality classifier over hashed word and character n-gram vectors.

Each word, each pair of neighbouring words and each run of 3 to 5 characters
within a word has a learned vector, found by hash. Pairs are hashed by the
difference of their words, so that all immediate repetitions share one vector,
whatever the word. A document is the average of its vectors, and a softmax
layer gives the probability of good quality. Training is stochastic gradient
descent in numpy over a bounded sample of labelled documents; scoring runs in
parallel over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import text_hashes as th
from orderlens.llm.common import without

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
SIZE = 8
# Most documents of each class that training uses.
MAX_PER_CLASS = 1500
EPOCHS = 5
RATE = 0.5


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of all texts, and the text of each."""
    codes, text_starts = th.characters(texts)
    words, places = th.word_hashes(codes)
    inside = np.flatnonzero(np.diff(np.searchsorted(text_starts, places, side="right")) == 0)
    pairs = th.mix(words[inside + 1] - words[inside] + np.uint64(11)) if len(inside) else words[:0]
    hashes, at = [words, pairs], [places, places[inside]]
    space = th.is_space(codes)
    mixed = th.mix(codes + np.uint64(7))
    gram, clear = mixed.copy(), ~space
    for n in range(2, max(GRAMS) + 1):
        gram = gram[:-1] * np.uint64(0x100000001B3) + mixed[n - 1:]
        clear = clear[:-1] & ~space[n - 1:]
        if n in GRAMS:
            found = np.flatnonzero(clear)
            hashes.append(gram[found] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n))
            at.append(found)
    buckets = (np.concatenate(hashes) >> np.uint64(46)).astype(np.int32)
    return buckets, np.searchsorted(text_starts, np.concatenate(at), side="right") - 1


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = SIZE,
          epochs: int = EPOCHS, rate: float = RATE, seed: int = 0) -> np.ndarray:
    """Learn the vectors and the softmax layer from (buckets, shares) per text.

    Both are linear, so they are returned as one number per bucket: what the
    feature adds to the log-odds of label 1.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, 2), np.float32)
    layer[:] = random.normal(0, 0.1, (size, 2))
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            buckets, shares = examples[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            odds = np.exp(mean @ layer - (mean @ layer).max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= now * np.outer(mean, error)
            # A step per feature is worth its share; scaled so that texts of all lengths learn alike.
            vectors[buckets] -= now * np.outer(shares / shares.max(), back)
    return vectors @ (layer[:, 1] - layer[:, 0])


def _examples(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for _, some in th.batches_of_texts(texts):
        buckets, owner = features(some)
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(1, len(some)))
        for own in np.split(buckets[order], cuts):
            found, n = np.unique(own, return_counts=True)
            out.append((found, (n / max(1, len(own))).astype(np.float32)))
    return out


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality",
        max_per_class: int = MAX_PER_CLASS) -> np.ndarray | None:
    """Train on up to ``max_per_class`` labelled documents of each class, the
    first by a hash of their id. Labels other than 0 and 1 are ignored. None
    when a class has no text."""
    sample = None
    for value in (0, 1):
        some = (labels.where(F.col(label) == value).select(id_col, F.col(label).cast("int").alias("_label"))
                .orderBy(F.xxhash64(id_col), id_col).limit(max_per_class))
        sample = some if sample is None else sample.unionByName(some)
    # The sample is bounded, so it can be sent to every task.
    rows = (docs.select(id_col, text).join(F.broadcast(sample), id_col)
            .where(F.length(text) > 0).select(F.col(text).alias("text"), F.col("_label").alias("label")))

    def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _examples(batch["text"].tolist())
            yield pd.DataFrame({"label": batch["label"].to_numpy(),
                                "buckets": [b.astype("<i4").tobytes() for b, _ in found],
                                "shares": [s.astype("<f4").tobytes() for _, s in found]})

    got = rows.mapInPandas(shrink, "label int, buckets binary, shares binary").collect()
    got = sorted((r for r in got if r.buckets), key=lambda r: (r.label, bytes(r.buckets)))
    truth = np.array([r.label for r in got], dtype=int)
    if len(set(truth)) < 2:
        return None
    return train([(np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.shares, "<f4")) for r in got], truth)


def score(docs: DataFrame, model: np.ndarray | None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, from the whole text.

    Null texts and texts without a word score 0. Without a model every other
    text scores 0.5. An input column ``score`` is replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(np.zeros(BUCKETS, np.float32) if model is None else model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        odds = weights.value.astype(np.float64)
        for batch in batches:
            out = np.zeros(len(batch))
            for start, some in th.batches_of_texts([t or "" for t in batch]):
                buckets, owner = features(some)
                n = np.bincount(owner, minlength=len(some))
                total = np.bincount(owner, odds[buckets], minlength=len(some))
                chance = 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1), -500, 500)))
                out[start:start + len(some)] = np.where(n > 0, chance, 0.0)
            yield pd.Series(out)

    return without(docs, "score").withColumn("score", probability(F.col(text)))


def fold(id_col: Column) -> Column:
    """A third of the ids, by checksum, is held out: those with fold 1."""
    return F.crc32(id_col.cast("string")) % 3

"""Stretches of a text that repeat a group of words over and over.

A run is a longest possible stretch of words that repeats with some period.
Runs are found by internal pattern matching. A text is cut into blocks, once for
each power of two as their length. A run whose period suits that length holds a
block and, one period later, an occurrence of it, so each block looks for itself
in the window of words behind it. All suffixes that start with a block lie
together in the suffix array, and a wavelet tree over that array finds the next
one within the window. Occurrences that overlap form arithmetic progressions,
taken as a whole. Each distance to an occurrence is a candidate period; extending
the match to both sides gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_hashes import batches_of_texts, mix

# A run has at least so many words, and two periods.
MIN_WORDS = 12
# The shortest blocks have four words and start at every second one: any run of
# MIN_WORDS has room for such a block and its next occurrence.
SHORTEST = 2  # as a power of two
NONE = np.zeros(0, np.int64)


class WaveletTree:
    """Finds the next larger value within a range of an array of distinct
    numbers below its size. Level by level, numbers are parted by one bit."""

    def __init__(self, values: np.ndarray):
        self.zeros = []  # per level and place, how many numbers before it have a 0 there
        self.bits = max(1, int(len(values) - 1).bit_length())
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~one)))
            values = np.concatenate([values[~one], values[one]])

    def _smaller(self, left: np.ndarray, right: np.ndarray, x: np.ndarray) -> np.ndarray:
        """How many numbers in each range are smaller than ``x``."""
        total = np.zeros(len(x), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[left], zeros[right]
            one = (x >> bit & 1).astype(bool)
            total += np.where(one, b - a, 0)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return total

    def next(self, left: np.ndarray, right: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``x`` in each range; the array's size if none."""
        size = len(self.zeros[0]) - 1
        rank = np.where(x < size, self._smaller(left, right, np.minimum(x, size - 1)), right - left)
        found = rank < right - left
        left, right, rank = left[found], right[found], rank[found]
        value = np.zeros(len(rank), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[left], zeros[right]
            one = rank >= b - a
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        out = np.full(len(x), size, np.int64)
        out[found] = value
        return out


class Suffixes:
    """The suffix array of all places whose first four words occur again, and
    names for the substrings there whose lengths are powers of two.

    ``words`` are numbers, with one that occurs nowhere else behind each text.
    ``grams`` are equal exactly for equal four words of one text. A name is the
    place of the first suffix in the array that starts with the substring.
    """

    def __init__(self, words: np.ndarray, grams: np.ndarray):
        self.words = words
        # Places that occur once keep a name below 0 that no other has.
        name = -1 - np.arange(len(words))
        order = np.argsort(grams, kind="stable")
        at, key, size = order, grams[order], SHORTEST
        self.names, self.open = {}, {}
        while True:
            new = np.append(True, key[1:] != key[:-1])[:len(key)]
            start = np.flatnonzero(new)
            n = np.diff(start, append=len(key))
            if size == SHORTEST:  # places that occur once leave the array
                again = np.repeat(n > 1, n)
                at, n = at[again], n[n > 1]
                start = np.cumsum(n) - n
                name[at] = np.repeat(start, n)
                self.size = len(at)
            else:
                # Groups of one name are neighbours: a part starts as far behind
                # the first as it does here.
                old = name[at]
                first = np.append(True, old[1:] != old[:-1])[:len(old)]
                begin = np.maximum.accumulate(np.where(first, np.arange(len(old)), 0))
                name = name.copy()
                name[at] = old + np.repeat(start, n) - begin
            again = np.repeat(n > 1, n)
            at, n = at[again], np.repeat(n, n)[again]
            if not len(at):
                break
            self.names[size], self.open[size] = name, (at, n)
            second = name[at + (1 << size)]
            key = name[at] * (2 * len(words) + 1) + second + len(words)
            order = np.argsort(key, kind="stable")
            at, key, size = at[order], key[order], size + 1
        self.array = np.zeros(self.size, np.int64)
        listed = np.flatnonzero(name >= 0)
        self.array[name[listed]] = listed

    def extend(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``i`` and ``j`` on are equal; ``back``: before them."""
        i, j, total = i.copy(), j.copy(), np.zeros(len(i), np.int64)
        sign, last = (-1 if back else 1), len(self.words) - 1

        def go(names: np.ndarray, length: int) -> None:
            a, b = (i - length, j - length) if back else (i, j)
            same = (np.minimum(a, b) >= 0) & (np.maximum(a, b) <= last)
            same &= names[np.clip(a, 0, last)] == names[np.clip(b, 0, last)]
            step = np.where(same, length, 0)
            i[:], j[:], total[:] = i + sign * step, j + sign * step, total + step

        for size in sorted(self.names, reverse=True):
            go(self.names[size], 1 << size)
        for length in (1, 1, 1):
            go(self.words, length)
        return total


def _candidates(suffixes: Suffixes, tree: WaveletTree, place: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``2**size`` words and how far behind each one it occurs again."""
    at, n = suffixes.open[size]
    length = 1 << size
    low, high, step = (1, 14, 2) if size == SHORTEST else (2 * length - 1, 4 * length - 2, length)
    block = at % step == 0
    at, n = at[block], n[block]
    left = suffixes.names[size][at]
    right, x = left + n, at + low
    # The array holds places; the tree holds their ranks, so that it stays small.
    rank = lambda p: np.searchsorted(place, p)
    find = lambda l, r, p: np.append(place, 1 << 60)[tree.next(l, r, rank(p))]
    while len(at):
        first = find(left, right, x)
        inside = first <= at + high
        at, left, right, first = at[inside], left[inside], right[inside], first[inside]
        if not len(at):
            return
        second = find(left, right, first + 1)
        gap = second - first
        row = np.flatnonzero((gap <= length) & (second <= at + high))
        count = np.ones(len(at), np.int64)
        count[row] = 2 + (suffixes.extend(first[row], second[row]) - length) // gap[row]
        count[row] = np.minimum(count[row], (at[row] + high - first[row]) // gap[row] + 1)
        x = first + np.where(count > 1, (count - 1) * gap, 0) + 1
        # A progression that the block itself belongs to has a shorter period,
        # which is the distance to its first member or belongs to shorter blocks.
        own = row[suffixes.extend(at[row], at[row] + gap[row]) + gap[row] >= first[row] + length - at[row]]
        count[own] = first[own] - at[own] == gap[own]
        for some in np.array_split(np.arange(len(at)), 1 + int(count.sum()) // 1_000_000):
            k = count[some]
            member = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k)
            yield np.repeat(at[some], k), np.repeat(first[some] - at[some], k) + member * np.repeat(gap[some], k)


def find_runs(words: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start and then period."""
    suffixes = Suffixes(words, grams)
    found = [(NONE, NONE, NONE)]
    if suffixes.size:
        place = np.sort(suffixes.array)
        tree = WaveletTree(np.searchsorted(place, suffixes.array))
        for size in suffixes.open:
            for at, period in _candidates(suffixes, tree, place, size):
                before = suffixes.extend(at, at + period, back=True)
                length = before + suffixes.extend(at, at + period) + period
                long = length >= np.maximum(MIN_WORDS, 2 * period)
                found.append(tuple(np.unique(np.stack([at - before, length, period])[:, long], axis=1)))
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # Multiples of a period give the same stretch; the smallest comes first.
    one = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[one], length[one], period[one]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def runs_of_texts(texts: list[list[bytes]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    words = np.zeros(int(sizes.sum()), np.int64)
    for t, at in zip(texts, begin):
        # Python's own hash differs between processes, but only words of one text are compared.
        words[at:at + len(t)] = np.fromiter(map(hash, t), np.int64, len(t))
    words[begin + sizes - 1] = mix(np.arange(1, len(texts) + 1).astype(np.uint64)).view(np.int64)
    if len(words) < MIN_WORDS:
        return [(NONE, NONE, NONE)] * len(texts)
    grams = text.astype(np.uint64) + np.uint64(1)
    for k in range(4):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + mix(np.roll(words, -k).view(np.uint64))
    start, length, period = find_runs(words, mix(grams))
    cuts = np.searchsorted(start, np.append(begin, len(words)))
    return [(start[a:b] - at, length[a:b], period[a:b]) for a, b, at in zip(cuts, cuts[1:], begin)]


def without_repeats(words: list[bytes], runs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[bytes]:
    """The words that lie in no run, or in the first period of each of their runs."""
    start, length, period = runs
    if not len(start):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    return list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))


def find_repetitions(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of repeated words in each row of ``docs``.

    Columns: the id, ``runs`` (``start`` and ``length`` in words, and the smallest
    ``period``, by start and then period) and ``collapsed``: the text with only
    the first period of each run, its words parted by single spaces. A run has at
    least ``MIN_WORDS`` words and two periods.

    Words end at ASCII white space and are compared as written. Null and empty
    texts have no run and collapse to an empty text; repeated rows are treated
    each; an empty table gives no rows. A text is searched as a whole, in memory
    that grows with its length.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, some in batches_of_texts([t or "" for t in batch["text"]]):
                texts = [t.encode().split() for t in some]
                runs = runs_of_texts(texts)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[start:start + len(some)].array,
                    "starts": [r[0] for r in runs], "lengths": [r[1] for r in runs], "periods": [r[2] for r in runs],
                    "collapsed": [b" ".join(without_repeats(t, r)).decode() for t, r in zip(texts, runs)]})

    found = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInPandas(
        search, f"id {kind}, starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    runs = F.transform(F.arrays_zip("starts", "lengths", "periods"), lambda r: F.struct(
        r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")))
    return found.select(F.col("id").alias(id_col), runs.alias("runs"), "collapsed")

"""Finding benchmark passages in training documents.

Every ten consecutive words of a benchmark item are a test string, and all of
them are searched at once by the method of Wu and Manber, on words instead of
characters. A table tells for any two neighbouring words how far the search may
move on before a test string can end; most places of a text are never looked
at. Where one may end, the last words choose a bucket of test strings, and
comparing all words confirms the occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import stored

WINDOW = 10
# Benchmark words that are searched, and held in a task's memory, at once.
MOST_WORDS = 1_000_000
# Long items are cut to pieces of so many words; neighbours overlap by a window less one word.
PIECE = 10_000
# Characters that are read into words at once.
CHUNK = 4_000_000

# ASCII digits and letters, lower-cased, and all bytes of other characters are
# parts of words; everything else separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, in parts of bounded size."""
    data, at = (text or "").encode().translate(WORD_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def numbers_of(text: str | None, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The words of a text as numbers; 0 for those outside the vocabulary."""
    return np.concatenate([np.zeros(0, np.int32), *(
        np.fromiter(map(vocabulary.get, words, repeat(0)), np.int32, len(words)) for words in words_of(text))])


def names(sequence: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``sequence``, a number that stands for the ``length``
    words from there on: equal exactly if the words are."""
    name, size = np.unique(sequence, return_inverse=True)[1].astype(np.int64), 1
    while size < length:
        step = min(size, length - size)  # the last step overlaps
        pair = name[:-step] * (name.max(initial=0) + 1) + name[step:]
        name, size = np.unique(pair, return_inverse=True)[1].astype(np.int64), size + step
    return name


def _hash(columns: list[np.ndarray], size: int) -> np.ndarray:
    """A slot below ``size`` (a power of two) for the numbers side by side."""
    value = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        value = (value + c.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return (value & np.uint64(size - 1)).astype(np.int64)


class TestStrings:
    """The search tables for distinct test strings of one length.

    ``sequence`` holds their words; ``last`` is where each one ends there.
    """

    def __init__(self, sequence: np.ndarray, last: np.ndarray, length: int):
        self.sequence, self.length = sequence, length
        self.block, self.suffix = min(2, length), min(5, length)
        self.slots = 1 << max(10, int(4 * len(last)).bit_length())
        self.shift = np.full(self.slots, length - self.block + 1, np.int32)
        for distance in range(length - self.block, -1, -1):  # the smallest distance is written last
            self.shift[self.slot(sequence, last - distance, self.block)] = distance
        bucket = self.slot(sequence, last, self.suffix)
        self.order = np.argsort(bucket, kind="stable")
        self.last = last[self.order]
        self.first = np.searchsorted(bucket[self.order], np.arange(self.slots + 1))

    def slot(self, words: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
        return _hash([words[ends - k] for k in range(n)], self.slots)

    def possible_ends(self, words: np.ndarray, lane: int = 128) -> np.ndarray:
        """Where the shift table lets a test string end. Stretches of ``lane``
        words are searched side by side."""
        at = np.arange(self.length - 1, len(words), lane)
        stop = np.minimum(at + lane, len(words))
        found = []
        while len(at):
            shift = self.shift[self.slot(words, at, self.block)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return np.concatenate([np.zeros(0, np.int64), *found])

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the place of the last word, and which test string."""
        ends = self.possible_ends(words)
        bucket = self.slot(words, ends, self.suffix)
        n = self.first[bucket + 1] - self.first[bucket]
        ends = np.repeat(ends, n)
        entry = np.arange(len(ends)) + np.repeat(self.first[bucket] - np.cumsum(n) + n, n)
        for k in range(self.length):
            same = words[ends - k] == self.sequence[self.last[entry] - k]
            ends, entry = ends[same], entry[same]
        return ends, self.order[entry]


class Benchmark:
    """Search tables for the windows of some items.

    An item with fewer words than a window is one test string, so there are
    tables for up to ``window`` lengths.
    """

    def __init__(self, ids: list[str | None], texts: list[list[str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w.encode(), len(self.vocabulary) + 1)
        self.ids = sorted({i for i in ids if i is not None})
        place = {i: k for k, i in enumerate(self.ids)} | {None: -1}
        sizes = np.array([len(t) for t in texts], np.int64)
        sequence = np.fromiter((number(w) for t in texts for w in t), np.int32, int(sizes.sum()))
        item = np.repeat(np.array([place[i] for i in ids], np.int64), sizes)
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        lengths = np.repeat(np.minimum(sizes, window), sizes)
        self.tables = []
        for length in np.unique(lengths).tolist():
            last = np.arange(len(sequence))
            last = last[(lengths == length) & (last - begin >= length - 1)]
            _, one, which = np.unique(names(sequence, length)[last - length + 1], return_index=True, return_inverse=True)
            # The items of each distinct test string lie side by side.
            pairs = np.unique(np.stack([which, item[last]]), axis=1)
            self.tables.append((TestStrings(sequence, last[one], length), pairs[1],
                                np.searchsorted(pairs[0], np.arange(len(one) + 1))))

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[str]]]:
        """Per text its number of words, the hit ranges of words, and the items found."""
        parts = [np.append(numbers_of(t, self.vocabulary), np.int32(0)) for t in texts]
        words = np.concatenate(parts)
        begin = np.cumsum([0, *map(len, parts)])
        starts, ends, where, items = ([np.zeros(0, np.int64)] for _ in range(4))
        for table, item, first in self.tables:
            last, which = table.search(words)
            text = np.searchsorted(begin, last, side="right") - 1
            starts.append(last - table.length + 1)
            ends.append(last + 1)
            text, which = np.unique(np.stack([text, which]), axis=1)
            n = first[which + 1] - first[which]
            where.append(np.repeat(text, n))
            items.append(item[np.arange(n.sum()) + np.repeat(first[which] - np.cumsum(n) + n, n)])
        start, end = merged(np.concatenate(starts), np.concatenate(ends))
        where, items = np.unique(np.stack([np.concatenate(where), np.concatenate(items)]), axis=1)
        cuts, own = np.searchsorted(start, begin), np.searchsorted(where, np.arange(len(texts) + 1))
        for i, part in enumerate(parts):
            here = slice(cuts[i], cuts[i + 1])
            yield (len(part) - 1, start[here] - begin[i], end[here] - begin[i],
                   [self.ids[k] for k in items[own[i]:own[i + 1]] if k >= 0])


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that together cover the same places and neither meet nor overlap."""
    order = np.argsort(start, kind="stable")
    start, reached = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reached[:-1])[:len(start)]
    return start[new], reached[np.append(new[1:], True)[:len(start)]]


def item_pieces(benchmark: DataFrame, id_col: str, text: str, window: int) -> DataFrame:
    """The words of all items, in pieces that share no window: ``item``, ``words``."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    last = F.greatest(F.lit(0), F.ceil((F.size("words") - window + 1) / PIECE).cast("int") - 1)
    return (benchmark.select(F.col(id_col).cast("string").alias("item"), words.alias("words")).where("size(words) > 0")
            .select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("k"))
            .select("item", F.slice("words", F.col("k") * PIECE + 1, PIECE + window - 1).alias("words")))


RESULT = "n_words long, starts array<long>, ends array<long>, items array<string>"


def _scan(rows: DataFrame, benchmark: Benchmark) -> DataFrame:
    """What ``benchmark`` finds in each of ``rows``, whose ``text`` goes."""
    tables = rows.sparkSession.sparkContext.broadcast(benchmark)
    kept = rows.drop("text")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                found = pd.DataFrame(tables.value.find(some["text"].tolist()),
                                     columns=["n_words", "starts", "ends", "items"])
                yield pd.concat([some.drop(columns="text").reset_index(drop=True), found], axis=1)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.mapInPandas(scan, f"{fields}, {RESULT}")


def _joined(found: DataFrame) -> DataFrame:
    """One row for each ``row`` of the scans with different parts of a benchmark."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = [merged(np.asarray(a), np.asarray(b)) for a, b in zip(batch["starts"], batch["ends"])]
            yield batch.assign(starts=[r[0] for r in ranges], ends=[r[1] for r in ranges])

    all_of = lambda c: F.flatten(F.collect_list(c)).alias(c)
    return found.groupBy("row").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), all_of("starts"), all_of("ends"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    ).mapInPandas(join, found.schema)


def find_test_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                       item_col: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       most_words: int = MOST_WORDS) -> DataFrame:
    """What of ``benchmark`` stands in each row of ``docs``.

    Columns: the id, ``n_words``, ``hits`` (ranges of words, ``start`` and
    ``end``, that lie in an occurrence; the end is exclusive, and ranges don't
    touch) and ``items`` (ids of the items found, as sorted strings). Case of
    ASCII letters and everything between words are ignored. An item with fewer
    words than ``window`` must occur as a whole; one without words is never found.

    Null and empty texts have no words. Repeated rows are searched each;
    repeated items count once; an item without an id makes hits but isn't
    listed. Either table may be empty.

    A task holds the tables of at most about ``most_words`` benchmark words. A
    larger benchmark is dealt into parts, each searched in all documents.
    """
    pieces = item_pieces(benchmark, item_col, item_text, window)
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = max(1, -(-total // most_words))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    if parts > 1:  # the row numbers must be the same for every part
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
        pieces = stored(pieces.withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(parts))), "test-passages")
    found = []
    for part in range(parts):
        own = pieces.where(F.col("part") == part) if parts > 1 else pieces
        items = own.select("item", "words").toPandas()
        scanned = _scan(rows, Benchmark(items["item"].tolist(), items["words"].tolist(), window))
        found.append(stored(scanned, "found-passages") if parts > 1 else scanned)
    result = found[0]
    if parts > 1:
        for more in found[1:]:
            result = result.unionByName(more.where("size(items) > 0 OR size(starts) > 0"))
        result = _joined(result)
    hits = F.transform(F.arrays_zip("starts", "ends"), lambda r: F.struct(r["starts"].alias("start"), r["ends"].alias("end")))
    return result.select(F.col("id").alias(id_col), "n_words", hits.alias("hits"), "items")

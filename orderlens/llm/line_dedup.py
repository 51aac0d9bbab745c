"""Removing passages that already stood elsewhere.

A passage is a run of at least ``MIN_WORDS`` words, wherever line breaks fall.
Texts are read as overlapping lines of half that length, one from each word on.
In every run of ``MIN_WORDS`` words, the line with the smallest hash is the
fingerprint, so each repeated passage is sure to share one. Neighbouring runs
with the same fingerprint form a stretch. Stretches that occur again as a whole
go at once; where only the fingerprint occurs again, the match is extended to
both sides by comparing the single runs around it. All words that repeated runs
cover go, except at the first place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import text_hashes as th
from orderlens.llm.common import finished, parted_by_keys, stored

MIN_WORDS = 50

# A word with the white space behind it; the first also has that before it.
PIECE = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


class Runs(NamedTuple):
    """Every run of a number of words in some texts."""

    text: np.ndarray         # which text
    first: np.ndarray        # its first word there
    content: np.ndarray      # hash of its words
    fingerprint: np.ndarray  # smallest line hash in it
    stretch: np.ndarray      # where each stretch of runs with one fingerprint starts


def runs_of_words(texts: list[str], min_words: int = MIN_WORDS) -> Runs:
    codes, starts = th.characters(texts)
    words, places = th.word_hashes(codes)
    n = len(words) - min_words + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    text = np.searchsorted(starts, places, side="right") - 1
    size = (min_words + 1) // 2
    lines = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        lines = lines * np.uint64(0x100000001B3) + words[k:k + len(lines)]
    lines = th.mix(lines)
    smallest = np.arange(n) + np.lib.stride_tricks.sliding_window_view(lines, min_words - size + 1).argmin(axis=1)
    # The first and the last line cover the run.
    content = th.mix(lines[:n] * np.uint64(0x9E3779B97F4A7C15) + lines[min_words - size:])
    inside = np.flatnonzero(text[:n] == text[min_words - 1:])
    smallest, text = smallest[inside], text[inside]
    return Runs(text, inside - np.searchsorted(places, starts)[text], content[inside].view(np.int64),
                lines[smallest].view(np.int64), np.flatnonzero(np.diff(smallest, prepend=-1)))


def kept_words(gone: np.ndarray) -> list[dict[str, int]]:
    """What is left between ranges of words, as first word and number; the last
    entry has no end, given as -1. A range is one integer: its first word times
    2^32, plus the word after its last."""
    gone = np.sort(gone)
    first, end = gone >> 32, gone & 0xFFFFFFFF
    reached = np.maximum.accumulate(np.append(0, end))
    gaps = np.flatnonzero(first > reached[:-1])
    return [*({"at": int(reached[i]), "n": int(first[i] - reached[i])} for i in gaps), {"at": int(reached[-1]), "n": -1}]


PLACE = ("doc", "version", "first")


def _first_places(places: DataFrame, *key: str) -> DataFrame:
    """Where each ``key`` stands first, as ``origin``, and its number of places ``n``.

    Grouping keeps one row per task for a passage, however many documents share it.
    """
    return places.groupBy(*key).agg(F.min(F.struct(*PLACE)).alias("origin"), F.count("*").alias("n"))


def _later(places: DataFrame, origins: DataFrame, key: str) -> DataFrame:
    """Those of ``places`` whose ``key`` stood before, with its ``origin``."""
    again = stored(origins.where("n > 1").select(key, "origin"), "repeated")
    maybe, _ = parted_by_keys(places, [F.col(key)], again.select(key))
    return maybe.join(again, key).where(F.struct(*PLACE) != F.col("origin"))


def repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Ranges of words that stood before, by document and place: ``doc``,
    ``version``, ``first`` and ``end`` (the word after the last).

    ``docs`` has the columns ``doc``, ``version`` (a hash of the text) and
    ``text``. Where a passage repeats itself within one document, overlapping
    its first place, only what lies behind that place is given.
    """
    kind = docs.schema["doc"].dataType.simpleString()

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, some in th.batches_of_texts(batch["text"].tolist()):
                runs = runs_of_words(some, min_words)
                if not len(at := runs.stretch):
                    continue
                sizes = np.diff(at, append=len(runs.text))
                place = (np.arange(len(runs.text)) - np.repeat(at, sizes)).astype(np.uint64)
                whole = np.add.reduceat(th.mix(runs.content.view(np.uint64) + th.mix(place)), at)
                rows = batch.iloc[start + runs.text[at]]
                yield pd.DataFrame({
                    "doc": rows["doc"].array, "version": rows["version"].array, "first": runs.first[at],
                    "size": sizes, "fingerprint": runs.fingerprint[at], "stretch": whole.view(np.int64)})

    def single_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, some in th.batches_of_texts(batch["text"].tolist()):
                runs = runs_of_words(some, min_words)
                at = runs.stretch
                wanted = np.zeros(len(at), bool)
                cuts = np.searchsorted(runs.text[at], np.arange(len(some) + 1))
                for i, firsts in enumerate(batch["firsts"].iloc[start:start + len(some)]):
                    a, b = cuts[i], cuts[i + 1]
                    wanted[a:b] = np.isin(runs.first[at[a:b]], firsts)
                keep = np.flatnonzero(np.repeat(wanted, np.diff(at, append=len(runs.text))))
                rows = batch.iloc[start + runs.text[keep]]
                yield pd.DataFrame({"doc": rows["doc"].array, "version": rows["version"].array,
                                    "first": runs.first[keep], "content": runs.content[keep]})

    def with_shared_fingerprint() -> DataFrame:
        every = stored(texts.mapInPandas(
            stretches, f"doc {kind}, version long, first int, size int, fingerprint long, stretch long"), "stretches")
        shared = stored(every.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint"),
                        "shared-fingerprints")
        return parted_by_keys(every, [F.col("fingerprint")], shared)[0]

    texts = docs.where("text IS NOT NULL")
    # Most fingerprints occur once. What they stand for repeats nothing, so only the rest is kept and shuffled.
    found = finished(docs.sparkSession, with_shared_fingerprint, "shared-stretches")

    # One place of each stretch is enough to compare it with others of its fingerprint.
    distinct = stored(_first_places(found, "fingerprint", "stretch"), "first-places")
    several = stored(distinct.groupBy("fingerprint").agg(F.count("*").alias("m")).where("m > 1").select("fingerprint"),
                     "several")
    maybe, _ = parted_by_keys(distinct, [F.col("fingerprint")], several)
    around = stored(maybe.join(several, "fingerprint", "left_semi").select("origin.*")
                    .groupBy("doc", "version").agg(F.collect_set("first").alias("firsts"))
                    .select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "firsts"), "around")
    searched, _ = parted_by_keys(texts, [F.col("doc"), F.col("version")], around.select("_doc", "_version"))
    singles = stored(searched.join(around, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")))
                     .select("doc", "version", "text", "firsts")
                     .mapInPandas(single_runs, f"doc {kind}, version long, first int, content long"), "runs")

    own = F.when(F.col("origin.doc").eqNullSafe(F.col("doc")) & (F.col("origin.version") == F.col("version")),
                 F.col("origin.first") + min_words).otherwise(0)
    later = (_later(found, distinct, "stretch").select("doc", "version", "first", "size", "origin")
             .unionByName(_later(singles, _first_places(singles, "content"), "content")
                          .select("doc", "version", "first", F.lit(1).alias("size"), "origin")))
    return (later.select("doc", "version", F.greatest("first", own).alias("first"),
                         (F.col("first") + F.col("size") + min_words - 1).alias("end"))
            .where("first < end"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the words of repeated passages, and ``words_removed``.

    The first place, by id and then by word, keeps its passage. Every row is
    returned; a document that repeats others throughout has an empty text.
    Null and empty texts stay as they are. Rows with the same id and text count
    as one place, so exact copies of a row are all kept. An input column
    ``words_removed`` is replaced.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_doc": batch["doc"], "_version": batch["version"],
                                "_kept": [kept_words(gone) for gone in batch["gone"]]})

    # The original row travels as one column, so that none of its names can clash
    # and its text is shuffled once.
    rows = docs.select(F.struct("*").alias("_row"))
    value, key = F.col("_row")[text], [F.col("_row")[id_col], F.xxhash64(F.col("_row")[text])]
    kept = finished(
        docs.sparkSession,
        lambda: repeated_words(rows.select(key[0].alias("doc"), key[1].alias("version"), value.alias("text")), min_words)
        .groupBy("doc", "version")
        .agg(F.collect_set(F.shiftleft(F.col("first").cast("long"), 32) + F.col("end")).alias("gone"))
        .mapInPandas(merge, f"_doc {kind}, _version long, _kept array<struct<at:int,n:int>>"), "kept-words")
    left = F.flatten(F.transform("_kept", lambda r: F.slice(
        "_pieces", r["at"] + 1, F.when(r["n"] < 0, F.size("_pieces")).otherwise(r["n"]))))
    changed = F.col("_kept").isNotNull()

    def columns(new_text: Column, removed: Column) -> list[Column]:
        return [*(new_text.alias(c) if c == text else F.col("_row")[c].alias(c)
                  for c in docs.columns if c.lower() != "words_removed"), removed.alias("words_removed")]

    # Documents that lose nothing aren't shuffled.
    some, rest = parted_by_keys(rows, key, kept.select("_doc", "_version"))
    cut = (some.join(kept, key[0].eqNullSafe(F.col("_doc")) & (key[1] == F.col("_version")), "left")
           .withColumn("_pieces", F.when(changed, F.regexp_extract_all(value, F.lit(PIECE), F.lit(0))))
           .withColumn("_left", F.when(changed, left)))
    return cut.select(*columns(F.when(changed, F.array_join("_left", "")).otherwise(value),
                               F.when(changed, F.size("_pieces") - F.size("_left")).otherwise(0))
                      ).unionAll(rest.select(*columns(value, F.lit(0))))

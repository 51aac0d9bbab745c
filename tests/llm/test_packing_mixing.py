"""Packing and mixing against plain recomputations. All texts are made up."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import mixing, packing

SCHEMA = "doc_id long, text string, source string, size string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    long = "the quick brown fox, 12 times over it's lazy dog\n" * 900
    rows = [(1, "Hello world", "b"), (2, None, "b"), (3, "", None), (4, long, "a"), (5, " \t\n ", "a"),
            (6, "naïve café — 東京 🙂 <|endoftext|> x", None), (7, "same text", "c"), (7, "same text", "c"),
            *[(10 + i, f"document {i} " * (i % 40 + 1), "abc"[i % 3]) for i in range(150)]]
    return spark.createDataFrame([(*r, "own", "column") for r in rows], SCHEMA).repartition(5, "doc_id")


def test_pieces_hold_every_id_once_and_leave_no_gap(docs):
    coder = Tokenizer.from_file(packing.default_tokenizer())
    want = sorted((r.doc_id, tuple(coder.encode(r.text or "", add_special_tokens=False).ids + [0]))
                  for r in docs.collect())
    pieces = packing.pack(docs).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = tuple(np.frombuffer(p.ids, "<u4").tolist())
        assert len(ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append((p.start, ids, p.doc_tokens))
    for key, places in sequences.items():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at == 1024 or key == max(sequences)
    total = {d: sum(len(ids) for i, ids in want if i == d) for d, _ in want}
    assert {d: sum(len(i) for _, i, _ in p) for d, p in found.items()} == total
    for d, ids in want:
        if d != 7:
            assert tuple(x for _, part, _ in sorted(found[d]) for x in part) == ids
            assert {n for *_, n in found[d]} == {len(ids)}


@pytest.mark.parametrize("text", [
    "a" + " " * 2_000_000 + "b", "\n" * 1_200_000 + "x  y" + "\u3000" * 600_000, " " * 1_100_000, "so on " * 100_000])
def test_very_long_white_space(text):
    coder = packing.Coder(*packing.byte_vocabulary(packing.default_tokenizer()))
    plain = Tokenizer.from_file(packing.default_tokenizer())
    assert coder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_padded_sequences(docs):
    pieces = packing.pack(docs, length=64)
    rows = packing.sequences(pieces, 64).collect()
    assert {len(r.ids) for r in rows} == {256}
    assert len(rows) == pieces.agg(F.max("sequence_id")).first()[0] + 1


def test_packing_an_empty_table(docs):
    assert packing.pack(docs.where("false")).count() == 0


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight; cap, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_mix_reaches_each_target(docs):
    rows = mixing.mix(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((r.text or "").split())
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    target = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 1
    again = mixing.mix(docs.repartition(3)).select("doc_id", "taken").collect()
    assert sorted(again) == sorted((r.doc_id, r.taken) for r in rows)


def test_mixed_documents_hold_the_words_taken(docs):
    taken = {r.doc_id: r.n for r in mixing.mix(docs).groupBy("doc_id").agg(F.sum("taken").alias("n")).collect()}
    out = mixing.mixed_documents(docs.select("doc_id", "text", "source"))
    assert out.columns == ["doc_id", "text", "source"]
    words = defaultdict(int)
    for r in out.collect():
        words[r.doc_id] += len(r.text.split())
    assert words == {d: n for d, n in taken.items() if n}


def test_mixing_tables_without_words(docs):
    assert mixing.mix(docs.where("false")).count() == 0
    assert {r.taken for r in mixing.mix(docs.where("doc_id IN (2, 3, 5)")).collect()} == {0}

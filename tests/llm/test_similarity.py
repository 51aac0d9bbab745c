"""Similarity joins against all pairs. All texts and vectors are made up."""

import random

import numpy as np
import pytest

from orderlens.llm import embedding_dedup, graph, jaccard_join


def by_brute_force(ids, linked):
    """(links, smallest reachable id) of each id."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    n = dict.fromkeys(ids, 0)
    for a, b in linked:
        n[a] += 1
        n[b] += 1
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return {i: (n[i], root(i)) for i in ids}


def as_found(df, key):
    rows = df.collect()
    assert all(r.kept == (r[key] == r.component_id) for r in rows)
    return {r[key]: (r.n_links, r.component_id) for r in rows}


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(10, 60)] + [(3, 59), (7, 7)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, 5, *range(10, 60))}


def shingle_set(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    # Small limits, so that few documents go through splits and blocks.
    monkeypatch.setattr(jaccard_join, "SMALL", 8)
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    rnd = random.Random(1)
    new = lambda n: [f"{rnd.choice('abcdefgh')}{rnd.randrange(500)}" for _ in range(n)]
    shared, base = new(30), new(120)
    texts = [None, "", " \n", "one two", "one two", "one  two\n", "one two three four five"]
    for _ in range(40):  # near copies of one text
        copy = list(base)
        copy[rnd.randrange(120)] = "edited"
        texts.append(" ".join(copy))
    texts += [" ".join(shared + new(100)) for _ in range(60)]  # a passage that many have
    for _ in range(30):
        a = new(rnd.randrange(20, 200))
        b = list(a)
        for _ in range(rnd.randrange(4)):
            b[rnd.randrange(len(b))] = "other"
        texts += [" ".join(a), " ".join(b)]
    texts += [" ".join(base)] * 20
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_links int").repartition(4)
    sets = [shingle_set(t or "") for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert as_found(jaccard_join.near_duplicates(df), "doc_id") == by_brute_force(range(len(texts)), pairs)
    assert jaccard_join.near_duplicates(df.where("false")).count() == 0


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PER_CELL", 16)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16)).astype("f4")
    x[100:200] = x[99] + 0.1 * rng.normal(size=(100, 16))
    x[200:300] = x[:100] + 0.25 * rng.normal(size=(100, 16))
    x[300:330] = x[0]
    x[330:340] = 2 * x[1]
    label = [int(v) for v in rng.integers(0, 2, 600)]
    label[99:330] = [1] * 231
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    rows += [(600 + i, v, 1) for i, v in enumerate(odd)] + [(700, x[0].tolist(), None), (701, x[0].tolist(), None)]
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1)[:, None]
    cosine = unit @ unit.T
    pairs = [(i, j) for i in range(600) for j in range(i) if label[i] == label[j] and cosine[i, j] >= 0.93] + [(606, 607)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    want = by_brute_force([r[0] for r in rows], pairs)
    got = as_found(embedding_dedup.near_vectors(df), "vec_id")
    assert sum(n for n, _ in got.values()) >= 0.99 * 2 * len(pairs)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want)
    assert embedding_dedup.near_vectors(df.where("false")).count() == 0


@pytest.mark.parametrize("size", [1, 5])
def test_cells_are_visited_nearest_first(size):
    rng = np.random.default_rng(size)
    left, right = rng.random(size), rng.random(size + 2)
    order = np.argsort((left[:, None] + right[None, :]).ravel(), kind="stable")
    assert embedding_dedup.visit(left, right, 10**6) == order.tolist()


def test_cells_are_ranked_without_visiting_them():
    rnd = np.random.default_rng(2)
    left, right = rnd.random(9), rnd.random(7)
    order = embedding_dedup.visit(left, right, 63)
    assert [embedding_dedup.nearer_cells(left, right, *divmod(cell, 7)) for cell in order] == list(range(63))

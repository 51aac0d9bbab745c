"""Runs of repeated words against a search of every period. All texts are made up."""

import random

import pytest

from orderlens.llm import repetitions


def by_brute_force(words):
    """(start, length, smallest period) of all runs, in order of start and period."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1 if end == start else end
    return [(s, n, p) for s, p, n in sorted((s, p, n) for (s, n), p in found.items())]


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_words(random_):
    words = [str(random_.randrange(random_.choice([1, 2, 3, 50]))) for _ in range(random_.choice([11, 12, 13, 60, 250]))]
    for _ in range(random_.randrange(4)):
        start = random_.randrange(len(words))
        period = 1 + random_.randrange(max(1, (len(words) - start) // 2))
        for i in range(start + period, random_.randrange(start, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_search_of_every_period(spark):
    random_ = random.Random(8)
    texts = [random_words(random_) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(" ".join(t) for t in texts)), "doc_id long, text string")
    rows = repetitions.find_repetitions(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = by_brute_force(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapsed(texts[row.doc_id], want)


def test_odd_texts_rows_and_columns(spark):
    poem = "la di da di " * 4  # the wide space is no ASCII white space, so part of a word
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (None, poem, "x"), (4, poem, "x"), (4, poem, "x"),
            (5, "so\x0bso\x0cso\rso " * 3, "x")]
    got = repetitions.find_repetitions(spark.createDataFrame(rows, "id int, body string, runs string"), "id", "body")
    assert got.columns == ["id", "runs", "collapsed"]
    found = sorted(((r.id or 0), [tuple(x) for x in r.runs], r.collapsed) for r in got.collect())
    once = [(0, 12, 3)]
    assert found == [(0, once, "la di da di"), (1, [], ""), (2, [], ""), (3, [], ""), (4, once, "la di da di"),
                     (4, once, "la di da di"), (5, [(0, 12, 1)], "so")]
    assert repetitions.find_repetitions(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("unit, times", [(["on"], 200_000), (["on"] * 999 + ["off"], 200)])
def test_very_long_repetitions(unit, times):
    [(start, length, period)] = repetitions.runs_of_texts([[w.encode() for w in unit * times]])
    at = length.argmax()
    assert (start[at], length[at], period[at]) == (0, len(unit) * times, len(unit))

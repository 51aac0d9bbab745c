"""Benchmark passages against a comparison at every word. All texts are made up."""

import random
import re

import pytest

from orderlens.llm import decontamination


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_brute_force(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    found.update([] if item is None else [str(item)])
    return len(words), sorted(hit), sorted(found)


def as_found(rows):
    return [(r.n_words, [i for h in r.hits for i in range(h.start, h.end)], r["items"]) for r in rows]


def made_up(random_):
    new = lambda n: [random_.choice(["Ein", "zwei", "drei", "vier", "fünf", "6", "l'eau", "日本", "end"]) for _ in range(n)]
    items = [(i, " ".join(new(random_.choice([0, 1, 4, 9, 10, 11, 30])))) for i in range(30)]
    items += [items[5], (None, " ".join(new(12))), (99, None), (100, items[6][1]), (101, "Zwei-drei! " * 9)]
    texts = [None, "", "...", "EIN"]
    for _ in range(120):
        text = new(random_.randrange(60))
        for _ in range(random_.randrange(3)):
            passage = (random_.choice(items)[1] or "").split()
            at = random_.randrange(len(text) + 1)
            text[at:at] = passage[random_.randrange(3):]
        texts.append(random_.choice([" ", ", ", "\n"]).join(text))
    return items, texts


@pytest.mark.parametrize("most_words", [1_000_000, 60])
def test_hits_equal_a_comparison_at_every_word(spark, most_words):
    """Also with a benchmark that has to be searched in several parts."""
    items, texts = made_up(random.Random(5))
    items = [i for i in items if len(words_of(i[1])) != 1]  # single words would hit everything
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string").coalesce(1)
    found = decontamination.find_test_passages(
        docs, spark.createDataFrame(items, "item_id long, text string"), most_words=most_words)
    key = lambda r: (r[0], r[1], r[2])
    got = as_found(found.collect())
    assert sorted(got, key=key) == sorted((by_brute_force(t, items) for t in texts), key=key)
    assert all(a.end < b.start for r in found.collect() for a, b in zip(r.hits, r.hits[1:]))


def test_long_items_are_cut_without_losing_a_window(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE", 7)
    monkeypatch.setattr(decontamination, "CHUNK", 16)
    for n in (9, 10, 16, 17, 40):
        text = " ".join(f"w{i}" for i in range(n))
        row = decontamination.find_test_passages(
            spark.createDataFrame([(1, f"so {text} on")], "doc_id long, text string"),
            spark.createDataFrame([("q", text)], "item_id string, text string")).first()
        assert (row.n_words, [tuple(h) for h in row.hits], row["items"]) == (n + 2, [(1, n + 1)], ["q"])


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(1, "A b", 5)], "item_id long, text string, words int")
    find = decontamination.find_test_passages
    assert as_found(find(docs, items).collect()) == [(2, [0, 1], ["1"])]
    assert as_found(find(docs, items.limit(0)).collect()) == [(2, [], [])]
    assert find(docs.limit(0), items).count() == 0

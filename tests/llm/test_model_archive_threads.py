"""The quality model, the web archive and quoted conversations. All texts,
pages and chat turns are made up."""

import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm import quality_model, quote_threads, warc
from orderlens.session import scratch_dir


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(4)
    good = lambda: " ".join(rnd.choice(["the", "river", "runs", "slowly", "past", "green", "fields"]) for _ in range(40))
    bad = lambda: " ".join(rnd.choice(["BUY!!", "$$$", "win###", "click***", "the", "now!!"]) for _ in range(40))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(300)]
    docs = [(i, t, 9) for i, t, _ in rows] + [(900, None, 9), (901, "", 9), (902, " \n", 9), (903, "river " * 200_000, 9)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score int"),
            spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, 1), (3, None)], "doc_id long, quality int"))


def test_held_out_documents_are_told_apart(labelled):
    docs, labels = labelled
    seen = labels.where(quality_model.fold(F.col("doc_id")) != 1)
    out = {r.doc_id: r.score for r in quality_model.score(docs, quality_model.fit(docs, seen)).collect()}
    unseen = [r.doc_id for r in docs.where(quality_model.fold(F.col("doc_id")) == 1).where("doc_id < 300").collect()]
    assert len(unseen) > 50
    assert sum((out[i] >= 0.5) == (i % 2 == 1) for i in unseen) >= 0.98 * len(unseen)
    assert out[900] == out[901] == out[902] == 0 and out[903] > 0.5


def test_repetition_is_learned_for_words_never_seen(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefghijklmnop") for _ in range(6))
    rows = [(i, " ".join(word() for _ in range(40)) if i % 2 else " ".join([word()] * 20 + [word()] * 20), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    out = quality_model.score(docs, quality_model.fit(docs.drop("quality"), docs.where("doc_id < 250").drop("text")))
    unseen = out.where("doc_id >= 250").collect()
    assert sum((r.score >= 0.5) == r.quality for r in unseen) >= 0.95 * len(unseen)


def test_without_labels_nothing_is_told(labelled):
    docs, labels = labelled
    model = quality_model.fit(docs, labels.where("quality = 1"))
    assert model is None
    assert {r.score for r in quality_model.score(docs, model).collect()} == {0.0, 0.5}
    assert quality_model.score(docs.where("false"), model).count() == 0


def test_archive_round_trip(spark):
    long = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a.example/", long), (2, None, "short"), (3, "http://b.example/\nx", "short"), (4, "u", None), (5, "u", ""),
            (6, "u", long), (9, "u", long), (9, "u", long), (7, "v", long + "x")]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, payload string")
    path = scratch_dir(spark, "archive-test")
    warc.write_archive(pages, path)
    records = warc.read_archive(spark, path)
    got = records.collect()
    assert sorted((r.page, r.payload.decode()) for r in got) == sorted((p, h or "") for p, _, h in rows)
    assert {(r.page, r.record_type, r.refers_to) for r in got} == {
        (1, "revisit", 9), (6, "revisit", 9), *[(i, "response", None) for i in (2, 3, 4, 5, 7, 9)]}
    for r in got:
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and len(block) == int(fields["Content-Length"]) + 4
        assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(r.payload).hexdigest() == "sha1:" + r.payload_digest
        assert block[:-4].split(b"\r\n\r\n", 1)[1] == (r.payload if r.record_type == "response" else b"")
    assert spark.read.parquet(f"{path}/payloads").count() == 4

    out = scratch_dir(spark, "warc-test")
    warc.export_warc(records, out)
    local = out.removeprefix("file:")
    stored = b"".join(gzip.open(os.path.join(local, f)).read() for f in sorted(os.listdir(local)) if f.endswith(".gz"))
    assert len(stored) == sum(len(r.record) for r in got)


def test_an_archive_of_no_pages(spark):
    path = scratch_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archive(spark, path).count() == 0


def quoted(*turns):
    """The last turn, with all earlier ones as nested quotes."""
    return "\n".join("\n".join(("> " * 0 + ">" * k + " " * (k > 0)) + x for x in t.split("\n"))
                     for k, t in enumerate(reversed(turns)))


def test_conversations_follow_the_quotes(spark):
    a, b, c, d = "How do I\nbake bread?", "With flour.", "And then?", "Wait  an hour."
    rows = [(1, "user", a), (2, "bot", quoted(a, b)), (3, "user", quoted(a, b, c)), (4, "bot", quoted(a, b, c, d)),
            (5, "bot", quoted(a, "Buy some.")), (6, "user", "unrelated"), (7, "user", None), (8, "user", a),
            (9, "bot", f"Too late\n> {d.upper()}"), (10, "bot", "lost\n> nobody wrote this"), (11, "user", quoted("ok", "ok"))]
    df = spark.createDataFrame([(*r, 1) for r in rows], "message_id long, author string, text string, copies int")
    got = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.copies, r.text)
           for r in quote_threads.build_conversations(df).collect()}
    assert got == {
        1: (1, 1, None, 2, a), 2: (1, 2, 1, 1, b), 3: (1, 3, 2, 1, c), 4: (1, 4, 3, 1, d), 5: (1, 2, 1, 1, "Buy some."),
        6: (6, 1, None, 1, "unrelated"), 7: (7, 1, None, 1, ""), 9: (1, 5, 4, 1, "Too late"),
        10: (10, 1, None, 1, "lost"), 11: (11, 1, None, 1, "ok")}
    assert quote_threads.build_conversations(df.where("false")).count() == 0


def test_long_threads_with_trimmed_quotes(spark):
    turns = [f"turn number {i}" for i in range(70)]
    df = spark.createDataFrame([(i, "a", quoted(*turns[max(0, i - 2):i + 1])) for i in range(70)],
                               "message_id long, author string, text string")
    got = {r.message_id: (r.conversation_id, r.turn, r.text) for r in quote_threads.build_conversations(df).collect()}
    assert got == {i: (0, i + 1, turns[i]) for i in range(70)}


def test_messages_without_an_id_are_conversations_of_their_own(spark):
    rows = [(1, "user", "Hello"), (2, "bot", quoted("Hello", "Hi")), (None, "user", "Hello"), (None, "user", "Lost"),
            (None, "bot", quoted("Hello", "Who?")), (3, "bot", quoted("Lost", "Found"))]
    df = spark.createDataFrame(rows, "message_id long, author string, text string")
    got = {tuple(r) for r in quote_threads.build_conversations(df).collect()}
    assert got == {(1, 1, 1, None, 2, "user", "Hello"), (1, 2, 2, 1, 1, "bot", "Hi"), (3, 1, 3, None, 1, "bot", "Found"),
                   (None, 1, None, None, 1, "user", "Lost"), (None, 1, None, None, 1, "bot", "Who?")}


def test_very_long_lines_and_quote_marks(spark):
    rows = [(1, "user", "Hello " * 200_000), (2, "bot", "Yes\n" + ">" * 1_000_000 + " deep"), (3, "bot", "> Hello " * 2)]
    df = spark.createDataFrame(rows, "message_id long, author string, text string")
    got = {r.message_id: (r.conversation_id, len(r.text)) for r in quote_threads.build_conversations(df).collect()}
    assert got == {1: (1, 1_199_999), 2: (2, 3), 3: (3, 0)}

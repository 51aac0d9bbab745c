"""The corpus pipeline on odd documents. All texts are made up."""

import random

import corpus_pipeline
from orderlens.session import scratch_dir


def test_every_stage_takes_odd_documents(spark):
    rnd = random.Random(9)
    good = lambda n: " ".join(rnd.choice("abcdefgh") + str(rnd.randrange(300)) for _ in range(n))
    junk = lambda n: " ".join(rnd.choice(["BUY!!", "$$$", "win###"]) + good(1).upper() for _ in range(n))
    base = good(60)
    texts = [None, "", " \n", base, base, good(40_000), *[good(50) if i % 2 else junk(50) for i in range(60)]]
    rows = [(i, t, None if i % 7 == 0 else "ab"[i % 2], i, "own", 1.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, doc string, score double")
    folder = scratch_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, i % 2) for i in range(6, 66)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = {}
    now, none = docs, docs.where("false")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder)
        assert sorted(now.columns) == sorted(docs.columns), name
        assert stage(spark, none, folder).count() == 0
        kept[name] = {r.doc_id for r in now.select("doc_id").collect()}
    fine = {3, 4, 5, *range(7, 66, 2)}
    assert kept["quality classifier"] == fine
    assert kept["line dedup"] == kept["near duplicates"] == fine - {4}
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == len(kept["source mix"])


def test_near_duplicates_with_repeated_ids(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(3, a), (7, a), (7, b), (7, b), (-5, a + " end"), (None, b), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted((r.doc_id or 0, (r.text or "")[:1]) for r in left.collect()) == [(-5, "a"), (0, "b"), (8, ""), (8, "")]

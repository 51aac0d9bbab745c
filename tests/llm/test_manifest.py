"""Manifest roots and proofs against a plain recursion. All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the others of its runs, from the leaf up."""
    level, at = list(leaves), list(range(len(leaves)))
    proofs = [[] for _ in leaves]
    while len(level) > 1:
        for i, k in enumerate(at):
            proofs[i] += [level[j] for j in range(k - k % 3, min(k - k % 3 + 3, len(level))) if j != k]
        level = [digest("".join(level[k:k + 3])) for k in range(0, len(level), 3)]
        at = [k // 3 for k in at]
    return level[0], proofs


def plain_manifest(rows):
    """(id, leaf) -> (subroot, root, proof); rows are (id, source, leaf)."""
    bytewise = lambda s: (s is not None, (s or "").encode())
    trees = []
    for source in sorted({r[1] for r in rows}, key=bytewise):
        own = sorted(((r[0], r[2]) for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((own, *plain_tree([leaf for _, leaf in own])))
    root, above = plain_tree([t[1] for t in trees])
    return root, [(key, subroot, own + up) for (keys, subroot, proofs), up in zip(trees, above)
                  for key, own in zip(keys, proofs)]


# 730 leaves are one more than a record spans.
SIZES = {None: 1, "": 2, "a": 3, "B": 4, "ä": 9, "z": 10, "big": 730, "\U0001F600": 28}


def test_roots_and_proofs_equal_a_plain_recursion(spark):
    rows = [(i * 7 % 1009, source, digest(f"{source}/{i}")) for source, n in SIZES.items() for i in range(n)]
    rows += [rows[-1], (None, "a", digest("no id")), (5, "a", digest("same id")), (5, "a", digest("same id, other text"))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, source string, leaf string, proof string")
    proved = manifest.prove(docs).withColumn("digests", manifest.proof_digests(F.col("proof"))).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    root, want = plain_manifest(rows)
    assert {r.root for r in proved} == {r.folded for r in proved} == {root}
    key = lambda r: (r[0][1], r[2])
    assert sorted((((r.doc_id, r.leaf), r.subroot, r.digests) for r in proved), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("source", ["a", None])
def test_a_single_document_is_the_root(spark, source):
    row = manifest.prove(spark.createDataFrame([(1, source, "f00")], "doc_id int, source string, leaf string")).first()
    assert (row.subroot, row.root, row.proof) == ("f00", "f00", [])


def test_no_documents(spark):
    assert manifest.prove(spark.createDataFrame([], "doc_id int, source string, leaf string")).count() == 0


def test_leaves_tell_nulls_and_neighbours_apart(spark):
    docs = spark.createDataFrame([(1, "ab", "c", None), (1, "a", "bc", None), (1, "a", "bc", "-")],
                                 "n int, a string, b string, c string")
    got = [r[0] for r in docs.select(manifest.leaf_digest(*map(F.col, docs.columns))).collect()]
    assert got == [digest("1:12:ab1:c-"), digest("1:11:a2:bc-"), digest("1:11:a2:bc1:-")]

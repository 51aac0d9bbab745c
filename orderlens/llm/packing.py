"""Packing tokenised documents into sequences of one length.

Documents are concatenated and cut. The first pass tokenises them, notes each
one's offset within its partition and stores the ids. Partition totals, one
row per partition, are summed in order to give every partition its global
offset. The second pass cuts the stored ids at multiples of the length; a
document that crosses a cut continues in the next sequence as a further
piece. No ids are shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored

LENGTH = 1024
END_ID = 0

# How byte-level vocabularies split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")

# Texts from this length on are searched for white space that is as long; SPLIT
# would go back over it step by step and give up after a million.
LONG = 500_000
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special tokens, with their ids, of a byte-level
    ``tokenizer.json``.

    Such files write each byte as one printable character: printable Latin-1
    characters stand for themselves, the other bytes for those from 256 on.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return ranks, special


class Coder:
    """Encodes texts of any length."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        made = lambda split: tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens=special)
        self.text, self.space = made(SPLIT), lambda: made(r"\s+")

    def encode(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for run in SPACE.finditer(text) if len(text) >= LONG else ():
            if run.end() - run.start() >= LONG:
                # Before other text, the last character goes with that.
                end = run.end() - (run.end() < len(text))
                ids += [self._text(text[at:run.start()]), self.space().encode_to_numpy(text[run.start():end])]
                at = end
        return np.concatenate([*ids, self._text(text[at:])]) if ids else self._text(text)

    def _text(self, text: str) -> np.ndarray:
        return self.text.encode_to_numpy(text, allowed_special="all")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenise(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
             tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Per document its token ids, with ``end_id`` last, as little-endian
    unsigned 32-bit integers in ``ids``, and where it starts in its partition.

    ``tokenizer`` is a byte-level ``tokenizer.json`` on the machine that
    calls this; the tasks get its vocabulary.
    """
    ranks, special = byte_vocabulary(tokenizer or default_tokenizer())
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, special))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(*vocabulary.value)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at:at + 256]
                ids = [np.append(coder.encode(t or ""), end_id).astype("<u4")
                       for t in rows["text"]]
                n = np.array([len(i) for i in ids])
                yield pd.DataFrame({"doc": rows["doc"], "part": part, "start": start + np.cumsum(n) - n,
                                    "tokens": n, "ids": [i.tobytes() for i in ids]})
                start += int(n.sum())

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text"))
            .mapInPandas(encode, f"doc {kind}, part int, start long, tokens long, ids binary"))


def pack(docs: DataFrame, id_col: str = "doc_id", text: str = "text", tokenizer: str | None = None,
         length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    Columns: the id, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens`` (with the end token), ``sequence_id``,
    ``offset`` in the sequence, and ``ids``. Every sequence but the last is
    full. Null and empty texts are an end token alone; texts may have any length,
    also of white space alone; repeated rows are packed each; an empty table
    gives no piece.
    """
    tokens = stored(tokenise(docs, id_col, text, tokenizer, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    first = F.col("base") + F.col("start")
    last = first + F.col("tokens") - 1
    cut = lambda at: F.floor(at / length).cast("long")

    def piece(window):
        begin = F.greatest(window * length, F.col("first")) - F.col("first")
        end = F.least((window + 1) * length - 1, F.col("last")) - F.col("first") + 1
        return F.struct(
            begin.alias("start"), (end - begin).alias("length"), window.alias("sequence_id"),
            (F.col("first") + begin - window * length).alias("offset"),
            F.substring(F.col("ids"), (begin * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"))

    # One row per partition: small enough to send to every task.
    return (tokens.join(F.broadcast(bases), "part")
            .select("doc", "tokens", "ids", first.alias("first"), last.alias("last"))
            .select("doc", "tokens", F.explode(F.transform(
                F.sequence(cut(F.col("first")), cut(F.col("last"))), piece)).alias("piece"))
            .select(F.col("doc").alias(id_col), "piece.start", "piece.length", F.col("tokens").alias("doc_tokens"),
                    "piece.sequence_id", "piece.offset", "piece.ids"))


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = END_ID) -> DataFrame:
    """The packed sequences: ``sequence_id`` and ``ids``, padded to ``length``."""
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    pad = pad_id.to_bytes(4, "little") * length
    return (pieces.groupBy("sequence_id").agg(joined.alias("p"))
            .select("sequence_id", F.substring(F.concat(
                F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"])), F.lit(pad)), 1, length * 4).alias("ids")))

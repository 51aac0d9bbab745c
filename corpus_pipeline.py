"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is
written as Parquet and read again as the next one's ``docs``; all but the last
keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import jaccard_join, jobs, line_dedup, mixing, packing, quality_model
from orderlens.llm.common import WORD, finished, parted_by_keys


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It learns from the folder's ``labels``; without labels of both classes
    only texts without a word go.
    """
    model = quality_model.fit(docs, jobs.read(spark, tables_dir, "labels"))
    scored = quality_model.score(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where("score >= 0.5").select("doc.*")


def first_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stood in earlier documents, and drop documents of which
    nothing is left."""
    other = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("other")
    cut = line_dedup.drop_repeated_passages(docs.select("doc_id", "text", other))
    return (cut.where(F.col("text").rlike(WORD))
            .select(*[F.col("text") if c == "text" else F.col("other")[c].alias(c) for c in docs.columns]))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Where ids repeat, texts tell the documents apart; of equal ones, one row stays.
    """
    # Sorts like the id, then by text.
    name = F.concat(F.hex(F.col("doc_id").bitwiseXOR(F.lit(-2**63))), F.hex(F.xxhash64("text")))
    name = F.lpad(F.coalesce(name, F.hex(F.xxhash64("text"))), 32, "0")
    found = jaccard_join.near_duplicates(docs.select(name.alias("name"), "text"), "name")
    gone = found.where("NOT kept").select(F.col("name").alias("_name")).distinct()
    maybe, rest = parted_by_keys(docs, [name], gone)
    left = maybe.join(gone, name == F.col("_name"), "left_anti").unionAll(rest)
    again = found.where("kept AND n_links > 0").groupBy("name").count().where("count > 1").select(F.col("name").alias("_name"))
    if again.isEmpty():
        return left
    same = left.join(again, name == F.col("_name"), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(again, name == F.col("_name"), "left_anti").unionAll(same)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source up to its share; a document taken twice has two rows."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut to sequences of one length."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", first_passages),
    ("near duplicates", one_of_each),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = finished(spark, lambda: stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

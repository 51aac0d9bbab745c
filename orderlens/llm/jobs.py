"""The corpus operators applied to the tables of a folder.

Each job is a function of ``(spark, tables_dir)``; the folder holds
``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (decontamination, embedding_dedup, jaccard_join, line_dedup, line_rules, mixing, packing,
                           pii, quality_model, warc)
from orderlens.session import scratch_dir


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of near-duplicate embeddings."""
    return embedding_dedup.near_vectors(read(spark, tables_dir, "embeddings"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found per document: counts, a digest of the spans of the
    kinds that are always reported, and all spans as ``kind:start:end``."""
    found = pii.find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    always = F.filter("pii", lambda s: s["kind"].isin(*pii.ALWAYS))
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.ALWAYS],
                        F.sha2(listed(always), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that never saw the held-out third."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").where(quality_model.fold(F.col("doc_id")) != 1)
    scored = quality_model.score(docs, quality_model.fit(docs, labels))
    return scored.select("doc_id", (quality_model.fold(F.col("doc_id")) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a
    checksum of its token ids."""
    pieces = packing.pack(read(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mixing.mix(read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdict per document."""
    judged = line_rules.apply_rules(read(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "words_left")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of near-duplicate documents."""
    return jaccard_join.near_duplicates(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that stood in earlier ones."""
    return line_dedup.drop_repeated_passages(read(spark, tables_dir, "documents")).select(
        "doc_id", "text", "words_removed")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe its records."""
    path = scratch_dir(spark, "archive")
    warc.write_archive(read(spark, tables_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the
    items found."""
    found = decontamination.find_test_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return (found.withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))

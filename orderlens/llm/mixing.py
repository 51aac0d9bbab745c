"""Mixing sources of documents to target weights.

Documents get hash-random keys; within each source they are ordered by key,
and prefix sums of their sizes tell which ones a source's budget reaches. The
sums are distributed: equal ranges of the key are added up first, the range
totals are summed in order, and only then is each range summed by itself, so
a source with most of the corpus is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import WORD, without, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
# Ranges of the random key per source.
RANGES = 4096
ADDED = ("size", "source_size", "target", "taken")


def _targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Per source, its share of the total size by weight, at most ``max_epochs``
    times its own size; what is above goes to the others by weight.

    With sources sorted by limit per weight, those below some level are at
    their limit and all others at that level times their weight. The level
    is the first that the next source's limit allows. This works on one row
    per source.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    by_ratio = Window.orderBy("_ratio", F.col("_source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    pick = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * float(max_epochs)
    return (sizes
            .withColumn("_weight", F.get(pick, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("_ratio", limit / F.col("_weight"))
            .withColumn("_level",
                        (F.sum("source_size").over(everything)
                         - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
                        / (F.sum("_weight").over(everything)
                           - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))))
            .withColumn("_level", F.min(F.when(
                F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(everything)["_level"])
            .select("_source_key", "source_size",
                    F.least(limit, F.coalesce(F.col("_level") * F.col("_weight"), limit)).alias("target")))


def mix(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """Add to each document how many of its words the mix takes.

    Sources, sorted by name with null last, get the weights in turn. Added
    columns, which replace input columns of these names: ``size`` (words),
    ``source_size``, ``target`` (of the source, in words) and ``taken``. A
    source smaller than its target is repeated as a whole; the last pass takes
    documents in random order up to the exact budget, so one document a source
    may be taken in part. The order depends on ``seed`` and the id alone:
    reruns agree. Null and empty texts have size 0 and are never taken;
    repeated rows count as often as they occur; an empty table stays empty.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    name = F.col(source)
    keyed = (without(docs, *ADDED)
             .withColumn("size", word_count(F.col(text)))
             .withColumn("_key", key)
             .withColumn("_range", F.pmod(F.shiftrightunsigned(key, 40), F.lit(RANGES)).cast("int"))
             .withColumn("_source_key", F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name))))
    ranges = (keyed.groupBy("_source_key", "_range")
              .agg(F.sum("size").alias("_range_size"), F.first(source, ignorenulls=True).alias("_source")))
    sizes = ranges.groupBy("_source_key").agg(
        F.sum("_range_size").alias("source_size"), F.first("_source", ignorenulls=True).alias("_source"))
    earlier = Window.partitionBy("_source_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("_source_key", "_range",
                           F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)).alias("_range_start"))
    plan = before.join(_targets(sizes, weights, max_epochs), "_source_key")

    in_range = (Window.partitionBy("_source_key", "_range").orderBy("_key", id_col, "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    budget = F.floor(F.col("target") + 0.5).cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - whole * F.col("source_size")
    start = F.col("_range_start") + F.sum("size").over(in_range) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    mixed = keyed.join(plan, ["_source_key", "_range"]).withColumn("taken", whole * F.col("size") + part)
    kept = [F.col(f"`{c}`") for c in without(docs, *ADDED).columns]
    return mixed.select(*kept, *ADDED)


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    space = r"[\x20\x09-\x0D]"
    pattern = F.concat(F.lit(rf"^(?:{space}*+{WORD}+){{"), n.cast("string"), F.lit("}+"))
    return F.call_function("regexp_extract", text, pattern, F.lit(0))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time that a
    document is taken; the one taken in part is cut after its last word."""
    text = settings.get("text", "text")
    used = [settings.get("id_col", "doc_id"), text, settings.get("source", "source")]
    # The original row travels as one column, so that none of its names can clash.
    whole = docs.select(*used, F.struct("*").alias("_document"))
    mixed = mix(whole, **settings).where("taken > 0").select("_document", "taken", "size")
    left = F.col("taken") - F.col("_pass") * F.col("size")
    passes = F.sequence(F.lit(0), (F.ceil(F.col("taken") / F.col("size")) - 1).cast("int"))
    full = F.col("_document")[text]
    cut = F.when(left < F.col("size"), first_words(full, left)).otherwise(full)
    return (mixed.withColumn("_pass", F.explode(passes))
            .select(F.col("_document").withField(text, cut).alias("_document")).select("_document.*"))

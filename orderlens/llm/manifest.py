"""A Merkle manifest of a dataset, with a proof for each of its documents.

Every document is a leaf. The leaves of a source, in order of their ids, are
hashed in runs of three, level by level, to the source's root; the roots of the
sources are joined in the same way to that of the dataset. A node is stored
under its digest, with the digests below it, so the root alone fixes
everything. One record spans six levels: it lists all digests down to at most
729 nodes, and these lead to the next records.

To prove a document, one descends from the root. The digits of the document's
place choose a child at each level, and the children not chosen are collected.
Documents below the same record share the way to it, so it is walked once.
Reversed, the collected digests lead from the leaf back to the root. All of it
is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored, without

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
LEVELS = 6
SPAN = RUN**LEVELS
# A place fits into a long, so no tree has more levels than this.
POWERS = [RUN**k for k in range(40)]
STEP = "array<struct<left:int,others:array<string>>>"
ADDED = ("subroot", "root", "proof")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and
    itself, or as ``-`` if null."""
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
               for v in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*written), 256)


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def numbered(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 on within each ``tree``, and ``size``, the tree's rows.

    Rows are sorted in ranges over all tasks; each range then starts where the
    earlier ones of its tree end, so a tree of any size is spread.
    """
    by = [F.col(c).asc_nulls_first() for c in [*tree, *order]]
    laid = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("_at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_at", 33)
    # A name for the tree that is never null.
    key = F.to_json(F.struct(*tree)) if tree else F.lit("")
    laid = laid.withColumn("_tree", key).withColumn("_part", part)
    whole = Window.partitionBy("_tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid.groupBy("_tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .select("_tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_n").over(whole).alias("size")))
    return (laid.join(starts, ["_tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .withColumnRenamed("_tree", "tree").drop("_part", "_at", "_shift"))


def _levels_above(size: Column) -> Column:
    """Levels until one node remains of ``size`` nodes."""
    return F.size(F.filter(F.array(*[F.lit(p).cast("long") for p in POWERS]), lambda p: p < size))


def records(leaves: DataFrame) -> list[DataFrame]:
    """The node records above ``leaves`` (``tree``, ``place``, ``size``, ``digest``),
    from the lowest on: ``tree``, ``place``, ``digest`` and ``levels``.

    ``levels`` holds the digests below the node, lowest level first, and last
    the node itself. A tree with one leaf has a record without a level above it.
    """
    def joined(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.size(level) / RUN).cast("int") - 1)
        return F.transform(runs, lambda i: _node(F.slice(level, i * RUN + 1, RUN)))

    nodes, out = leaves.select("tree", "place", "digest", _levels_above(F.col("size")).alias("above")), []
    while True:
        steps = F.slice(F.array(*[F.lit(k) for k in range(LEVELS)]), F.lit(1), F.least("above", F.lit(LEVELS)))
        lowest = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
        level = stored(
            nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("place"), "above").agg(lowest.alias("lowest"))
            .withColumn("levels", F.aggregate(steps, F.array("lowest"), lambda done, _: F.concat(
                done, F.array(joined(F.element_at(done, -1))))))
            .select("tree", "place", "above", F.element_at(F.element_at("levels", -1), 1).alias("digest"), "levels"),
            "nodes")
        out.append(level.drop("above"))
        nodes = level.where(F.col("above") > LEVELS).select(
            "tree", "place", "digest", (F.col("above") - LEVELS).alias("above"))
        if nodes.isEmpty():
            return out


def _chosen(levels: Column, place: Column) -> Column:
    """Descend within a record to the lowest node ``place``: at each level, how
    many of the children not chosen lie to the left, and their digests."""
    def step(k: Column) -> Column:
        at = F.floor(place / F.get(F.array(*[F.lit(p) for p in POWERS[:LEVELS]]), k)).cast("int")
        left = at % RUN
        run = F.slice(F.get(levels, k), at - left + 1, RUN)
        return F.struct(left.alias("left"), F.concat(F.slice(run, F.lit(1), left),
                                                     F.slice(run, left + 2, RUN)).alias("others"))

    down = F.array(*[F.lit(k) for k in reversed(range(LEVELS))])
    high = F.size(levels) - 1
    return F.transform(F.slice(down, LEVELS + 1 - high, high), step)


def descend(starts: DataFrame, stack: list[DataFrame]) -> DataFrame:
    """The lowest records of all trees, each with the ``way`` to it from the root.

    ``starts`` has a row per tree: its root ``digest`` and the ``way`` there.
    Records are found by digest alone; equal ones are stored once.
    """
    reached, lowest = starts.select("tree", F.lit(0).cast("long").alias("place"), "digest", "way"), []
    for height in reversed(range(len(stack))):
        by_digest = stack[height].select("digest", "levels").dropDuplicates(["digest"])
        here = reached.join(by_digest, "digest", "left")
        if height == 0:
            return here.where("levels IS NOT NULL").select("tree", "place", "levels", "way")
        # Lower trees have no record at this height; they wait for theirs.
        below = here.where("levels IS NOT NULL").select(
            "tree", "place", "levels", "way", F.posexplode(F.get("levels", F.lit(0))).alias("i", "digest"))
        reached = stored(here.where("levels IS NULL").select("tree", "place", "digest", "way").unionByName(
            below.select("tree", (F.col("place") * SPAN + F.col("i")).alias("place"), "digest",
                         F.concat("way", _chosen(F.col("levels"), F.col("i"))).alias("way"))), "reached")


def ways_to(leaves: DataFrame, starts: DataFrame, stack: list[DataFrame]) -> DataFrame:
    """``leaves`` with the ``way`` from the root to each. Their records grow with
    the data, so both sides are shuffled at every size."""
    segments = descend(starts, stack).select(
        F.col("tree"), F.col("place").alias("_segment"), "levels", F.col("way").alias("_way"))
    return (leaves.withColumn("_segment", F.floor(F.col("place") / SPAN))
            .join(segments.hint("merge"), ["tree", "_segment"])
            .withColumn("way", F.concat("_way", _chosen(F.col("levels"), F.col("place") % SPAN)))
            .drop("_segment", "_way", "levels"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the digests of its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, step: _node(F.concat(
        F.slice(step["others"], F.lit(1), step["left"]), F.array(node),
        F.slice(step["others"], step["left"] + 1, RUN))))


def proof_digests(proof: Column) -> Column:
    """All digests of a proof in order, from the leaf's neighbours up."""
    return F.flatten(F.transform(proof, lambda step: step["others"]))


def prove(leaves: DataFrame, leaf: str = "leaf", id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """Build the manifest over ``leaves`` and prove each row.

    ``leaf`` holds the digests. Added columns, which replace input columns of
    these names: ``subroot`` (of the row's source), ``root``, and ``proof``,
    which ``fold`` takes: per level, from the leaf up, how many digests stand
    left of the node, and the digests. Rows with the same id are ordered by
    their digests. A null source is a source of its own, a null id comes first;
    an empty table has no root and gives no rows. Other columns are kept.
    """
    # The original row travels as one column, so that none of its names can clash.
    rows = without(leaves, *ADDED)
    placed = stored(numbered(
        rows.select(F.col(source).alias("source"), F.col(id_col).alias("id"), F.col(leaf).alias("digest"),
                    F.struct("*").alias("row")), ["source"], ["id", "digest"]), "leaves")
    stack = records(placed)
    tops = reduce(DataFrame.unionByName, [level.select("tree", "place", "digest", F.lit(h).alias("height"))
                                          for h, level in enumerate(stack)])
    subroots = tops.groupBy("tree").agg(F.max_by("digest", "height").alias("digest"))
    names = placed.groupBy("tree").agg(F.first("source").alias("source"))
    sources = numbered(subroots.withColumnRenamed("tree", "subtree").join(
        names.withColumnRenamed("tree", "subtree"), "subtree"), [], ["source"])
    sources = stored(sources, "sources")
    above = records(sources)
    root = above[-1].select("tree", "digest")
    ways = ways_to(sources, root.withColumn("way", F.array().cast(STEP)), above)
    starts = stored(ways.join(root.select(F.col("digest").alias("root"), "tree"), "tree")
                    .select(F.col("subtree").alias("tree"), "digest", "way", "root"), "subroots")
    proved = ways_to(placed.select("tree", "place", "row"), starts, stack)
    roots = starts.select("tree", F.col("digest").alias("subroot"), "root")
    return proved.join(roots, "tree").select("row.*", "subroot", "root", F.reverse("way").alias("proof"))

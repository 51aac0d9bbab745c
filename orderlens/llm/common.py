"""Pieces shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import scratch_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Whether Spark deletes the shuffle files of a query when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Most bits of the map in ``parted_by_keys``: 32 MB.
MOST_BITS = 1 << 28

# The folders that ``stored`` made in this process and that still exist.
_folders: list[str] = []


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and continue from the files.

    Later reads neither recompute it nor depend on the executors that made
    it. The files stay below the session's checkpoint folder; the shuffle
    files behind them are no longer needed and go at once.
    """
    path, conf = scratch_dir(df.sparkSession, purpose), df.sparkSession.conf
    _folders.append(path)
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """``stored(build())``, without the tables that ``build`` stored on the way.

    Only folders that ``stored`` made during this call are deleted, and only
    once the result, which needs none of them, is complete.
    """
    before = len(_folders)
    result = stored(build(), purpose)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for path in _folders[before:-1]:
        folder = hadoop.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del _folders[before:-1]
    return result


def parted_by_keys(rows: DataFrame, key: list[Column], keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``keys``, and those for which it surely isn't.

    Only the first need to be shuffled to join ``keys``, whose columns are the
    key. Every task gets a map of bits with one set for the hash of each of the
    keys. Its size is limited; with very many keys, more rows are let through,
    and none is ever missed.
    """
    bits = min(MOST_BITS, max(1 << 15, 1 << (64 * keys.count()).bit_length()))
    bit = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(bits)) + 1
    own = bit([F.col(f"`{c}`") for c in keys.columns])
    marks = stored(keys.groupBy(F.bitmap_bucket_number(own).alias("_bucket"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("_bits")), "key-marks")
    place = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    marked = F.coalesce(F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.join(F.broadcast(marks), F.bitmap_bucket_number(bit(key)) == F.col("_bucket"), "left")
    return tuple(looked_up.where(m).drop("_bucket", "_bits") for m in (marked, ~marked))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often or inside
    whatever loop ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that would clash with ``names`` (any case)."""
    clash = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in clash])


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

"""Streaming jobs over the order delivery feed.

* ``ingest_versions``: append every version (order_id, delivered_at) exactly
  once to a durable versions table partitioned by delivery date. Re-delivered
  copies carry the same delivered_at, so each micro-batch only has to look
  at the partitions of its own delivery dates to drop versions already
  written; a replayed batch therefore writes nothing twice. No row is
  dropped for lateness: there is no watermark.
* ``maintain_latest_state``: the current version and the number of versions
  of every fed order, kept by Spark's state store (one state row per order,
  a ``max_by`` and the set of its delivery times). Each batch's updated rows
  are written to a folder named after the batch id (a replayed batch adds
  an identical copy under a new attempt); the current state is the row of
  each order from its latest batch.
* ``maintain_daily_sales``: keeps a saved daily sales table current. Each
  batch looks up what its own orders counted for and changes the days' sums
  by the difference, so its shuffles follow its orders, not the days they
  touch.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from orderlens.operators.latest import latest_per_key
from orderlens.operators.tables import publish_table
from orderlens.plans.feed import MERGED_COLUMNS, apply_order_feed
from orderlens.sources import schemas
from orderlens.sources.shop import stage
from orderlens.streaming import day_sums

VERSIONS_SCHEMA = StructType(schemas.STAGED_FEED.fields
                             + [StructField("delivery_date", DateType(), True)])


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The delivery feed in a landing folder (files at any depth) as a
    stream of staged rows, ``files_per_batch`` files per micro-batch."""
    raw = (spark.readStream.schema(schemas.ORDER_FEED)
           .option("maxFilesPerTrigger", files_per_batch)
           .option("recursiveFileLookup", "true")
           .parquet(landing_dir))
    return stage(raw, "order_feed")


def _run(query_writer, checkpoint_dir: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


@contextmanager
def state_partitions(spark: SparkSession, n: int | None, settings: dict[str, str] | None = None):
    """Streams started within keep their state in ``n`` partitions; None leaves
    the session's number of shuffle partitions. ``settings`` of the session apply
    to them as well.

    Each batch commits every partition, so few orders need few of them. The
    number is fixed with a stream's first batch; restarts keep it.
    """
    wanted = (settings or {}) | ({"spark.sql.shuffle.partitions": str(n)} if n else {})
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


# --------------------------------------------------------------- versions

def read_versions(spark: SparkSession, versions_dir: str) -> DataFrame:
    """The versions table (empty if nothing was written yet)."""
    return spark.read.schema(VERSIONS_SCHEMA).parquet(versions_dir)


def _ensure_versions_table(spark: SparkSession, versions_dir: str) -> None:
    """Create the versions folder if absent; appending no rows to an
    existing table leaves it unchanged."""
    (spark.createDataFrame([], VERSIONS_SCHEMA).write.mode("append")
     .partitionBy("delivery_date").parquet(versions_dir))


def append_new_versions(batch: DataFrame, versions_dir: str) -> DataFrame:
    """Append the batch's versions that the table lacks; returns them."""
    spark = batch.sparkSession
    v = (batch.dropDuplicates(["order_id", "delivered_at"])
         .withColumn("delivery_date", F.to_date("delivered_at")))
    days = [r[0] for r in v.select("delivery_date").distinct().collect()]
    if not days:
        return v.limit(0)
    existing = (read_versions(spark, versions_dir)
                .where(F.col("delivery_date").isin(days))
                .select("delivery_date", "order_id", "delivered_at"))
    fresh = v.join(existing, ["delivery_date", "order_id", "delivered_at"], "left_anti")
    (fresh.select(*[f.name for f in VERSIONS_SCHEMA.fields])
     .write.mode("append").partitionBy("delivery_date").parquet(versions_dir))
    return v


def ingest_versions(spark: SparkSession, landing_dir: str, versions_dir: str,
                    checkpoint_dir: str, files_per_batch: int = 1,
                    available_now: bool = True):
    """Stream the landing folder into the versions table exactly once."""
    _ensure_versions_table(spark, versions_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_versions(batch, versions_dir)

    writer = feed_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write_batch)
    return _run(writer, checkpoint_dir, available_now)


def versions_table(spark: SparkSession, versions_dir: str) -> DataFrame:
    """The versions written so far, in the feed's columns."""
    return read_versions(spark, versions_dir).select(*MERGED_COLUMNS)


# ----------------------------------------------------------- latest state

def latest_state_updates(stream: DataFrame) -> DataFrame:
    """Stateful aggregate: per order, its latest version and its number of
    distinct delivery times (re-delivered copies count once)."""
    cols = [c for c in MERGED_COLUMNS if c != "order_id"]
    return (stream.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.col("delivered_at")).alias("_latest"),
                 F.size(F.collect_set("delivered_at")).cast("bigint").alias("versions"))
            .select("order_id", *[F.col(f"_latest.{c}").alias(c) for c in cols], "versions"))


def maintain_latest_state(spark: SparkSession, landing_dir: str, state_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1,
                          available_now: bool = True, partitions: int | None = None):
    """Keep the current state of every fed order in ``partitions`` parts (see
    ``state_partitions``); each batch's updated rows
    land in ``state_dir/batch_id=N/attempt=…``. A replayed batch writes the
    same rows again under a new attempt, which the reader treats as copies,
    so nothing written earlier is ever replaced or removed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(
            f"{state_dir}/batch_id={batch_id}/attempt={attempt}")

    writer = (latest_state_updates(feed_stream(spark, landing_dir, files_per_batch))
              .writeStream.outputMode("update").foreachBatch(write_batch))
    with state_partitions(spark, partitions):
        return _run(writer, checkpoint_dir, available_now)


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each order's row from the latest batch that updated it (attempts of
    one batch hold identical rows)."""
    log = spark.read.parquet(state_dir).drop("attempt")
    latest = latest_per_key(log, "order_id", "batch_id")
    return latest.drop("batch_id")


def status_counts(state: DataFrame) -> DataFrame:
    """Orders and amount per current status (exact values, NULL included)."""
    return (state.groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("decimal(28,2)").alias("amount")))


# ------------------------------------------------------------ daily sales

def _on_days(df: DataFrame, days: DataFrame) -> DataFrame:
    day = F.to_date(df["order_date"])
    return df.join(days, day.eqNullSafe(days["sale_date"]), "left_semi")


def _within(df: DataFrame, first, last, with_null: bool) -> DataFrame:
    """A plain range test on ``order_date`` that the Parquet scan can use to
    skip row groups; the exact day test follows it."""
    if first is None:
        return df.where(F.col("order_date").isNull()) if with_null else df.limit(0)
    cond = ((F.col("order_date") >= F.lit(first).cast("timestamp_ntz"))
            & (F.col("order_date") < F.date_add(F.lit(last), 1).cast("timestamp_ntz")))
    return df.where(cond | F.col("order_date").isNull() if with_null else cond)


def merged_orders_on_days(snapshot: DataFrame, versions: DataFrame,
                          days: DataFrame) -> DataFrame:
    """The merged orders whose current order date falls on one of ``days``.

    An order's current row can only fall on such a day if its snapshot row
    or one of its versions is dated there, so only those candidate orders
    (with all their versions) are merged: the work follows the touched
    days, not the whole history. The days' range (one small aggregate) is
    also applied as a plain predicate so the scans can skip row groups.
    """
    span = days.agg(F.min("sale_date"), F.max("sale_date"),
                    F.max(F.col("sale_date").isNull().cast("int"))).first()
    first, last, with_null = span[0], span[1], bool(span[2])
    snap = _on_days(_within(snapshot, first, last, with_null), days)
    dated = _on_days(_within(versions, first, last, with_null), days)
    candidates = (snap.select("order_id")
                  .unionByName(dated.select("order_id")).distinct())
    merged = apply_order_feed(snap, versions.join(candidates, "order_id", "left_semi"))
    return _on_days(merged, days)


def maintain_daily_sales(spark: SparkSession, landing_dir: str, snapshot: DataFrame,
                         order_items: DataFrame, products: DataFrame, versions_dir: str,
                         database: str, root: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True,
                         table: str = "daily_sales"):
    """Keep ``database.table`` equal to daily sales over the snapshot merged
    with every version delivered so far.

    The first start sums up the orders as they are then; the sums are kept with
    the progress in ``checkpoint_dir``. Each batch changes them by what its
    orders counted for and count for now, publishes the table and then appends
    its versions, so late versions update past days and an order leaving
    'completed' leaves its day. A batch that is read again after a failure
    isn't added twice.
    """
    _ensure_versions_table(spark, versions_dir)
    sums = day_sums.KeptSums(spark, f"{checkpoint_dir}/day_sums", order_items, products)

    def publish() -> None:
        publish_table(spark, day_sums.daily_sales(sums.latest()), database, table, root)

    if not sums.done:
        sums.add(-1, day_sums.completed_rows(apply_order_feed(snapshot, versions_table(spark, versions_dir))))
    publish()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in sums.done:
            sums.add(batch_id, day_sums.changes_by(batch, snapshot, versions_table(spark, versions_dir)))
        publish()
        append_new_versions(batch, versions_dir)

    writer = feed_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write_batch)
    return _run(writer, checkpoint_dir, available_now)

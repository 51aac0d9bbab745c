"""Orders that are neither completed nor cancelled in time, kept from the order
delivery feed.

The stream's state keeps the versions of each order, and every batch writes how
its orders stand when their time is up to a log. The report compares the log's due
times with the feed's latest delivery, so an order is in it as soon as its time
is up, without another version of it. Each order is reported once; a version
that arrives late but was delivered in time withdraws the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.latest import latest_per_key
from orderlens.operators.tables import new_run_id
from orderlens.session import SETTINGS
from orderlens.streaming.feed_stream import _run, feed_stream, state_partitions
from orderlens.streaming.sales_sums import STATE_STORE, read_log

# Statuses that close an order; compared exactly.
FINAL = ("completed", "cancelled")
REPORT = ("order_id bigint, customer_id bigint, status string, total_amount decimal(18,2), "
          "first_delivered_at timestamp_ntz, due_at timestamp_ntz")
STANDING = f"{REPORT}, closed boolean, seen_at timestamp_ntz"


def order_deadlines(versions: DataFrame, days: int) -> DataFrame:
    """How each delivered order stands when its time is up, ``days`` times 24
    hours after its first delivery."""
    orders = (versions.groupBy("order_id")
              .agg(F.collect_set(F.struct("delivered_at", "customer_id", "status", "total_amount")).alias("versions"),
                   F.min("delivered_at").alias("first_delivered_at"), F.max("delivered_at").alias("seen_at"))
              .withColumn("due_at", F.col("first_delivered_at") + F.make_dt_interval(F.lit(days)))
              .withColumn("in_time", F.filter("versions", lambda v: v["delivered_at"] <= F.col("due_at")))
              .withColumn("last", F.array_max("in_time")))
    closed = F.exists("in_time", lambda v: F.coalesce(v["status"].isin(*FINAL), F.lit(False)))
    return orders.select("order_id", "last.customer_id", "last.status", "last.total_amount", "first_delivered_at",
                         "due_at", closed.alias("closed"), "seen_at")


def maintain_deadlines(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str, days: int = 7,
                       files_per_batch: int = 1, available_now: bool = True, partitions: int | None = None):
    """Keep the log in ``log_dir`` current with the feed; restarts go on from the
    checkpoint and must name the same ``days``. ``partitions``: see ``state_partitions``."""
    def append(standing: DataFrame, batch: int) -> None:
        # Written again after a failure, a batch gets a later attempt, and only that one counts.
        standing.write.mode("errorifexists").parquet(f"{log_dir}/batch={batch}/attempt={new_run_id()}")

    append(spark.createDataFrame([], STANDING), -1)
    standing = order_deadlines(feed_stream(spark, landing_dir, files_per_batch), days)
    with state_partitions(spark, partitions, {STATE_STORE: SETTINGS[STATE_STORE]}):
        return _run(standing.writeStream.outputMode("update").foreachBatch(append), checkpoint_dir, available_now)


def overdue_orders(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every order that was still open when its time was up, as it stood then."""
    log = read_log(spark, log_dir)
    now = log.agg(F.max("seen_at")).first()[0]
    latest = latest_per_key(log, "order_id", "batch")
    return (latest.where(~F.col("closed") & (F.col("due_at") <= F.lit(now).cast("timestamp_ntz")))
            .select(*[c.split()[0] for c in REPORT.split(", ")]))

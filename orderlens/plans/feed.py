"""Applying the delivered order feed to the order snapshot.

The feed carries full order headers, each stamped with ``delivered_at``; the
latest delivered version of an order is its current state. Merging takes,
for every order in the feed, its latest version (NULLs included, status as
delivered), and keeps the snapshot's distinct rows for all other orders.
The merge is idempotent and independent of the order of feed rows, and a
merged snapshot can itself be merged with a later feed increment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.dedupe import distinct_within
from orderlens.operators.latest import latest_per_key
from orderlens.plans import marts

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status",
                 "payment_method", "discount_amount"]
MERGED_COLUMNS = ORDER_COLUMNS + ["delivered_at"]


def _with_delivery(df: DataFrame) -> DataFrame:
    if "delivered_at" in df.columns:
        return df.select(*MERGED_COLUMNS)
    return df.select(*ORDER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("delivered_at"))


def apply_order_feed(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """The snapshot with every fed order replaced by its latest version.

    ``snapshot`` may be the plain order table or an earlier merge result;
    versions it already carries (non-NULL ``delivered_at``) compete with the
    feed's, so applying an older increment never rolls an order back.
    """
    snap = _with_delivery(snapshot)
    versions = feed.select(*MERGED_COLUMNS).unionByName(
        snap.where(F.col("delivered_at").isNotNull()))
    latest = latest_per_key(versions, "order_id", "delivered_at")
    untouched = (distinct_within(snap.where(F.col("delivered_at").isNull()), "order_id")
                 .join(latest.select("order_id"), "order_id", "left_anti"))
    return latest.select(*MERGED_COLUMNS).unionByName(untouched.select(*MERGED_COLUMNS))


def customer_metrics_after_feed(customers: DataFrame, orders: DataFrame, feed: DataFrame,
                                as_of: Column | str | dt.date | None = None) -> DataFrame:
    """Customer recency, frequency and value over the merged orders."""
    return marts.customer_metrics(customers, apply_order_feed(orders, feed), as_of)


def product_performance_after_feed(products: DataFrame, order_items: DataFrame,
                                   orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Completed-order product performance over the merged orders, so late
    status changes move units and revenue."""
    return marts.product_performance(products, order_items, apply_order_feed(orders, feed),
                                     completed_only=True)

"""Approximate and heavy-hitter measures that stay cheap over the full
order history.

Distinct counts over few, large groups (days) use HyperLogLog++ sketches and
percentiles use Spark's quantile summaries; both merge partial sketches
across tasks, so hot days cost no more than any other. Distinct counts over
very many small groups (products) are exact two-phase distinct counts,
which shuffle less than one sketch per group per task would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import is_completed
from orderlens.functions.money import MONEY
from orderlens.plans.marts import completed_orders
from orderlens.session import materialise

# Relative standard deviation of the distinct-count sketches. At 2% a sketch
# has 4096 registers (about 3 KB per group) and an estimate stays within 10%
# of the true count with a margin of five standard deviations.
DISTINCT_RSD = 0.02
# Accuracy of the percentile summaries: rank error at most 1/accuracy.
PERCENTILE_ACCURACY = 1000


def approx_daily_unique_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day of completed orders: exact distinct orders and an estimate
    of distinct paying customers.

    The two are aggregated separately and joined per day: combined, Spark's
    distinct-aggregate plan would keep one sketch per (day, order) group.
    """
    completed = completed_orders(orders)
    exact = (completed.select("sale_date", "order_id").distinct()
             .groupBy("sale_date").agg(F.count(F.lit(1)).alias("exact_orders")))
    approx = (completed.groupBy("sale_date")
              .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))
    return (exact.join(approx, exact["sale_date"].eqNullSafe(approx["sale_date"]))
            .select(exact["sale_date"], "exact_orders", "approx_customers"))


def approx_order_value_percentiles(orders: DataFrame,
                                   accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of completed order value per month."""
    amounts = (completed_orders(orders)
               .where(F.col("sale_date").isNotNull() & F.col("total_amount").isNotNull())
               .withColumn("month", F.trunc("sale_date", "month")))
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (amounts.groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders",
                    *[F.col("q")[i].cast(MONEY).alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


def completed_units(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Positive quantities of lines whose order has a completed row, each
    line counted once."""
    done = orders.where(is_completed()).select("order_id")
    return (order_items.join(done, "order_id", "left_semi")
            .where(F.col("quantity") > 0)
            .select("product_id", "quantity"))


def heavy_hitter_products(orders: DataFrame, order_items: DataFrame,
                          share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all completed units.

    Units per product are exact (a grouping aggregate whose map-side
    partial absorbs the best seller); the total is taken from these sums, so
    the lines are joined once.
    """
    per_product = materialise(completed_units(orders, order_items)
                              .groupBy("product_id").agg(F.sum("quantity").alias("approx_units")))
    total = per_product.agg(F.sum("approx_units")).first()[0] or 0
    return (per_product.where(F.col("approx_units") >= F.lit(share * total))
            .select("product_id", F.col("approx_units").cast("bigint").alias("approx_units"),
                    (F.col("approx_units") / F.lit(float(total))).alias("approx_share")))


def approx_distinct_buyers_per_product(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per product: joined order lines (exact, repeats multiplying) and the
    number of distinct buying customers, over orders of any status.

    The count is exact, which meets any error bound: with very many small
    groups, a sketch per product per task (kilobytes each) would shuffle
    more than the distinct (product, customer) pairs it stands for. The
    pairs are hashed on both columns, so the best seller is spread over
    all tasks.
    """
    headers = (orders.groupBy("order_id", "customer_id")
               .agg(F.count(F.lit(1)).alias("k")))
    joined = order_items.select("order_id", "product_id").join(headers, "order_id")
    buyers = joined.groupBy("product_id", "customer_id").agg(F.sum("k").alias("lines"))
    return (buyers.groupBy("product_id")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.count("customer_id").alias("approx_buyers")))

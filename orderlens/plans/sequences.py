"""Category sequences: what customers buy first, next and after that.

A customer follows a sequence if completed orders on ever later days hold its
categories in that order, with anything in between. The earliest day on which
a sequence can be completed decides whether it can go on, so one row per
customer and sequence is kept. Sequences grow by one category at a time, and
only those that enough customers follow: no longer one can have more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.marts import completed_orders
from orderlens.session import materialise


def category_days(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct days on which each customer bought from a category.

    Purchases without a customer, a day or a known category are left out.
    Products are looked up after repeats are gone, so a product or a customer
    with much of all sales costs few rows.
    """
    done = completed_orders(orders).where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
    bought = (order_items.select("order_id", "product_id")
              .join(done.select("order_id", "customer_id", "sale_date"), "order_id")
              .select("customer_id", "sale_date", "product_id").distinct())
    catalog = products.where("category IS NOT NULL").select("product_id", "category").distinct()
    return bought.join(catalog, "product_id").select("customer_id", "category", "sale_date").distinct()


def category_sequences(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                       min_customers: int = 20, max_length: int = 3) -> DataFrame:
    """Sequences of up to ``max_length`` categories that at least
    ``min_customers`` customers follow: ``sequence``, ``customers``, and
    ``confidence``, the share of those who got as far as its last but one
    category (null for a single category). A category may follow itself."""
    days = materialise(category_days(orders, order_items, products))
    reached = days.groupBy("customer_id", F.array("category").alias("sequence")).agg(F.min("sale_date").alias("ended"))
    levels = []
    for length in range(1, max_length + 1):
        if levels:
            reached = (going_on.join(days, "customer_id").where("sale_date > ended")
                       .groupBy("customer_id", F.concat("sequence", F.array("category")).alias("sequence"))
                       .agg(F.min("sale_date").alias("ended")))
        reached = materialise(reached)
        levels.append(reached.groupBy("sequence").agg(F.count("*").alias("customers"))
                      .where(F.col("customers") >= min_customers))
        going_on = reached.join(levels[-1].select("sequence"), "sequence", "left_semi")
    found = reduce(DataFrame.unionByName, levels)
    before = found.select(F.col("sequence").alias("_start"), F.col("customers").alias("_started"))
    start = F.slice("sequence", 1, F.size("sequence") - 1)
    return (found.join(before, start == F.col("_start"), "left")
            .select("sequence", "customers", (F.col("customers") / F.col("_started")).alias("confidence")))

"""Products bought together: frequent pairs and association rules.

Baskets are the distinct products of each completed order. Products are
counted first and only frequent ones are paired, order by order, so the pairs
of an order grow with the square of its frequent products and no larger
itemsets are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import is_completed
from orderlens.session import materialise


def basket_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per completed order and product in it."""
    done = orders.where(is_completed()).select("order_id")
    return (order_items.join(done, "order_id", "left_semi")
            .select("order_id", F.col("product_id").alias("item")).distinct())


def frequent_items_and_pairs(items: DataFrame, min_orders: int) -> tuple[DataFrame, DataFrame, int]:
    """Products and pairs of products in at least ``min_orders`` baskets, and
    the number of baskets."""
    items = materialise(items)
    n = items.select("order_id").distinct().count()
    frequent = (items.groupBy("item").agg(F.count("*").alias("item_orders"))
                .where(F.col("item_orders") >= min_orders))
    kept = items.join(frequent, "item", "left_semi")
    pairs = (kept.withColumnRenamed("item", "product_a")
             .join(kept.withColumnRenamed("item", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
             .where(F.col("orders") >= min_orders)
             .withColumn("support", F.col("orders") / F.lit(float(max(n, 1)))))
    return frequent, pairs, n


def frequent_product_pairs(orders: DataFrame, order_items: DataFrame,
                           min_orders: int = 20) -> DataFrame:
    """Pairs product_a < product_b in at least ``min_orders`` completed
    baskets, with their basket count and support."""
    return frequent_items_and_pairs(basket_items(orders, order_items), min_orders)[1]


def association_rules(orders: DataFrame, order_items: DataFrame, min_orders: int = 20,
                      min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent from frequent pairs, both directions,
    with confidence and lift, keeping confidence >= ``min_confidence``."""
    singles, pairs, n = frequent_items_and_pairs(basket_items(orders, order_items), min_orders)
    both_ways = (pairs.select(F.col("product_a").alias("antecedent"),
                              F.col("product_b").alias("consequent"), "orders")
                 .unionByName(pairs.select(F.col("product_b").alias("antecedent"),
                                           F.col("product_a").alias("consequent"), "orders")))
    ante = singles.select(F.col("item").alias("antecedent"),
                          F.col("item_orders").alias("antecedent_orders"))
    cons = singles.select(F.col("item").alias("consequent"),
                          F.col("item_orders").alias("consequent_orders"))
    confidence = F.col("orders") / F.col("antecedent_orders")
    return (both_ways.join(ante, "antecedent").join(cons, "consequent")
            .select("antecedent", "consequent", "orders", confidence.alias("confidence"),
                    (confidence * F.lit(float(n)) / F.col("consequent_orders")).alias("lift"))
            .where(F.col("confidence") >= min_confidence))

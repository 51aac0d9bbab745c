"""Sales at every level of month, country and category in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import is_completed
from orderlens.functions.money import MONEY_SUM


def _only_value(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One value per key: the first in binary order where a key has several."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def sales_cube(orders: DataFrame, order_items: DataFrame, products: DataFrame,
               customers: DataFrame) -> DataFrame:
    """Completed sales by month, country and category, with all subtotals.

    Where a dimension is totalled, its value is NULL and its ``all_`` flag true;
    a NULL with a false flag stands for sales without a known value. Repeated
    lines count, repeated orders don't: of an order's completed rows, the one with
    the earliest date and then the smallest customer counts. Orders and customers
    are distinct at every level. Without sales there is no row, not even a total.

    Lines are summed per customer, month and category before the subtotals are
    made, so neither a busy account nor a bestseller meets a join as single rows.
    """
    header = F.min(F.struct(F.col("order_date").isNull().alias("undated"), "order_date",
                            F.col("customer_id").isNull().alias("unknown"), "customer_id")).alias("h")
    sold = (orders.where(is_completed()).groupBy("order_id").agg(header)
            .select("order_id", F.trunc("h.order_date", "month").alias("month"), "h.customer_id"))
    lines = (order_items.join(sold, "order_id")
             .join(_only_value(products, "product_id", "category"), "product_id", "left")
             .groupBy("order_id", "month", "customer_id", "category")
             .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")))
    # Over several categories, an order counts where it is first met.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    per_customer = (lines.withColumn("first", first).groupBy("month", "customer_id", "category")
                    .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                         F.count("*").alias("in_category"), F.count_if("first").alias("orders"))
                    .join(_only_value(customers, "customer_id", "country"), "customer_id", "left"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    is_total = lambda c: F.grouping(c) == 1
    return (per_customer.cube("month", "country", "category")
            .agg(is_total("month").alias("all_months"), is_total("country").alias("all_countries"),
                 is_total("category").alias("all_categories"),
                 F.when(is_total("category"), F.sum("orders")).otherwise(F.sum("in_category")).alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 total("units").alias("units"), total("revenue").cast(MONEY_SUM).alias("revenue")))

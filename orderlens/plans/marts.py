"""The three analytics marts and the tables behind them.

Every mart is one Spark plan over the staged tables. Measures are computed
per join key before a join wherever the arithmetic allows it (counts, sums,
minima and maxima), and repeated rows are folded into a multiplicity ``k``
that weights their measures. This gives exactly the result of joining first
and grouping afterwards, but a hot key (the guest account, the best-selling
product) or a large group of repeated rows is absorbed by the map-side partial
aggregate instead of landing in one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import as_of_date
from orderlens.functions.labels import (
    customer_status,
    customer_tier,
    is_completed,
    performance_category,
    profit_margin_percentage,
    value_segment,
)
from orderlens.functions.money import MONEY, MONEY_SUM, rounded_ratio, weighted
from orderlens.functions.text import full_name

CUSTOMER_KEY = ["customer_id", "full_name", "email", "customer_segment", "country",
                "registration_date"]
PRODUCT_KEY = ["product_id", "product_name", "category", "price", "cost"]


# ---------------------------------------------------------------- customers

def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Per customer_id: orders of any status, completed orders, the sum and
    number of completed amounts, and the first and last order day."""
    done = is_completed()
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count("order_id").alias("n_orders"),
                 F.count_if(done).alias("n_completed"),
                 F.sum(F.when(done, F.col("total_amount"))).alias("revenue"),
                 F.count(F.when(done, F.col("total_amount"))).alias("n_amounts"),
                 F.max(F.to_date("order_date")).alias("last_day"),
                 F.min(F.to_date("order_date")).alias("first_day")))


def customer_keys(customers: DataFrame) -> DataFrame:
    """The columns by which customer rows are told apart."""
    return customers.select(
        "customer_id", full_name().alias("full_name"), "email", "customer_segment",
        "country", F.col("registration_date").cast("date").alias("registration_date"))


def customer_metrics(customers: DataFrame, orders: DataFrame,
                     as_of: Column | str | dt.date | None = None) -> DataFrame:
    """Recency, frequency and value per customer.

    Every customer row is kept, with or without orders. Rows are grouped by
    the six key columns, so identical customer rows merge and count each of
    their orders once per copy. Order counts, tier, dates and recency use
    orders of every status; revenue and its mean use completed orders only.
    ``as_of`` (default: today) only positions the recency labels; it does
    not filter orders.
    """
    as_of = as_of_date(as_of)
    totals = customer_order_totals(orders)
    grouped = (customer_keys(customers).join(totals, "customer_id", "left")
               .groupBy(*CUSTOMER_KEY)
               .agg(F.coalesce(F.sum("n_orders"), F.lit(0)).alias("total_orders"),
                    F.coalesce(F.sum("n_completed"), F.lit(0)).alias("completed_orders"),
                    F.sum("revenue").alias("revenue"),
                    F.sum("n_amounts").alias("n_amounts"),
                    F.max("last_day").alias("last_order_date"),
                    F.min("first_day").alias("first_order_date")))
    revenue = F.coalesce(F.col("revenue").cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))
    return grouped.select(
        *CUSTOMER_KEY,
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("completed_orders").cast("bigint").alias("completed_orders"),
        revenue.alias("total_revenue"),
        rounded_ratio("revenue", "n_amounts").alias("avg_order_value"),
        "last_order_date",
        "first_order_date",
        customer_tier("total_orders").alias("customer_tier"),
        value_segment(revenue).alias("value_segment"),
        customer_status("last_order_date", as_of).alias("customer_status"),
        F.datediff(as_of, F.col("last_order_date")).alias("days_since_last_order"),
    )


# ----------------------------------------------------------------- products

def _weighted_lines(order_items: DataFrame, orders: DataFrame,
                    completed_only: bool) -> DataFrame:
    """Order lines with a weight ``w``: how many times each line enters the
    product measures.

    With ``completed_only`` a line counts once if any row of its order is
    completed and is dropped otherwise. Without it every line counts, once
    per completed row of its order, and at least once (the completed test
    sits in the join condition, so it removes nothing).

    ``first`` marks one line of each order and product, so that orders can be
    counted without a table of all such pairs in memory. The lines are sorted
    for it, and the join uses the same order.
    """
    line_no = F.row_number().over(Window.partitionBy("order_id", "product_id").orderBy("product_id"))
    lines = (order_items.select("order_id", "product_id", "quantity", "unit_price", "total_amount")
             .repartition("order_id")
             .withColumn("first", (line_no == 1) & F.col("order_id").isNotNull()))
    done = orders.where(is_completed()).select("order_id")
    if completed_only:
        return lines.join(done, "order_id", "left_semi").withColumn("w", F.lit(1).cast("bigint"))
    # Only repeated orders weigh more than 1, so only they are looked up.
    k = done.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    return (lines.join(k, "order_id", "left")
            .withColumn("w", F.coalesce(F.col("k"), F.lit(1).cast("bigint")))
            .drop("k"))


def product_sales(order_items: DataFrame, orders: DataFrame,
                  completed_only: bool = False) -> DataFrame:
    """Per product_id: distinct orders, units, revenue, and the sum and count
    of line prices, over the weighted lines."""
    w = F.col("w")
    return (_weighted_lines(order_items, orders, completed_only)
            .groupBy("product_id")
            .agg(F.count_if("first").alias("n_orders"),
                 F.sum(F.col("quantity") * w).alias("units"),
                 F.sum(weighted("total_amount", w)).alias("revenue"),
                 F.sum(weighted("unit_price", w)).alias("price_sum"),
                 F.sum(F.when(F.col("unit_price").isNotNull(), w)).alias("price_n")))


def product_performance(products: DataFrame, order_items: DataFrame, orders: DataFrame,
                        completed_only: bool = False) -> DataFrame:
    """Sales and profitability per catalog product, sold or not.

    By default lines of every order status count, as the source's status
    filter sits in an outer join condition; ``completed_only=True`` counts
    only lines of completed orders. Identical catalog rows merge, doubling
    units and revenue (the distinct order count and mean price stay).
    """
    sales = product_sales(order_items, orders, completed_only)
    grouped = (products.select(*PRODUCT_KEY)
               .join(sales, "product_id", "left")
               .groupBy(*PRODUCT_KEY)
               .agg(F.coalesce(F.max("n_orders"), F.lit(0)).alias("total_orders"),
                    F.coalesce(F.sum("units"), F.lit(0)).alias("total_quantity_sold"),
                    F.sum("revenue").alias("revenue"),
                    F.sum("price_sum").alias("price_sum"),
                    F.sum("price_n").alias("price_n")))
    return grouped.select(
        *PRODUCT_KEY,
        (F.col("price") - F.col("cost")).cast(MONEY).alias("profit_margin"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_quantity_sold").cast("bigint").alias("total_quantity_sold"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        rounded_ratio("price_sum", "price_n").alias("avg_selling_price"),
        performance_category("total_quantity_sold").alias("performance_category"),
        profit_margin_percentage("price", "cost").alias("profit_margin_percentage"),
    )


# -------------------------------------------------------------------- sales

def completed_orders(orders: DataFrame) -> DataFrame:
    """Completed order rows with their calendar sale date."""
    return (orders.where(is_completed())
            .select("order_id", "customer_id",
                    F.to_date("order_date").alias("sale_date"), "total_amount"))


def order_measures(completed: DataFrame, period: str) -> DataFrame:
    """Distinct orders, revenue, mean order value and distinct customers per
    ``period`` column of completed order rows (repeats add revenue)."""
    return (completed.groupBy(period)
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
                 rounded_ratio(F.sum("total_amount"), F.count("total_amount"))
                 .alias("avg_order_value"),
                 F.countDistinct("customer_id").alias("unique_customers")))


def completed_order_lines(orders: DataFrame, order_items: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Lines of completed orders with sale date, customer and category.

    One row per joined combination: repeated order, line or catalog rows
    multiply, and lines of unknown orders or products are absent.
    """
    o = completed_orders(orders).select("order_id", "customer_id", "sale_date")
    lines = order_items.select("order_id", "product_id", "quantity", "unit_price",
                               F.col("total_amount").alias("line_total"))
    return (o.join(lines, "order_id")
            .join(products.select("product_id", "category"), "product_id")
            .select("order_id", "customer_id", "sale_date", "product_id", "category",
                    "quantity", "unit_price", "line_total"))


def category_day_sales(orders: DataFrame, order_items: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Units, line revenue and joined line count per (sale_date, category)
    over completed orders, equal to grouping ``completed_order_lines``.

    Repeated order and catalog rows become multiplicities, and lines are
    summed per (day, product) before the catalog lookup, so the hot product
    costs one partial-aggregate row per task rather than a skewed join.
    """
    o = (completed_orders(orders)
         .groupBy("order_id", "sale_date").agg(F.count(F.lit(1)).alias("k")))
    k = F.col("k")
    per_product = (o.join(order_items.select("order_id", "product_id", "quantity",
                                             "total_amount"), "order_id")
                   .groupBy("sale_date", "product_id")
                   .agg(F.sum(F.col("quantity") * k).alias("units"),
                        F.sum(weighted("total_amount", k)).alias("revenue"),
                        F.sum(k).alias("lines")))
    m = F.col("m")
    catalog = products.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("m"))
    return (per_product.join(catalog, "product_id")
            .groupBy("sale_date", "category")
            .agg(F.sum(F.col("units") * m).alias("units"),
                 F.sum(weighted("revenue", m)).alias("revenue"),
                 F.sum(F.col("lines") * m).alias("lines")))


def top_category_per_day(category_sales: DataFrame) -> DataFrame:
    """The category with the most units per sale_date.

    A NULL unit sum ranks first (it is unknown, not small), and ties go to
    the category first in binary order, NULL last.
    """
    order = Window.partitionBy("sale_date").orderBy(
        F.col("units").desc_nulls_first(), F.col("category").asc_nulls_last())
    return (category_sales.withColumn("rn", F.row_number().over(order))
            .where(F.col("rn") == 1)
            .select("sale_date", "category",
                    F.col("units").cast("bigint").alias("category_quantity")))


def daily_top_category(orders: DataFrame, order_items: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Best-selling category by units for each day with completed lines."""
    return top_category_per_day(category_day_sales(orders, order_items, products))


def category_daily_units_revenue(orders: DataFrame, order_items: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """Units, line revenue and line count per day and category."""
    return (category_day_sales(orders, order_items, products)
            .select("sale_date", "category",
                    F.col("units").cast("bigint").alias("units"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                    F.col("lines").cast("bigint").alias("lines")))


def daily_sales(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed sales per day with the day's best-selling category.

    Order measures and line measures are aggregated apart and joined per
    day, so order revenue is never multiplied by its lines. The category is
    ``Unknown`` when the day has no joined lines, when the winner is NULL,
    and for the row of orders without a date.
    """
    measures = order_measures(completed_orders(orders), "sale_date")
    top = daily_top_category(orders, order_items, products).select(
        "sale_date", F.col("category").alias("top_category"))
    return (measures.join(top, "sale_date", "left")
            .select("sale_date",
                    F.col("total_orders").cast("bigint").alias("total_orders"),
                    "total_revenue", "avg_order_value",
                    F.col("unique_customers").cast("bigint").alias("unique_customers"),
                    F.coalesce(F.col("top_category"), F.lit("Unknown")).alias("top_category")))


def monthly_sales_summary(orders: DataFrame) -> DataFrame:
    """Completed sales per calendar month (first day of the month)."""
    months = completed_orders(orders).withColumn("month", F.trunc("sale_date", "month"))
    return (order_measures(months, "month")
            .select("month",
                    F.col("total_orders").cast("bigint").alias("total_orders"),
                    "total_revenue", "avg_order_value",
                    F.col("unique_customers").cast("bigint").alias("unique_customers")))


def category_monthly_profit(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """What each category earned per month: completed sales less the lines'
    shares of their orders' discounts and the cost of goods.

    Identical order and catalog rows count once, every line counts. Lines are
    summed per (month, product) before the catalog lookup; a line without a
    quantity or a known cost is counted in ``uncosted_lines``.
    """
    sold = (orders.distinct().where(is_completed())
            .select("order_id", F.trunc("order_date", "month").alias("month"), "discount_amount",
                    F.col("total_amount").alias("order_total"))
            .join(order_items.select("order_id", "product_id", "quantity", "total_amount"), "order_id"))
    discount = F.round(F.try_divide(
        (F.col("total_amount") * F.col("discount_amount")).cast("decimal(28,4)"), F.col("order_total")), 2)
    per_product = (sold.groupBy("month", "product_id")
                   .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("gross"),
                        F.sum(discount).alias("discounts"), F.count("*").alias("lines"),
                        F.count_if(F.col("quantity").isNull()).alias("uncounted")))
    money_sum = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    catalog = products.distinct().select("product_id", "category", "cost")
    return (per_product.join(catalog, "product_id", "left")
            .groupBy("month", F.coalesce("category", F.lit("Unknown")).alias("category"))
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 money_sum("gross").alias("gross_revenue"),
                 money_sum("discounts").alias("discounts"),
                 money_sum(F.col("units") * F.col("cost")).alias("cost_of_goods"),
                 F.sum(F.when(F.col("cost").isNull(), F.col("lines")).otherwise(F.col("uncounted")))
                 .alias("uncosted_lines"))
            .select("month", "category", "units", "gross_revenue", "discounts", "cost_of_goods",
                    (F.col("gross_revenue") - F.col("discounts") - F.col("cost_of_goods"))
                    .cast(MONEY_SUM).alias("profit"), "uncosted_lines"))


# ------------------------------------------------------------------ display

def for_display(df: DataFrame, mart: str) -> DataFrame:
    """A mart in the order it is shown in: products by revenue and days by
    date, both descending, customers by id. Stored tables keep no order, so
    this is applied when presenting, not when saving."""
    orders = {
        "product_performance": [F.col("total_revenue").desc_nulls_first(),
                                F.col("product_id").asc()],
        "daily_sales": [F.col("sale_date").desc_nulls_first()],
        "customer_metrics": [F.col("customer_id").asc(), F.col("full_name").asc_nulls_last()],
    }
    return df.orderBy(*orders[mart])

"""Summary reports over the staged tables and the marts.

Each report is a small DataFrame computed on the executors; only its few
rows ever reach the caller. Ratios are rounded half away from zero to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import is_completed, status_label
from orderlens.functions.money import MONEY, MONEY_SUM, rounded_ratio
from orderlens.operators.counts import from_table, tagged_union
from orderlens.operators.ranking import sorted_small, top_k_ranked


def staging_kpis(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Row counts of the staged tables, plus revenue and mean value of
    completed orders (0 when there are none)."""
    rows = tagged_union(
        {"customers": customers.select(), "products": products.select(),
         "orders": orders.select("status", "total_amount")},
        {"status": "string", "total_amount": "decimal(18,2)"})
    paid = from_table("orders") & is_completed()
    amount = F.when(paid, F.col("total_amount"))
    zero = F.lit(0).cast(MONEY_SUM)
    return rows.agg(
        F.count_if(from_table("customers")).alias("total_customers"),
        F.count_if(from_table("products")).alias("total_products"),
        F.count_if(from_table("orders")).alias("total_orders"),
        F.coalesce(F.sum(amount).cast(MONEY_SUM), zero).alias("total_revenue"),
        F.coalesce(rounded_ratio(F.sum(amount), F.count(amount)), zero.cast(MONEY))
        .alias("avg_order_value"),
    )


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders and revenue per exact status value, with a display label;
    largest count first."""
    return (orders.groupBy("status")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
            .select("status", status_label("status").alias("status_label"), "count", "revenue")
            .transform(sorted_small, [F.col("count").desc(), F.col("status").asc_nulls_last()]))


def customer_tier_summary(customer_mart: DataFrame) -> DataFrame:
    """Customers and revenue per frequency tier; largest revenue first."""
    return (customer_mart.groupBy("customer_tier")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_revenue").alias("revenue"))
            .select("customer_tier", "customers",
                    rounded_ratio("revenue", "customers").alias("avg_revenue"),
                    F.col("revenue").cast(MONEY_SUM).alias("total_revenue"))
            .transform(sorted_small, [F.col("total_revenue").desc(),
                                      F.col("customer_tier").asc()]))


def customer_status_summary(customer_mart: DataFrame) -> DataFrame:
    """Customers and mean revenue per recency status; largest count first."""
    return (customer_mart.groupBy("customer_status")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_revenue").alias("revenue"))
            .select("customer_status", "customers",
                    rounded_ratio("revenue", "customers").alias("avg_revenue"))
            .transform(sorted_small, [F.col("customers").desc(),
                                      F.col("customer_status").asc()]))


def business_kpis(customer_mart: DataFrame) -> DataFrame:
    """Customers, active customers, revenue, mean customer value, and revenue
    per order of any status (deliberately not the completed-order mean)."""
    return (customer_mart
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.count_if(F.col("customer_status") == "Active").alias("active_customers"),
                 F.sum("total_revenue").alias("revenue"),
                 F.sum("total_orders").alias("orders"))
            .select("total_customers", "active_customers",
                    F.col("revenue").cast(MONEY_SUM).alias("total_revenue"),
                    rounded_ratio("revenue", "total_customers").alias("avg_customer_value"),
                    rounded_ratio("revenue", "orders").alias("avg_order_value")))


def top_categories(product_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most revenue, with product counts and units."""
    grouped = (product_mart.groupBy("category")
               .agg(F.count(F.lit(1)).alias("products"),
                    F.sum("total_quantity_sold").cast("bigint").alias("units_sold"),
                    F.sum("total_revenue").cast(MONEY_SUM).alias("revenue")))
    return (grouped.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
            .limit(k))


def mart_row_counts(customer_mart: DataFrame, product_mart: DataFrame,
                    daily_mart: DataFrame) -> DataFrame:
    """Row counts of the three marts in one job."""
    rows = tagged_union({"customers": customer_mart.select(),
                         "products": product_mart.select(),
                         "days": daily_mart.select()}, {})
    return rows.agg(*[F.count_if(from_table(t)).alias(t)
                      for t in ("customers", "products", "days")])


def customer_country_summary(customer_mart: DataFrame) -> DataFrame:
    """Customers, paying customers and completed revenue per country."""
    return (customer_mart.groupBy("country")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("completed_orders") > 0).alias("paying_customers"),
                 F.sum("total_revenue").alias("revenue"))
            .select("country", "customers", "paying_customers",
                    F.col("revenue").cast(MONEY_SUM).alias("total_revenue"),
                    rounded_ratio("revenue", "customers").alias("avg_revenue")))


def segment_value_matrix(customer_mart: DataFrame) -> DataFrame:
    """Declared customer segment against computed value segment."""
    return (customer_mart.groupBy("customer_segment", "value_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")))


def top_products_by_revenue(product_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue, ranked 1..k."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("product_name", "category", "price", "cost")]
    return top_k_ranked(product_mart, order, k).select(
        F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "category",
        "total_quantity_sold", "total_revenue")


def top_customers_by_revenue(customer_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most completed revenue, ranked 1..k."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("completed_orders").desc_nulls_last(),
             F.col("customer_id").asc_nulls_last(), F.col("full_name").asc_nulls_last(),
             F.col("email").asc_nulls_last()]
    return top_k_ranked(customer_mart, order, k).select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "full_name", "total_revenue",
        "completed_orders", "customer_tier", "customer_status")


def category_margin_summary(product_mart: DataFrame) -> DataFrame:
    """List-price margin statistics per category of the catalog."""
    loss = F.col("profit_margin") < 0
    return (product_mart.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count_if(loss).alias("negative_margin"),
                 F.sum("profit_margin_percentage").alias("pct_sum"),
                 F.count("profit_margin_percentage").alias("pct_n"),
                 F.sum(F.when(loss, F.col("total_revenue"))).alias("loss_revenue"))
            .select("category", "products", "negative_margin",
                    rounded_ratio("pct_sum", "pct_n").alias("avg_margin_pct"),
                    F.coalesce(F.col("loss_revenue"), F.lit(0)).cast(MONEY_SUM)
                    .alias("revenue_at_loss")))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first order: of the customers whose first order
    (any status) fell in ``cohort_month``, how many ordered again in each
    later month.

    Customers are reduced to their distinct active months first (one row
    per customer and month), so the guest account costs one row per month.
    """
    active = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (active.join(first, "customer_id")
            .groupBy("cohort_month", months_since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Orders, completed orders, completed revenue and completion rate per
    calendar month and payment method (exact values, NULL a method of its
    own; orders without a date form a NULL month)."""
    done = is_completed()
    return (orders.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"),
                           "payment_method")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(done).alias("completed_orders"),
                 F.coalesce(F.sum(F.when(done, F.col("total_amount"))), F.lit(0))
                 .cast(MONEY_SUM).alias("completed_revenue"))
            .withColumn("completion_rate", F.col("completed_orders") / F.col("orders")))


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """How many days customers wait between orders: per gap in days, the
    number of consecutive pairs of distinct order dates of a customer (any
    status) with that gap, and the customers with such a gap.

    Orders are first reduced to distinct (customer, day) pairs, so the gap
    window sorts at most one row per customer and day; even the guest
    account contributes one row per day, not one per order.
    """
    days = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", F.to_date("order_date").alias("day")).distinct())
    previous = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = (days.withColumn("days_between", F.datediff("day", previous))
            .where(F.col("days_between").isNotNull()))
    return (gaps.groupBy("days_between")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.countDistinct("customer_id").alias("customers")))

"""Audits of the delivered data: references no load enforces, rows unfit
for the marts, repeated rows, amounts that disagree, shared emails, timing
anomalies, status spellings and delivery delays.

Keys are aggregated before they are matched (one row per key value with its
row count), so a hot key such as the guest account is counted by the
map-side partial aggregate rather than shuffled row by row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import CANONICAL_STATUSES
from orderlens.functions.money import MONEY, MONEY_SUM
from orderlens.functions.text import normalised_email
from orderlens.operators.dedupe import distinct_with_copies, expand_copies


# ------------------------------------------------------------- references

def _reference_counts(name: str, referring: DataFrame, ref: str,
                      target: DataFrame, key: str) -> DataFrame:
    refs = referring.groupBy(F.col(ref).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col(key).alias("ref")).distinct().withColumn("known", F.lit(True))
    dangling = F.col("ref").isNotNull() & F.col("known").isNull()
    return (refs.join(known, "ref", "left")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked"),
                 F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0))
                 .alias("null_refs"),
                 F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).alias("dangling_rows"),
                 F.count_if(dangling).alias("dangling_keys"))
            .select(F.lit(name).alias("reference"),
                    *[F.col(c).cast("bigint") for c in
                      ("rows_checked", "null_refs", "dangling_rows", "dangling_keys")]))


def orphan_key_report(customers: DataFrame, products: DataFrame, orders: DataFrame,
                      order_items: DataFrame) -> DataFrame:
    """NULL and dangling references between orders, customers, lines and products."""
    return (_reference_counts("shop_orders.customer_id", orders, "customer_id",
                              customers, "customer_id")
            .unionByName(_reference_counts("shop_order_items.order_id", order_items,
                                           "order_id", orders, "order_id"))
            .unionByName(_reference_counts("shop_order_items.product_id", order_items,
                                           "product_id", products, "product_id")))


# ------------------------------------------------------------- quarantine

def _known(target: DataFrame, key: str, flag: str) -> DataFrame:
    return target.select(key).distinct().withColumn(flag, F.lit(True))


def _tag(groups: DataFrame, reasons: list[tuple[str, Column]], columns: list[str]) -> DataFrame:
    """Expand copy counts back to rows and attach the sorted reason array;
    of ``k`` identical rows, ``k - 1`` are tagged ``repeated``."""
    rows = expand_copies(groups, "_copies")
    tags = [F.when(cond, F.lit(name)) for name, cond in reasons]
    tags.append(F.when(F.col("copy_no") > 1, F.lit("repeated")))
    reason_array = F.array_sort(F.filter(F.array(*tags), lambda x: x.isNotNull()))
    return rows.select(*columns, reason_array.alias("reasons"))


def quarantine_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order row, repeats included, with the reasons it is unfit for
    the marts (an empty array for a clean row)."""
    columns = orders.columns
    groups = (distinct_with_copies(orders, "_copies")
              .join(_known(customers, "customer_id", "_known_customer"), "customer_id", "left"))
    status_ok = F.col("status").isin(*CANONICAL_STATUSES)
    reasons = [
        ("null_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_known_customer").isNull()),
        ("null_order_date", F.col("order_date").isNull()),
        ("null_amount", F.col("total_amount").isNull()),
        ("bad_status", F.col("status").isNull() | ~status_ok),
    ]
    return _tag(groups, reasons, columns)


def quarantine_order_items(order_items: DataFrame, orders: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Every order line, repeats included, with the reasons it is unfit for
    the marts (an empty array for a clean line)."""
    columns = order_items.columns
    groups = (distinct_with_copies(order_items, "_copies")
              .join(_known(orders, "order_id", "_known_order"), "order_id", "left")
              .join(_known(products, "product_id", "_known_product"), "product_id", "left"))
    q = F.col("quantity")
    reasons = [
        ("unknown_order", F.col("_known_order").isNull()),
        ("unknown_product", F.col("_known_product").isNull()),
        ("bad_quantity", q.isNull() | (q <= 0)),
        ("null_price", F.col("unit_price").isNull()),
    ]
    return _tag(groups, reasons, columns)


# ---------------------------------------------------------------- repeats

def dedupe_customers(customers: DataFrame) -> DataFrame:
    """Distinct customer rows with their number of copies."""
    return distinct_with_copies(customers)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows (money compared in cents) with their number of copies."""
    return distinct_with_copies(orders)


# ---------------------------------------------------------- reconciliation

def order_total_reconciliation(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct order headers whose amount differs from the sum of their lines
    (NULL differs from any number; orders without lines included)."""
    lines = (order_items.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum("total_amount").cast(MONEY_SUM).alias("lines_total")))
    headers = orders.distinct().select("order_id", F.col("total_amount").alias("header_total"))
    return (headers.join(lines, "order_id", "left")
            .where(~F.col("header_total").eqNullSafe(F.col("lines_total")))
            .select("order_id", "header_total", "lines_total",
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
                    (F.col("header_total") - F.col("lines_total")).cast(MONEY_SUM)
                    .alias("difference")))


def line_price_mismatch(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per (product, list price): lines, lines charged another price, and the
    range of prices charged."""
    prices = (order_items.groupBy("product_id", "unit_price")
              .agg(F.count(F.lit(1)).alias("n")))
    catalog = products.select("product_id", F.col("price").alias("list_price")).distinct()
    differs = (F.col("unit_price").isNotNull() & F.col("list_price").isNotNull()
               & (F.col("unit_price") != F.col("list_price")))
    return (catalog.join(prices, "product_id")
            .groupBy("product_id", "list_price")
            .agg(F.sum("n").cast("bigint").alias("lines"),
                 F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)).cast("bigint")
                 .alias("mismatched_lines"),
                 F.min("unit_price").alias("min_unit_price"),
                 F.max("unit_price").alias("max_unit_price")))


# ---------------------------------------------------------------- customers

def duplicate_email_report(customers: DataFrame) -> DataFrame:
    """Normalised emails held by two or more distinct customer ids."""
    pairs = (customers.where(F.col("email").isNotNull())
             .select(normalised_email("email").alias("email_key"), "customer_id")
             .distinct())
    return (pairs.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


def orders_before_registration(customer_mart: DataFrame) -> DataFrame:
    """Mart rows whose first order predates the registration date."""
    return (customer_mart
            .where(F.col("first_order_date") < F.col("registration_date"))
            .select("customer_id", "registration_date", "first_order_date",
                    F.datediff("registration_date", "first_order_date").alias("days_early")))


# ------------------------------------------------------------------ status

def status_variant_audit(orders: DataFrame) -> DataFrame:
    """Status values other than the four canonical ones, NULL included, with
    their rows, amount and the canonical status they were probably meant as."""
    cleaned = F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", ""))
    canonical = F.when(cleaned.isin(*CANONICAL_STATUSES), cleaned)
    return (orders.where(F.col("status").isNull() | ~F.col("status").isin(*CANONICAL_STATUSES))
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("total_amount").cast(MONEY_SUM).alias("amount"))
            .select("status", "rows", "amount", canonical.alias("canonical_match")))


# --------------------------------------------------------------- deliveries

def feed_versions(feed: DataFrame) -> DataFrame:
    """One row per order version (order_id, delivered_at); re-delivered
    copies are identical, so any one of them stands for the version."""
    return feed.dropDuplicates(["order_id", "delivered_at"])


def late_delivery_report(feed: DataFrame, late_after: str = "3 days") -> DataFrame:
    """Per delivery day: versions received, late versions, the worst delay in
    hours, and versions delivered after a version of the same day whose
    order was placed later (out of order).

    The "delivered earlier the same day" maximum is a two-level prefix
    maximum: per minute of the day over a small table of minute maxima, and
    within each minute over that minute's versions, so no task has to sort a
    whole day.
    """
    v = (feed_versions(feed)
         .select("order_id", "order_date", "delivered_at",
                 F.to_date("delivered_at").alias("delivery_date"),
                 F.date_trunc("minute", "delivered_at").alias("_minute")))
    late = F.col("delivered_at") > F.col("order_date") + F.expr(f"INTERVAL {late_after}")

    per_ts = (v.groupBy("delivery_date", "_minute", "delivered_at")
              .agg(F.max("order_date").alias("_ts_max")))
    minute_max = per_ts.groupBy("delivery_date", "_minute").agg(F.max("_ts_max").alias("_m_max"))
    earlier_minutes = minute_max.withColumn(
        "_before_minute",
        F.max("_m_max").over(Window.partitionBy("delivery_date").orderBy("_minute")
                             .rowsBetween(Window.unboundedPreceding, -1)))
    within = per_ts.withColumn(
        "_before_ts",
        F.max("_ts_max").over(Window.partitionBy("delivery_date", "_minute")
                              .orderBy("delivered_at")
                              .rowsBetween(Window.unboundedPreceding, -1)))
    prior = (within.join(earlier_minutes.select("delivery_date", "_minute", "_before_minute"),
                         ["delivery_date", "_minute"])
             .select("delivered_at",
                     F.greatest("_before_minute", "_before_ts").alias("_prior_max")))
    return (v.join(prior, "delivered_at")
            .groupBy("delivery_date")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_if(late).alias("late_versions"),
                 F.max(F.timestamp_diff("HOUR", F.col("order_date"), F.col("delivered_at")))
                 .alias("max_delay_hours"),
                 F.count_if(F.col("order_date") < F.col("_prior_max")).alias("out_of_order"))
            .select("delivery_date", "versions", "late_versions",
                    F.col("max_delay_hours").cast("bigint").alias("max_delay_hours"),
                    "out_of_order"))


def order_status_transitions(feed: DataFrame) -> DataFrame:
    """How orders move between statuses: per (from_status, to_status), the
    number of consecutive delivered versions of an order with that change
    (statuses compared exactly, NULL a status of its own) and the orders
    making it. Versions repeating the previous status are not transitions.

    The predecessor of each version is found in two levels, per hour of
    delivery: within the (order, hour) bucket by a window, and for a
    bucket's first version from the order's latest earlier bucket, a window
    over at most one row per order and hour. No task sorts all versions of
    one order, however many it has.
    """
    v = (feed_versions(feed)
         .select("order_id", "delivered_at", "status",
                 F.date_trunc("hour", "delivered_at").alias("_hour")))
    in_bucket = Window.partitionBy("order_id", "_hour").orderBy("delivered_at")
    ranked = (v.withColumn("_prev", F.lag("status").over(in_bucket))
              .withColumn("_pos", F.row_number().over(in_bucket)))
    bucket_last = (v.groupBy("order_id", "_hour")
                   .agg(F.max_by("status", "delivered_at").alias("_last")))
    per_order = Window.partitionBy("order_id").orderBy("_hour")
    carried = bucket_last.select(
        "order_id", "_hour",
        F.lag("_last").over(per_order).alias("_carried"),
        F.lag("_hour").over(per_order).alias("_prev_hour"))
    steps = (ranked.join(carried, ["order_id", "_hour"])
             .where((F.col("_pos") > 1) | F.col("_prev_hour").isNotNull())
             .select("order_id",
                     F.when(F.col("_pos") > 1, F.col("_prev")).otherwise(F.col("_carried"))
                     .alias("from_status"),
                     F.col("status").alias("to_status"))
             .where(~F.col("from_status").eqNullSafe(F.col("to_status"))))
    return (steps.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.countDistinct("order_id").alias("orders")))

"""How orders and customers changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import RECENCY_LIMITS, customer_status, customer_tier, is_completed
from orderlens.functions.money import MONEY_SUM
from orderlens.plans.feed import ORDER_COLUMNS, apply_order_feed
from orderlens.plans.marts import customer_keys


def feed_revenue_shift(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Completed revenue per sale day before and after applying the feed.

    Repeated snapshot rows count once on both sides, and days that the feed
    leaves alone stay in with a shift of 0.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return (rows.where(is_completed())
                .select(F.to_date("order_date").alias("sale_date"), F.col("total_amount").alias(name)))

    both = side(orders.distinct(), "revenue_before").unionByName(
        side(apply_order_feed(orders, feed), "revenue_after"), allowMissingColumns=True)
    revenue = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c)
    return (both.groupBy("sale_date").agg(revenue("revenue_before"), revenue("revenue_after"))
            .withColumn("revenue_shift", (F.col("revenue_after") - F.col("revenue_before")).cast(MONEY_SUM)))


def order_state_history(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Every state of every order with the period in which it was valid.

    Snapshot rows are valid from before the first delivery (``valid_from``
    NULL). A delivered version that changes nothing prolongs the period before
    it. Where the snapshot holds differing rows of an order, each is a state of
    its own and the first version ends them all.
    """
    snapshot = orders.select(*ORDER_COLUMNS).distinct().withColumn(
        "valid_from", F.lit(None).cast("timestamp_ntz"))
    versions = (feed.withColumnRenamed("delivered_at", "valid_from")
                .dropDuplicates(["order_id", "valid_from"]))
    order = Window.partitionBy("order_id")
    in_time = order.orderBy(F.col("valid_from").asc_nulls_first())
    state = F.struct(*ORDER_COLUMNS)
    delivered = F.col("valid_from").isNotNull()
    # Only the first version follows a snapshot row directly.
    same = (delivered & (F.row_number().over(in_time) > 1) & state.eqNullSafe(F.lag(state).over(in_time))
            & (F.lag("valid_from").over(in_time).isNotNull() | (F.count_if(~delivered).over(order) == 1)))
    periods = (snapshot.unionByName(versions.select(*snapshot.columns))
               .withColumn("_same", same).where("NOT _same").drop("_same"))
    ends = F.when(delivered, F.lead("valid_from").over(in_time)).otherwise(F.min("valid_from").over(order))
    return periods.withColumn("valid_to", ends).withColumn("is_current", F.col("valid_to").isNull())


def customer_status_trend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers per recency status on every day from the first order to the last.

    Each day on which a customer orders starts a series of statuses that the
    next such day cuts off. Only the days on which a status begins or ends are
    counted; running sums over these few rows per day give the totals.
    """
    first, last = orders.agg(F.min(F.to_date("order_date")), F.max(F.to_date("order_date"))).first()
    if first is None:
        return orders.sparkSession.createDataFrame([], "day date, customer_status string, customers bigint")
    end = F.lit(last + dt.timedelta(days=1))
    rows = (customer_keys(customers).distinct().groupBy("customer_id").agg(F.count("*").alias("copies")))
    days = Window.partitionBy("customer_id").orderBy("ordered")
    visits = (orders.select("customer_id", F.to_date("order_date").alias("ordered")).dropna().distinct()
              .withColumn("again", F.coalesce(F.lead("ordered").over(days), end))
              .withColumn("is_first", F.row_number().over(days) == 1)
              .join(rows, "customer_id"))

    starts = [0, *[limit + 1 for limit in RECENCY_LIMITS]]
    stages = F.array(*[F.struct(F.date_add("ordered", a).alias("begins"),
                                (F.date_add("ordered", b) if b else F.lit(None).cast("date")).alias("ends"))
                       for a, b in zip(starts, [*starts[1:], None])])
    no_orders = customer_status(F.lit(None).cast("date"), end)
    periods = (visits.select("*", F.inline(stages)).where("begins < again")
               .withColumn("status", customer_status("ordered", F.col("begins"))))
    changes = (periods.select(F.col("begins").alias("day"), "status", F.col("copies").alias("change"))
               .unionByName(periods.select(F.least("ends", "again").alias("day"), "status",
                                           (-F.col("copies")).alias("change")))
               .unionByName(visits.where("is_first").select(
                   F.col("ordered").alias("day"), no_orders.alias("status"), (-F.col("copies")).alias("change")))
               .unionByName(rows.select(F.lit(first).alias("day"), no_orders.alias("status"),
                                        F.col("copies").alias("change"))))
    by_day = Window.partitionBy("status").orderBy("day")
    return (changes.where(F.col("day") < end).groupBy("day", "status").agg(F.sum("change").alias("change"))
            .withColumn("customers", F.sum("change").over(by_day))
            .withColumn("until", F.date_sub(F.coalesce(F.lead("day").over(by_day), end), 1))
            .where("customers > 0")
            .select(F.explode(F.sequence("day", "until")).alias("day"),
                    F.col("status").alias("customer_status"), "customers"))


def _on_report_days(states: DataFrame, start: Column, end: Column) -> DataFrame:
    """Running totals of ``states`` per sale month on every day from ``start`` to ``end``.

    A state (``sale_month``, ``total_amount``, ``valid_from``, ``valid_to``) adds its
    amount on the day from which it is valid and takes it back on the day on which
    it ends, so only these few rows per month and day are summed. ``n`` is the
    number of states.
    """
    begins, ends = F.coalesce(F.to_date("valid_from"), start), F.to_date("valid_to")
    changes = (states.select("sale_month", begins.alias("day"), "total_amount", F.lit(1).alias("n"))
               .unionByName(states.where("valid_to IS NOT NULL").select(
                   "sale_month", ends.alias("day"), (-F.col("total_amount")).alias("total_amount"),
                   F.lit(-1).alias("n"))))
    by_day = Window.partitionBy("sale_month").orderBy("day")
    return (changes.groupBy("sale_month", "day").agg(
                F.coalesce(F.sum("total_amount"), F.lit(0)).alias("amount"), F.sum("n").alias("n"))
            .select("sale_month", "day", F.sum("amount").over(by_day).cast(MONEY_SUM).alias("revenue"),
                    F.sum("n").over(by_day).alias("n"),
                    F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), end).alias("until"))
            .select(F.explode(F.sequence("day", "until")).alias("day"), "sale_month", "n", "revenue"))


def _completed_states(orders: DataFrame, feed: DataFrame) -> DataFrame:
    return (order_state_history(orders, feed).where(is_completed())
            .select("order_id", F.trunc("order_date", "month").alias("sale_month"), "total_amount",
                    "valid_from", "valid_to"))


def revenue_as_known(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Completed revenue per sale month as a report would have shown it at the
    end of each day, from the day before the first delivery to the last.

    A late version changes only later reports. Months whose sales were all taken
    back stay in with a revenue of 0.
    """
    first, last = feed.agg(F.min(F.to_date("delivered_at")), F.max(F.to_date("delivered_at"))).first()
    if first is None:
        first = last = dt.date.today() + dt.timedelta(days=1)
    days = _on_report_days(_completed_states(orders, feed), F.lit(first - dt.timedelta(days=1)), F.lit(last))
    return days.select(F.col("day").alias("known_on"), "sale_month", F.col("n").alias("order_rows"), "revenue")


def revenue_as_reported(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Completed orders and revenue per sale month as known on every date from
    the first delivery to the last; months without a completed order are left out.

    An order with several snapshot rows in a month counts once there, with the
    sum of their amounts. Without deliveries there are no report dates.
    """
    first, last = feed.agg(F.min(F.to_date("delivered_at")), F.max(F.to_date("delivered_at"))).first()
    per_order = (_completed_states(orders, feed).groupBy("order_id", "sale_month", "valid_from", "valid_to")
                 .agg(F.sum("total_amount").alias("total_amount")))
    if first is None:
        per_order = per_order.limit(0)
    return (_on_report_days(per_order, F.lit(first).cast("date"), F.lit(last).cast("date")).where("n > 0")
            .select(F.col("day").alias("report_date"), "sale_month", F.col("n").alias("orders"), "revenue"))


def time_to_next_order(orders: DataFrame) -> DataFrame:
    """How long customers of each frequency tier take to order again, with those
    still waiting counted for as long as they have waited (the product-limit estimate).

    A wait starts on each day on which a customer orders and ends on the next such
    day; the last one is still open on the latest order date of the table. The
    tier follows from the number of such days so far. Per tier and number of days
    after which some wait ended: ``waiting`` (waits that lasted at least that
    long), ``ended`` (those that ended then) and ``not_yet``, the estimated share
    still without a new order. Unknown customers and dates are left out.
    """
    day = F.to_date("order_date")
    last = F.lit(orders.agg(F.max(day)).first()[0]).cast("date")
    visits = Window.partitionBy("customer_id").orderBy("day")
    waits = (orders.select("customer_id", day.alias("day")).dropna().distinct()
             .select(customer_tier(F.row_number().over(visits)).alias("customer_tier"), "day",
                     F.lead("day").over(visits).alias("next")))
    per_length = (waits.groupBy("customer_tier", F.datediff(F.coalesce("next", last), "day").alias("days"))
                  .agg(F.count("*").alias("waits"), F.count("next").alias("ended")))
    # One row per tier and number of days.
    lengths = Window.partitionBy("customer_tier").orderBy("days")
    onward = lengths.rowsBetween(0, Window.unboundedFollowing)
    until = lengths.rowsBetween(Window.unboundedPreceding, 0)
    return (per_length.withColumn("waiting", F.sum("waits").over(onward))
            .withColumn("not_yet", F.product(1 - F.col("ended") / F.col("waiting")).over(until))
            .where("ended > 0").select("customer_tier", "days", "waiting", "ended", "not_yet"))

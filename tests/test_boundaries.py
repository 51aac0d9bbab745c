"""Label thresholds, exact rounding of means, tie-breaks and duplicate keys."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions import labels
from orderlens.functions.money import MONEY, rounded_ratio
from orderlens.plans import marts, reports

from tests.builders import customer, item, order, product, table


def _apply(spark, values, expr, typ):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_customer_tier(spark):
    assert _apply(spark, [0, 1, 2, 5, 6, 10, 11], labels.customer_tier, "bigint") == [
        "No Orders", "One-time Buyer", "Regular Customer", "Regular Customer",
        "Loyal Customer", "Loyal Customer", "VIP Customer"]


def test_value_segment(spark):
    values = [Decimal(v) for v in
              ("0", "-5", "0.01", "99.99", "100", "500", "500.01", "1000", "1000.01")]
    assert _apply(spark, values, labels.value_segment, "decimal(28,2)") == [
        "No Value", "Low Value", "Low Value", "Low Value", "Medium Value", "Medium Value",
        "High Value", "High Value", "Premium Value"]


def test_customer_status(spark):
    days = [None, -1, 0, 30, 31, 90, 91, 180, 181]
    df = spark.createDataFrame([(d,) for d in days], "n int").withColumn(
        "last", F.expr("date_sub(DATE'2024-06-30', n)"))
    got = [r[0] for r in df.select(labels.customer_status(
        "last", F.lit("2024-06-30").cast("date"))).collect()]
    assert got == ["No Orders", "Active", "Active", "Active", "At Risk", "At Risk", "Dormant",
                   "Dormant", "Lost"]


def test_performance_category(spark):
    assert _apply(spark, [0, -1, 1, 9, 10, 50, 51, 100, 101], labels.performance_category,
                  "bigint") == [
        "No Sales", "Low Performer", "Low Performer", "Low Performer", "Average Performer",
        "Average Performer", "Good Performer", "Good Performer", "Top Performer"]


def test_margin_percentage(spark):
    rows = [(Decimal("0"), Decimal("5")), (Decimal("-1"), Decimal("5")), (None, Decimal("5")),
            (Decimal("8"), None), (Decimal("8.00"), Decimal("8.01"))]
    df = spark.createDataFrame(rows, "price decimal(18,2), cost decimal(18,2)")
    got = [r[0] for r in df.select(labels.profit_margin_percentage()).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None, Decimal("-0.13")]


@pytest.mark.parametrize("typ", ["decimal(18,2)", "decimal(28,2)"])
def test_rounded_means(spark, typ):
    pair = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.06"),)], f"x {typ}")
    assert pair.agg(rounded_ratio(F.sum("x"), F.count("x"))).first()[0] == Decimal("0.04")
    many = spark.range(10001).select(F.when(F.col("id") < 5000, F.lit(Decimal("0.01")))
                                     .otherwise(F.lit(Decimal("0.00"))).cast(typ).alias("x"))
    assert many.agg(rounded_ratio(F.sum("x"), F.count("x"))).first()[0] == Decimal("0.00")


def test_negative_mean_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("-0.02"),)], "x decimal(18,2)")
    assert df.agg(rounded_ratio(F.sum("x"), F.count("x"))).first()[0] == Decimal("-0.02")


def test_null_quantity_category_wins_and_null_category_is_unknown(spark):
    orders = table(spark, "orders", [order(1, 1, "2024-01-01 10:00:00", 10.0),
                                     order(2, 1, "2024-01-02 10:00:00", 10.0)])
    products = table(spark, "products", [product(1, "Home"), product(2, "Books"),
                                         product(3, None)])
    items = table(spark, "order_items", [item(1, 1, 5, 1.0), item(1, 2, None, 1.0),
                                         item(2, 3, 9, 1.0), item(2, 1, 2, 1.0)])
    top = {r.sale_date.isoformat(): (r.category, r.category_quantity)
           for r in marts.daily_top_category(orders, items, products).collect()}
    assert top == {"2024-01-01": ("Books", None), "2024-01-02": (None, 9)}
    daily = {r.sale_date.isoformat(): r.top_category
             for r in marts.daily_sales(orders, items, products).collect()}
    assert daily == {"2024-01-01": "Books", "2024-01-02": "Unknown"}


def test_top_categories_ties_keep_first_name(spark):
    names = [f"Cat{c}" for c in "ABCDEFGHIJKL"]
    rows = [(n, 1, 1, Decimal("10.00") if i >= 8 else Decimal(100 - i))
            for i, n in enumerate(names)]
    mart = spark.createDataFrame(rows, "category string, product_id bigint, "
                                       "total_quantity_sold bigint, total_revenue decimal(28,2)")
    got = [r.category for r in reports.top_categories(mart, 10).collect()]
    assert got == names[:10]


def test_repeated_rows_multiply(spark):
    customers = table(spark, "customers", [customer(1), customer(1)])
    orders = table(spark, "orders", [order(1, 1, "2024-01-01 10:00:00", 10.0),
                                     order(1, 1, "2024-01-01 10:00:00", 10.0),
                                     order(2, 1, "2024-01-02 10:00:00", 5.0, "cancelled")])
    cm = marts.customer_metrics(customers, orders, "2024-06-30").collect()
    assert len(cm) == 1
    assert (cm[0].total_orders, cm[0].completed_orders, cm[0].total_revenue) == (
        6, 4, Decimal("40.00"))
    products = table(spark, "products", [product(7)])
    items = table(spark, "order_items", [item(1, 7, 2, 3.0), item(2, 7, 1, 3.0)])
    pp = marts.product_performance(products, items, orders).collect()[0]
    assert (pp.total_orders, pp.total_quantity_sold, pp.total_revenue) == (2, 5, Decimal("15.00"))
    done = marts.product_performance(products, items, orders, completed_only=True).collect()[0]
    assert (done.total_orders, done.total_quantity_sold) == (1, 2)


def test_no_orders(spark):
    customers = table(spark, "customers", [customer(1), customer(2)])
    orders = table(spark, "orders", [])
    products = table(spark, "products", [product(1)])
    items = table(spark, "order_items", [])
    cm = marts.customer_metrics(customers, orders, "2024-06-30")
    assert cm.count() == 2
    assert marts.daily_sales(orders, items, products).count() == 0
    kpi = reports.staging_kpis(customers, products, orders).first()
    assert (kpi.total_revenue, kpi.avg_order_value) == (Decimal("0.00"), Decimal("0.00"))
    assert reports.business_kpis(cm).first().avg_order_value is None


def test_display_order(spark):
    products = table(spark, "products", [product(1), product(2), product(3)])
    orders = table(spark, "orders", [order(1, 1, "2024-01-01 10:00:00", 10.0),
                                     order(2, 1, "2024-01-03 10:00:00", 10.0)])
    items = table(spark, "order_items", [item(1, 2, 1, 5.0), item(2, 3, 1, 9.0)])
    pp = marts.for_display(marts.product_performance(products, items, orders),
                           "product_performance")
    assert [r.product_id for r in pp.collect()] == [3, 2, 1]
    ds = marts.for_display(marts.daily_sales(orders, items, products), "daily_sales")
    assert [r.sale_date.isoformat() for r in ds.collect()] == ["2024-01-03", "2024-01-01"]


@pytest.mark.parametrize("rows, passes", [(900, False), (901, True)])
def test_customer_count_threshold(spark, rows, passes):
    from orderlens.plans import quality

    customers = table(spark, "customers", [customer(i) for i in range(rows)])
    empty = {t: table(spark, t, []) for t in ("products", "orders", "order_items")}
    report = {r.check_name: r for r in quality.staging_checks(
        customers, empty["products"], empty["orders"], empty["order_items"]).collect()}
    assert report["Customer count"].observed == rows
    assert report["Customer count"].passed is passes


def test_status_transitions_within_and_across_hours(spark):
    import collections

    from orderlens.plans import audits
    from tests.builders import ts

    def v(oid, status, when):
        return (oid, 1, ts("2024-05-01 10:00:00"), 10.0, status, "paypal", 0.0, ts(when))

    # Made-up delivery log: order 1 changes three times within one hour and
    # once across hours; order 2 repeats a status, goes through NULL, and is
    # re-delivered once; order 3 has a single version.
    rows = [v(1, "pending", "2024-07-01 10:05:00"), v(1, "shipped", "2024-07-01 10:20:00"),
            v(1, "completed", "2024-07-01 10:40:00"), v(1, "cancelled", "2024-07-01 13:00:00"),
            v(2, "pending", "2024-07-01 09:00:00"), v(2, "pending", "2024-07-02 09:00:00"),
            v(2, None, "2024-07-03 09:00:00"), v(2, "completed", "2024-07-03 09:30:00"),
            v(2, "completed", "2024-07-03 09:30:00"), v(3, "pending", "2024-07-01 08:00:00")]
    got = {(r.from_status, r.to_status): (r.transitions, r.orders) for r in
           audits.order_status_transitions(table(spark, "order_feed", rows)).collect()}
    per_order = collections.defaultdict(dict)
    for r in rows:
        per_order[r[0]][r[7]] = r[4]
    want = collections.Counter()
    for versions in per_order.values():
        seq = [versions[k] for k in sorted(versions)]
        want.update((a, b) for a, b in zip(seq, seq[1:]) if a != b)
    assert {k: n for k, (n, _) in got.items()} == dict(want)
    assert got[("pending", "shipped")] == (1, 1)


def test_models_and_segments_on_empty_history(spark):
    from orderlens.plans import models, segments

    customers = table(spark, "customers", [customer(1)])
    orders = table(spark, "orders", [])
    cm = marts.customer_metrics(customers, orders, "2024-06-30")
    assert segments.rfm_kmeans_segments(cm).count() == 0
    # A known customer is listed; like all others without an order before, they placed none.
    assert [r.churn_probability for r in models.churn_propensity(customers, orders, "2024-06-30").collect()] == [1.0]
    assert [r.customer_id for r in models.customer_value_forecast(customers, orders, "2024-06-30").collect()] == [1]
    recent = table(spark, "orders", [order(1, 1, "2024-06-01 10:00:00", 10.0)])
    scored = models.churn_propensity(customers, recent, "2024-06-30").collect()
    assert len(scored) == 1 and scored[0].churn_probability is None

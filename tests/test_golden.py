"""Hand-worked expected rows for a made-up six-customer shop, as_of 2024-06-30.

The inputs exercise exact half cents, inclusive thresholds, NULL names and
emails, customers without orders or with only cancelled orders, an order
without lines, a header that disagrees with its lines, a product repeated in
an order, an unknown product and an unknown customer, and a tie for the
day's best category.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans import audits, feed, marts, quality, reports

from tests.builders import customer, d, item, order, product, table

AS_OF = "2024-06-30"


@pytest.fixture(scope="module")
def shop(spark):
    customers = table(spark, "customers", [
        customer(1, "Ada", "Lane", "ada@example.com"),
        customer(2, "Bo", "Reed", "bo@example.com"),
        customer(3, "Cy", None, "cy@example.com"),
        customer(4, "Di", "Moss", None),
        customer(5, "Ed", "Park", "ed@example.com"),
        customer(6, "Fay", "Quinn", "fay@example.com"),
    ])
    products = table(spark, "products", [
        product(10, "Home", 100.00, 60.00),
        product(11, "Books", 10.01, 12.00),
        product(12, "Sports", 50.00, 20.00),
        product(13, "Beauty", 0.00, 5.00),
        product(14, "Electronics", 8.00, 7.99),
    ])
    orders = table(spark, "orders", [
        order(100, 1, "2024-05-31 23:59:59", 500.00),
        order(101, 1, "2024-04-01 08:00:00", 50.00, "shipped"),
        order(102, 2, "2024-04-01 09:00:00", 10.01),
        order(103, 2, "2024-04-01 18:30:00", 10.02),
        order(104, 3, "2024-01-02 00:00:00", 1000.00),
        order(105, 4, "2024-05-30 12:00:00", 1000.01),
        order(106, 6, "2024-01-01 10:00:00", 400.00, "cancelled"),
        order(107, 99, "2024-05-31 00:00:00", 100.00),
    ])
    items = table(spark, "order_items", [
        item(100, 10, 3, 100.00), item(100, 12, 4, 50.00), item(101, 12, 1, 50.00),
        item(102, 11, 1, 10.01), item(103, 11, 1, 10.02), item(105, 12, 2, 50.00),
        item(105, 12, 3, 40.00), item(105, 77, 9, 1.00), item(106, 14, 50, 8.00),
        item(107, 10, 1, 100.00),
    ])
    return customers, products, orders, items


def money(x):
    return None if x is None else Decimal(x)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customer_metrics(shop):
    customers, _, orders, _ = shop
    got = rows(marts.customer_metrics(customers, orders, AS_OF), "customer_id", "full_name",
               "total_orders", "completed_orders", "total_revenue", "avg_order_value",
               "last_order_date", "first_order_date", "customer_tier", "value_segment",
               "customer_status", "days_since_last_order")
    assert got == [
        (1, "Ada Lane", 2, 1, money("500.00"), money("500.00"), d("2024-05-31"), d("2024-04-01"),
         "Regular Customer", "Medium Value", "Active", 30),
        (2, "Bo Reed", 2, 2, money("20.03"), money("10.02"), d("2024-04-01"), d("2024-04-01"),
         "Regular Customer", "Low Value", "At Risk", 90),
        (3, None, 1, 1, money("1000.00"), money("1000.00"), d("2024-01-02"), d("2024-01-02"),
         "One-time Buyer", "High Value", "Dormant", 180),
        (4, "Di Moss", 1, 1, money("1000.01"), money("1000.01"), d("2024-05-30"), d("2024-05-30"),
         "One-time Buyer", "Premium Value", "At Risk", 31),
        (5, "Ed Park", 0, 0, money("0.00"), None, None, None, "No Orders", "No Value",
         "No Orders", None),
        (6, "Fay Quinn", 1, 0, money("0.00"), None, d("2024-01-01"), d("2024-01-01"),
         "One-time Buyer", "No Value", "Lost", 181),
    ]


def test_product_performance(shop):
    _, products, orders, items = shop
    cols = ("product_id", "profit_margin", "total_orders", "total_quantity_sold",
            "total_revenue", "avg_selling_price", "performance_category",
            "profit_margin_percentage")
    got = rows(marts.product_performance(products, items, orders), *cols)
    assert got == [
        (10, money("40.00"), 2, 4, money("400.00"), money("100.00"), "Low Performer",
         money("40.00")),
        (11, money("-1.99"), 2, 2, money("20.03"), money("10.02"), "Low Performer",
         money("-19.88")),
        (12, money("30.00"), 3, 10, money("470.00"), money("47.50"), "Average Performer",
         money("60.00")),
        (13, money("-5.00"), 0, 0, money("0.00"), None, "No Sales", money("0.00")),
        (14, money("0.01"), 1, 50, money("400.00"), money("8.00"), "Average Performer",
         money("0.13")),
    ]
    completed = {r[0]: r for r in rows(
        marts.product_performance(products, items, orders, completed_only=True), *cols)}
    assert completed[14][6] == "No Sales"
    assert completed[12][2:5] == (2, 9, money("420.00"))
    assert completed[12][6] == "Low Performer"


def test_daily_sales(shop):
    _, products, orders, items = shop
    got = rows(marts.daily_sales(orders, items, products), "sale_date", "total_orders",
               "total_revenue", "avg_order_value", "unique_customers", "top_category")
    assert got == [
        (d("2024-01-02"), 1, money("1000.00"), money("1000.00"), 1, "Unknown"),
        (d("2024-04-01"), 2, money("20.03"), money("10.02"), 1, "Books"),
        (d("2024-05-30"), 1, money("1000.01"), money("1000.01"), 1, "Sports"),
        (d("2024-05-31"), 2, money("600.00"), money("300.00"), 2, "Home"),
    ]


def test_reports(shop):
    customers, products, orders, items = shop
    cm = marts.customer_metrics(customers, orders, AS_OF)
    pp = marts.product_performance(products, items, orders)
    ds = marts.daily_sales(orders, items, products)
    assert [tuple(r) for r in reports.staging_kpis(customers, products, orders).collect()] == [
        (6, 5, 8, money("2620.04"), money("436.67"))]
    assert [tuple(r) for r in reports.order_status_breakdown(orders).collect()] == [
        ("completed", "Completed", 6, money("2620.04")),
        ("cancelled", "Cancelled", 1, money("400.00")),
        ("shipped", "Shipped", 1, money("50.00"))]
    assert [tuple(r) for r in reports.customer_tier_summary(cm).collect()] == [
        ("One-time Buyer", 3, money("666.67"), money("2000.01")),
        ("Regular Customer", 2, money("260.02"), money("520.03")),
        ("No Orders", 1, money("0.00"), money("0.00"))]
    assert [tuple(r) for r in reports.top_categories(pp).collect()] == [
        ("Sports", 1, 10, money("470.00")), ("Electronics", 1, 50, money("400.00")),
        ("Home", 1, 4, money("400.00")), ("Books", 1, 2, money("20.03")),
        ("Beauty", 1, 0, money("0.00"))]
    assert [tuple(r) for r in reports.customer_status_summary(cm).collect()] == [
        ("At Risk", 2, money("510.02")), ("Active", 1, money("500.00")),
        ("Dormant", 1, money("1000.00")), ("Lost", 1, money("0.00")),
        ("No Orders", 1, money("0.00"))]
    assert [tuple(r) for r in reports.business_kpis(cm).collect()] == [
        (6, 1, money("2520.04"), money("420.01"), money("360.01"))]
    assert [tuple(r) for r in reports.mart_row_counts(cm, pp, ds).collect()] == [(6, 5, 4)]


def test_quality_checks(shop):
    customers, products, orders, items = shop
    staging = quality.staging_checks(customers, products, orders, items).collect()
    cm = marts.customer_metrics(customers, orders, AS_OF)
    pp = marts.product_performance(products, items, orders)
    ds = marts.daily_sales(orders, items, products)
    mart = quality.mart_checks(cm, pp, ds).collect()
    observed = [r.observed for r in staging] + [r.observed for r in mart]
    assert observed == [6, 5, 8, 10, 1, 1, 6, 5, 4, 1, 0]
    passed = [r.check_name for r in staging + mart if r.passed]
    assert passed == ["Daily sales row count", "Products with negative revenue"]
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(quality.staging_checks(customers, products, orders, items))
    assert len(err.value.failed) == 6


def test_rankings_and_breakdowns(shop, spark):
    customers, products, orders, items = shop
    cm = marts.customer_metrics(customers, orders, "2024-05-31")
    pp = marts.product_performance(products, items, orders)
    top = reports.top_customers_by_revenue(cm, 2).collect()
    assert [(r.customer_id, r.total_revenue) for r in top] == [(4, money("1000.01")), (3, money("1000.00"))]
    top = reports.top_products_by_revenue(pp, 2).collect()
    assert [(r.product_id, r.total_revenue) for r in top] == [(12, money("470.00")), (10, money("400.00"))]
    country, = reports.customer_country_summary(cm).collect()
    assert (country.country, country.customers, country.paying_customers) == ("NL", 6, 4)
    assert money("2520.04") in tuple(country)
    matrix = reports.segment_value_matrix(cm).collect()
    assert sum(r.customers for r in matrix) == 6
    margins = {r.category: r for r in reports.category_margin_summary(pp).collect()}
    assert set(margins) == {"Home", "Books", "Sports", "Beauty", "Electronics"}
    assert money("40.00") in tuple(margins["Home"]) and money("-19.88") in tuple(margins["Books"])
    late = table(spark, "customers", [customer(3, reg="2024-01-03"), customer(2, reg="2024-04-01")])
    early = audits.orders_before_registration(marts.customer_metrics(late, orders, "2024-05-31")).collect()
    assert [r.customer_id for r in early] == [3]


def test_marts_after_the_feed(shop, spark):
    customers, products, orders, items = shop
    when = dt.datetime(2024, 6, 1)
    fed = table(spark, "order_feed", [(*order(101, 1, "2024-04-01 08:00:00", 50.00, "completed"), when),
                                      (*order(104, 3, "2024-01-02 00:00:00", 1000.00, "cancelled"), when)])
    cm = {r.customer_id: r.total_revenue for r in feed.customer_metrics_after_feed(customers, orders, fed, "2024-06-01").collect()}
    assert cm == {1: money("550.00"), 2: money("20.03"), 3: 0, 4: money("1000.01"), 5: 0, 6: 0}
    pp = {r.product_id: r.total_quantity_sold for r in feed.product_performance_after_feed(products, items, orders, fed).collect()}
    assert pp == {10: 4, 11: 2, 12: 10, 13: 0, 14: 0}

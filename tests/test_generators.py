"""Generated tables keep the source's value ranges, are consistent with each
other, and do not depend on partitioning."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.sources import generate

REF = "2026-06-30"


def _tables(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    customers = generate.generate_customers(spark, 300, 9, REF).repartition(partitions)
    products = generate.generate_products(spark, 40, 9, REF).repartition(partitions)
    items = generate.generate_order_items(spark, 500, 40, 9)
    orders = generate.generate_orders(spark, 500, 300, 40, 9, REF)
    return customers, products, items, orders


def test_independent_of_partitioning(spark):
    one = [sorted(t.collect()) for t in _tables(spark, 1)]
    many = [sorted(t.collect()) for t in _tables(spark, 8)]
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many


def test_value_ranges_and_consistency(spark):
    customers, products, items, orders = _tables(spark, 4)
    ref = dt.date.fromisoformat(REF)
    c = customers.collect()
    assert [r.customer_id for r in sorted(c)] == list(range(1, 301))
    for r in c:
        assert r.email.count("@") == 1 and all((r.first_name, r.last_name, r.city))
        assert ref - dt.timedelta(days=730) < r.registration_date <= ref
        assert len(r.country) == 2 and r.country.isupper()
        assert 18 <= r.age <= 70 and r.customer_segment in generate.SEGMENTS
    p = products.collect()
    assert sorted(r.product_id for r in p) == list(range(1, 41))
    for r in p:
        assert r.category in generate.CATEGORIES
        assert 10 <= r.price <= 500 and 5 <= r.cost <= 300
        assert ref - dt.timedelta(days=365) < r.launch_date <= ref
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum("total_amount").alias("t"))
    counts = {r.order_id: (r.n, r.t) for r in per_order.collect()}
    assert sorted(counts) == list(range(1, 501))
    assert all(1 <= n <= 5 for n, _ in counts.values())
    prices = {r.product_id: r.price for r in p}
    for r in items.collect():
        assert 1 <= r.quantity <= 3 and r.unit_price == prices[r.product_id]
        assert r.total_amount == r.unit_price * r.quantity
    for r in orders.collect():
        assert r.total_amount == counts[r.order_id][1]
        assert 0 <= r.discount_amount <= r.total_amount * Decimal("0.2")
        assert 1 <= r.customer_id <= 300
        assert ref - dt.timedelta(days=365) < r.order_date.date() <= ref


def test_seed_changes_rows(spark):
    a = generate.generate_customers(spark, 50, 1, REF).collect()
    b = generate.generate_customers(spark, 50, 2, REF).collect()
    assert a != b


def test_line_count_and_partitions_follow_the_size_alone(spark):
    items = generate.generate_order_items(spark, 500, 40, 9)
    assert generate.count_order_items(spark, 500, 9) == items.count()
    assert items.rdd.getNumPartitions() == 1
    assert generate.generate_customers(spark, 2_500_000, 9, REF).rdd.getNumPartitions() == 3

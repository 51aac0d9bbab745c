"""k-means segments do not depend on the partitioning. The customers are made up."""

import random

from orderlens.plans import marts
from orderlens.plans.segments import rfm_kmeans_segments

from tests.builders import customer, order, table


def test_same_segments_for_any_partitioning(spark):
    rnd = random.Random(3)
    customers = table(spark, "customers", [customer(i) for i in range(200)])
    orders = table(spark, "orders", [order(o, rnd.randrange(200), f"2026-0{rnd.randint(1, 6)}-1{rnd.randint(0, 9)}",
                                           rnd.choice([5.0, 80.0, 1000.0])) for o in range(900)])
    mart = marts.customer_metrics(customers, orders, "2026-07-01")
    one = sorted(rfm_kmeans_segments(mart.coalesce(1)).collect())
    assert one == sorted(rfm_kmeans_segments(mart.repartition(8)).collect())
    assert {r.cluster for r in one} == set(range(5))


def test_fewer_different_customers_than_clusters(spark):
    customers = table(spark, "customers", [customer(i) for i in range(6)])
    orders = table(spark, "orders", [order(i, i, "2026-01-01", 10.0 if i < 3 else 99.0) for i in range(6)])
    rows = rfm_kmeans_segments(marts.customer_metrics(customers, orders, "2026-07-01")).collect()
    assert len(rows) == 6 and len({r.cluster for r in rows}) == 2 and {r.distance for r in rows} == {0.0}

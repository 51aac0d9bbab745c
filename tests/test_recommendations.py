"""Product recommendations. All customers and purchases are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.plans import recommendations
from tests.builders import item, order, product, table

GROUPS = {0: range(0, 20), 1: range(20, 40)}


@pytest.fixture(scope="module")
def tables(spark):
    """Customers of two tastes; each has bought 12 of the 20 products they like."""
    rnd, orders, items = random.Random(4), [], []
    for customer in range(60):
        for number, p in enumerate(rnd.sample(GROUPS[customer % 2], 12)):
            oid = customer * 100 + number
            orders.append(order(oid, customer + 2**40, f"2026-05-{number + 1:02} 10:00:00", 5.0))
            items += [item(oid, p, 1, 5.0), item(oid, p, 2, 5.0)]
    orders += [order(9001, None, "2026-05-01 10:00:00", 5.0), order(9002, 7, "2026-05-01 10:00:00", 5.0, "pending"),
               order(9003, 8, "2026-05-01 10:00:00", 5.0), order(9004, 9, "2026-06-01 00:00:00", 5.0)]
    items += [item(9001, 1, 1, 5.0), item(9002, 1, 1, 5.0), item(9003, 777, 1, 5.0), item(9004, 3, 1, 5.0)]
    catalog = [product(p) for p in [*range(40), 50, 50]]  # nobody bought the last one; 777 isn't listed
    return table(spark, "orders", orders), table(spark, "order_items", items), table(spark, "products", catalog)


@pytest.mark.parametrize("products_at_once", [200_000, 7])
def test_customers_get_what_others_of_their_taste_buy(spark, tables, monkeypatch, products_at_once):
    monkeypatch.setattr(recommendations, "PRODUCTS_AT_ONCE", products_at_once)
    rows = recommendations.product_recommendations(*tables, k=5, until="2026-06-01").collect()
    bought = {tuple(r) for r in recommendations.purchases(*tables[:2], "2026-06-01").collect()}
    lists = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.rank)):
        assert (r.customer_id, r.product_id) not in bought and r.product_id in {*range(40), 50}
        lists.setdefault(r.customer_id, []).append(r)
    assert lists.keys() == {8, *(2**40 + c for c in range(60))}  # 9 bought later, 7 not yet
    for own in lists.values():
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and len({r.product_id for r in own}) == 5
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))
    liked = [r.product_id in GROUPS[(r.customer_id - 2**40) % 2] for r in rows if r.customer_id > 100]
    assert sum(liked) > 0.95 * len(liked)


def test_customers_who_own_almost_everything(spark, tables):
    orders, items, products = tables
    few = products.where(F.col("product_id") < 21)
    rows = recommendations.product_recommendations(orders, items, few, k=30).collect()
    bought = {tuple(r) for r in recommendations.purchases(orders, items).collect()}
    for customer in (2**40, 2**40 + 1, 8):
        assert {r.product_id for r in rows if r.customer_id == customer} == {
            p for p in range(21) if (customer, p) not in bought}


def test_no_purchases_no_rows(spark, tables):
    orders, items, products = tables
    assert recommendations.product_recommendations(orders.where("false"), items, products).count() == 0
    assert recommendations.product_recommendations(orders, items, products.where("false")).count() == 0


def test_few_products_are_scored_and_none_is_missed(monkeypatch):
    """Tastes in 50 directions; some products are alike, some were never bought, and one customer has most."""
    rnd = np.random.default_rng(3)
    tastes = rnd.normal(size=(50, 16))
    factors = (tastes[rnd.integers(0, 50, 20_001)] + rnd.normal(scale=0.02, size=(20_001, 16))).astype(np.float32)
    factors[:3000], factors[3000:6000] = 0, factors[3000]
    customers = (tastes[rnd.integers(0, 50, 200)] + rnd.normal(scale=0.05, size=(200, 16))).astype(np.float32)
    customers[0] = 0
    ids = rnd.permutation(20_001) * 7 + 2**40
    bought = [rnd.choice(ids, 5, replace=False) for _ in customers]
    bought[1], bought[2] = ids[:-4], np.append(bought[2], 5)  # 5 isn't in the catalog

    scored, matmul = [], np.matmul
    monkeypatch.setattr(recommendations.np, "matmul", lambda a, b: scored.append(a.shape[0] * a.shape[1]) or matmul(a, b))
    found, scores = recommendations.Cells(ids, factors).best(customers, bought, 10)
    for customer, own, products, got in zip(customers, bought, found, scores):
        every = np.where(np.isin(ids, own), -np.inf, factors @ customer)
        np.testing.assert_allclose(np.sort(got), np.sort(every)[-10:], atol=1e-4)
        listed = products[np.isfinite(got)]
        assert len(set(listed)) == len(listed) == min(10, np.isfinite(every).sum()) and not np.isin(listed, own).any()
    assert sum(scored) < 0.1 * len(customers) * len(ids)

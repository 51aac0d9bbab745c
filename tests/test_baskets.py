"""Baskets with many products in common. The orders are made up."""

from orderlens.plans.baskets import association_rules, frequent_product_pairs

from tests.builders import item, order, table


def test_many_shared_products_give_their_pairs(spark):
    orders = table(spark, "orders", [order(o, 1, "2026-01-01", 1.0) for o in range(20)])
    lines = table(spark, "order_items", [item(o, p, 1, 1.0) for o in range(20) for p in range(40)])
    pairs = frequent_product_pairs(orders, lines).collect()
    assert len(pairs) == 780 and {(r.orders, r.support) for r in pairs} == {(20, 1.0)}
    assert association_rules(orders, lines).count() == 1560

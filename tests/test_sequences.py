"""Category sequences. All customers and purchases are made up."""

import random
from collections import Counter
from itertools import product as combinations

from orderlens.plans.sequences import category_sequences
from tests.builders import item, order, product, table

CATEGORIES = "ABC"


def follows(history, sequence):
    """Whether the categories stand in this order on ever later days."""
    day = 0
    for category in sequence:
        day = min((d for d, c in history if c == category and d > day), default=None)
        if day is None:
            return False
    return True


def test_sequences_equal_a_search_through_every_history(spark):
    rnd = random.Random(3)
    histories = {c: [(rnd.randint(1, 9), rnd.choice(CATEGORIES)) for _ in range(rnd.randint(1, 9))] for c in range(40)}
    histories[40] = [(rnd.randint(1, 9), rnd.choice(CATEGORIES)) for _ in range(300)]  # a shared guest account
    orders, lines = [], []
    for customer, history in histories.items():
        for day, category in history:
            orders.append(order(len(orders), customer, f"2026-05-0{day} 10:00:00", 5.0))
            lines.append(item(len(orders) - 1, CATEGORIES.index(category), 1, 5.0))
    odd = [(None, "2026-05-01 10:00:00", "completed", 0), (1, None, "completed", 0), (1, "2026-05-09 23:00:00", "pending", 0),
           (1, "2026-05-09 23:00:00", "completed", 7), (1, "2026-05-09 23:00:00", "completed", 99)]
    for customer, when, status, bought in odd:
        orders.append(order(len(orders), customer, when, 5.0, status))
        lines.append(item(len(orders) - 1, bought, 1, 5.0))
    catalog = [*(product(i, c) for i, c in enumerate(CATEGORIES)), product(0, "A"), product(7, None)]
    shop = (table(spark, "orders", orders + orders[:5]), table(spark, "order_items", lines), table(spark, "products", catalog))

    n = Counter({s: sum(follows(h, s) for h in histories.values())
                 for length in range(1, 5) for s in combinations(CATEGORIES, repeat=length)})
    want = {s: (k, k / n[s[:-1]] if len(s) > 1 else None) for s, k in n.items() if k >= 4}
    got = {tuple(r.sequence): (r.customers, r.confidence)
           for r in category_sequences(*shop, min_customers=4, max_length=4).collect()}
    assert got == want and any(len(s) == 4 for s in want)
    assert category_sequences(shop[0].limit(0), *shop[1:]).count() == 0

"""Approximate measures meet their error bounds against exact counts;
basket pairs and rules equal a brute-force self-join; k-means ends at a
fixed point."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens import runs
from orderlens.plans import marts, segments

from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _within(approx, exact, pct):
    return abs(approx - exact) <= math.ceil(exact * pct)


def test_daily_unique_customers_bounds(spark, tables):
    got = {r.sale_date: (r.exact_orders, r.approx_customers)
           for r in runs.approx_daily_unique_customers(spark, tables).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(tables).sql(
        "SELECT CAST(order_date AS DATE), COUNT(DISTINCT order_id), COUNT(DISTINCT customer_id) "
        "FROM shop_orders WHERE status = 'completed' GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    close = 0
    for day, (orders, customers) in exact.items():
        assert got[day][0] == orders
        assert _within(got[day][1], customers, 0.10)
        assert (got[day][1] == 0) == (customers == 0)
        close += _within(got[day][1], customers, 0.05)
    assert close >= 0.95 * len(exact)


def test_distinct_buyers_bounds(spark, tables):
    got = {r.product_id: (r.lines, r.approx_buyers)
           for r in runs.approx_distinct_buyers_per_product(spark, tables).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(tables).sql(
        "SELECT li.product_id, COUNT(*), COUNT(DISTINCT o.customer_id) FROM shop_order_items li "
        "JOIN shop_orders o ON li.order_id = o.order_id GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    for pid, (lines, buyers) in exact.items():
        assert got[pid][0] == lines
        assert _within(got[pid][1], buyers, 0.10)


def test_percentile_rank_error(spark, tables):
    con = duck(tables)
    for r in runs.approx_order_value_percentiles(spark, tables).collect():
        amounts = [a for (a,) in con.sql(
            "SELECT CAST(total_amount AS DECIMAL(18,2)) FROM shop_orders WHERE status = 'completed' "
            "AND total_amount IS NOT NULL AND order_date IS NOT NULL "
            f"AND date_trunc('month', order_date) = DATE '{r.month}'").fetchall()]
        assert r.orders == len(amounts)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(a < v for a in amounts)
            at_most = sum(a <= v for a in amounts)
            assert below <= (q + 0.01) * len(amounts)
            assert at_most >= (q - 0.01) * len(amounts)


def test_heavy_hitters_exact(spark, tables):
    got = {r.product_id: r.approx_units for r in runs.heavy_hitter_products(spark, tables).collect()}
    rows = duck(tables).sql(
        "SELECT product_id, SUM(quantity) FROM shop_order_items WHERE quantity > 0 AND order_id IN "
        "(SELECT order_id FROM shop_orders WHERE status = 'completed') GROUP BY 1").fetchall()
    total = sum(u for _, u in rows)
    assert got == {p: u for p, u in rows if u >= 0.01 * total}


PAIRS_SQL = """
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')
)
SELECT x.product_id, y.product_id, COUNT(*) FROM b x JOIN b y
  ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= {m}
"""


@pytest.mark.parametrize("min_orders", [5, 20])
def test_pairs_and_rules_brute_force(spark, tables, min_orders):
    con = duck(tables)
    expected = {(a, b): n for a, b, n in con.sql(PAIRS_SQL.format(m=min_orders)).fetchall()}
    n_baskets = con.sql("SELECT COUNT(DISTINCT order_id) FROM shop_order_items WHERE order_id IN "
                        "(SELECT order_id FROM shop_orders WHERE status = 'completed')").fetchall()[0][0]
    pairs = runs.frequent_product_pairs(spark, tables, min_orders).collect()
    assert {(r.product_a, r.product_b): r.orders for r in pairs} == expected
    for r in pairs:
        assert r.support == pytest.approx(r.orders / n_baskets)
    item_orders = dict(con.sql(
        "SELECT product_id, COUNT(DISTINCT order_id) FROM shop_order_items WHERE order_id IN "
        "(SELECT order_id FROM shop_orders WHERE status = 'completed') GROUP BY 1").fetchall())
    rules = {(r.antecedent, r.consequent): r for r in
             runs.association_rules(spark, tables, min_orders, 0.05).collect()}
    want = {}
    for (a, b), n in expected.items():
        for x, y in ((a, b), (b, a)):
            conf = n / item_orders[x]
            if conf >= 0.05:
                want[(x, y)] = (n, conf, conf * n_baskets / item_orders[y])
    assert rules.keys() == want.keys()
    for key, (n, conf, lift) in want.items():
        assert rules[key].orders == n
        assert rules[key].confidence == pytest.approx(conf)
        assert rules[key].lift == pytest.approx(lift)


def test_kmeans_fixed_point(spark, data_root):
    tables = f"{data_root}/sf0.01"
    k = 5
    out = runs.rfm_kmeans_segments(spark, tables, k=k, seed=7, as_of="2026-07-01")
    shop_cm = runs.customer_metrics(spark, tables, as_of="2026-07-01")
    points = segments.standardise(segments.rfm_points(shop_cm))
    joined = points.join(out, "customer_id").collect()
    assert len(joined) == points.count() == out.count()
    feats = segments.FEATURES
    clusters = {}
    for r in joined:
        clusters.setdefault(r.cluster, []).append([r[c] for c in feats])
    assert sorted(clusters) == list(range(k))
    centroids = {c: [sum(v[i] for v in pts) / len(pts) for i in range(3)]
                 for c, pts in clusters.items()}
    for r in joined:
        p = [r[c] for c in feats]
        own = math.dist(p, centroids[r.cluster])
        assert own == pytest.approx(r.distance, abs=1e-6)
        assert own <= min(math.dist(p, c) for c in centroids.values()) + 1e-6
    again = runs.rfm_kmeans_segments(spark, tables, k=k, seed=7, as_of="2026-07-01")
    assert sorted(again.collect()) == sorted(out.collect())

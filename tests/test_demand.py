"""Demand shifts find made-up jumps and leave steady products alone."""

import datetime as dt
import random

import numpy as np

from orderlens.plans.demand import level_changes, product_demand_shifts
from orderlens.sources.shop import read_shop
from tests.builders import item, order, table


def test_steady_series_rarely_change():
    rnd = np.random.default_rng(3)
    others = rnd.poisson(np.linspace(5, 60, 500)).astype(float)  # a growing shop
    series = [rnd.poisson(others * share) for share in rnd.choice([0.001, 0.01, 0.1, 0.5], 600)]
    assert sum(bool(level_changes(s.astype(float), others)) for s in series) <= 0.03 * len(series)


def test_jump_is_found_where_it_is():
    rnd = np.random.default_rng(4)
    for days, jump in [(120, 60), (700, 60), (700, 400), (700, 640)]:
        units = rnd.poisson(np.where(np.arange(days) < jump, 10, 40)).astype(float)
        units[days // 3] = 5000  # one bulk order
        assert any(abs(d - jump) <= 14 for d in level_changes(units, rnd.poisson(15, days).astype(float)))


def test_planted_jump_and_bulk_order(spark):
    start = dt.date(2025, 1, 1)
    orders, lines = [], []
    for day in range(200):
        for product, quantity in ((-1, 10 if day < 90 else 40), (-2, 900 if day == 100 else 10)):
            number = -1000 * -product - day
            orders.append(order(number, 1, f"{start + dt.timedelta(day)} 09:00:00", 5.0))
            lines.append(item(number, product, quantity + day % 3, 1.0))
    planted = product_demand_shifts(table(spark, "orders", orders), table(spark, "order_items", lines)).collect()
    assert [(r.product_id, r.change_date) for r in planted] == [(-1, start + dt.timedelta(90))]
    assert round(planted[0].units_before) == 11 and round(planted[0].units_after) == 41


def test_shuffled_dates_hardly_list_anything(spark, sf001):
    shop = read_shop(spark, sf001)
    rows = shop.orders.collect()
    dates = [r.order_date for r in rows]
    random.Random(1).shuffle(dates)
    shuffled = spark.createDataFrame(
        [tuple({**r.asDict(), "order_date": d}.values()) for r, d in zip(rows, dates)], shop.orders.schema)
    listed = product_demand_shifts(shuffled, shop.order_items).select("product_id").distinct().count()
    assert listed <= 0.05 * shop.order_items.select("product_id").distinct().count()
    assert product_demand_shifts(shop.orders.limit(0), shop.order_items).count() == 0

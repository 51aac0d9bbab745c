"""Order history, status trend, revenue shift, category profit and column
profiles against plain Python over the odd copy of the tables, which holds
nulls, repeated rows and repeated keys."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import runs
from orderlens.plans import history, profile
from orderlens.plans.feed import apply_order_feed
from orderlens.plans.marts import category_monthly_profit, customer_metrics
from orderlens.sources.shop import read_shop

from tests.builders import customer, item, order, product, table, ts

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def shop(spark, odd):
    return read_shop(spark, odd)


def test_profit_of_hand_worked_lines(spark):
    orders = table(spark, "orders", [order(1, 1, "2026-01-31 23:00:00", 30.0, discount=1.0)] * 2
                   + [order(2, 1, "2026-02-01 00:00:00", 5.0, "pending"), order(3, 1, None, 0.0)])
    items = table(spark, "order_items", [item(1, 7, 2, 10.0), item(1, 8, 1, 10.0), item(2, 7, 9, 9.0),
                                         item(3, 7, None, 4.0, 4.0)])
    got = category_monthly_profit(orders, items, table(spark, "products", [product(7)] * 2)).collect()
    # A discount of 1.00 over 30.00 gives 0.67 for the 20.00 line and 0.33 for the 10.00 line.
    assert {tuple(map(str, r)) for r in got} == {
        ("2026-01-01", "Home", "2", "20.00", "0.67", "10.00", "9.33", "0"),
        ("2026-01-01", "Unknown", "1", "10.00", "0.33", "0.00", "9.67", "1"),
        ("None", "Home", "0", "4.00", "0.00", "0.00", "4.00", "1")}


def test_profit_equals_joining_row_by_row(shop):
    lines, catalog = defaultdict(list), defaultdict(list)
    for r in shop.order_items.collect():
        lines[r.order_id].append(r)
    for r in set(shop.products.collect()):
        catalog[r.product_id].append((r.category, r.cost))
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), 0])
    for o in set(shop.orders.collect()):
        for line in lines[o.order_id] if o.status == "completed" else []:
            for category, cost in catalog.get(line.product_id, [(None, None)]):
                sums = want[o.order_date and o.order_date.date().replace(day=1),
                            "Unknown" if category is None else category]
                sums[0] += line.quantity or 0
                sums[1] += line.total_amount or 0
                if None not in (line.total_amount, o.discount_amount) and o.total_amount:
                    sums[2] += (line.total_amount * o.discount_amount / o.total_amount).quantize(CENT, ROUND_HALF_UP)
                if None in (line.quantity, cost):
                    sums[4] += 1
                else:
                    sums[3] += line.quantity * cost
    got = category_monthly_profit(shop.orders, shop.order_items, shop.products).collect()
    assert {(r.month, r.category): [*r[2:6], r.uncosted_lines] for r in got} == want
    assert len(got) == len(want)
    assert all(r.profit == r.gross_revenue - r.discounts - r.cost_of_goods for r in got)


def test_revenue_shift_equals_both_sides(shop):
    want = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for side, rows in enumerate([set(shop.orders.collect()), apply_order_feed(shop.orders, shop.order_feed).collect()]):
        for r in rows:
            if r.status == "completed":
                want[r.order_date and r.order_date.date()][side] += r.total_amount or 0
    got = history.feed_revenue_shift(shop.orders, shop.order_feed).collect()
    assert {r.sale_date: [r.revenue_before, r.revenue_after] for r in got} == want and len(got) == len(want)
    assert all(r.revenue_shift == r.revenue_after - r.revenue_before for r in got)


def test_periods_of_one_order(spark):
    before, after = order(1, 1, "2026-01-01 00:00:00", 9.0, "pending"), order(1, 1, "2026-01-01 00:00:00", 9.0)
    feed = [(*before, ts("2026-01-02 00:00:00")), (*after, ts("2026-01-03 00:00:00")),
            (*after, ts("2026-01-03 00:00:00")), (*after, ts("2026-01-04 00:00:00")),
            (*before, ts("2026-01-05 00:00:00"))]
    def periods(snapshot):
        rows = history.order_state_history(table(spark, "orders", snapshot), table(spark, "order_feed", feed))
        return sorted((r.status, str(r.valid_from)[:10], str(r.valid_to)[:10], r.is_current) for r in rows.collect())
    later = [("completed", "2026-01-03", "2026-01-05", False), ("pending", "2026-01-05", "None", True)]
    assert periods([before, before]) == sorted([("pending", "None", "2026-01-03", False), *later])
    # Two differing snapshot rows: the first version starts a period although it equals one of them.
    assert periods([before, after]) == sorted([
        ("pending", "None", "2026-01-02", False), ("completed", "None", "2026-01-02", False),
        ("pending", "2026-01-02", "2026-01-03", False), *later])


def test_current_periods_are_the_merged_orders(shop):
    rows = history.order_state_history(shop.orders, shop.order_feed)
    current = rows.where("is_current").drop("valid_from", "valid_to", "is_current").collect()
    merged = apply_order_feed(shop.orders, shop.order_feed).drop("delivered_at").collect()
    assert Counter(current) == Counter(merged)


def test_status_trend_equals_the_customer_mart_of_each_day(spark, shop):
    trend = defaultdict(dict)
    for r in history.customer_status_trend(shop.customers, shop.orders).collect():
        assert r.customer_status not in trend[r.day]
        trend[r.day][r.customer_status] = r.customers
    days = sorted(trend)
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
    for day in {days[0], days[len(days) // 3], days[-40], days[-1]}:
        known = shop.orders.where(f"to_date(order_date) <= DATE'{day}'")
        mart = customer_metrics(shop.customers, known, day).groupBy("customer_status").count()
        assert trend[day] == dict(mart.collect())


def test_status_trend_walks_through_all_stages(spark):
    customers = table(spark, "customers", [customer(1), customer(1), customer(2)])
    orders = table(spark, "orders", [order(1, 1, "2025-01-01 12:00:00", 1.0), order(2, 99, "2025-07-01 00:00:00", 1.0)])
    got = {(str(r.day), r.customer_status): r.customers
           for r in history.customer_status_trend(customers, orders).collect()}
    changes = {"2025-01-31": "Active", "2025-02-01": "At Risk", "2025-04-01": "At Risk", "2025-04-02": "Dormant",
               "2025-06-30": "Dormant", "2025-07-01": "Lost"}
    assert {day: got[day, status] for day, status in changes.items()} == dict.fromkeys(changes, 1)
    assert len(got) == 2 * 182 and got["2025-07-01", "No Orders"] == 1
    assert history.customer_status_trend(customers, orders.limit(0)).count() == 0


def _text(value) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else str(value)


def test_profile_equals_counting_each_column(spark, odd, shop):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in runs.staging_column_profile(spark, odd).collect()}
    assert len(got) == 28
    for name in ("customers", "products", "orders", "order_items"):
        rows = getattr(shop, name).collect()
        for column in getattr(shop, name).columns:
            values = Counter(r[column] for r in rows)
            nulls = values.pop(None, 0)
            top = min(values, key=lambda v: (-values[v], v))
            blanks = sum(n for v, n in values.items() if isinstance(v, str) and not v.strip(" "))
            assert got[name, column] == (len(rows), nulls, blanks, len(values), _text(min(values)),
                                         _text(max(values)), _text(top), values[top]), (name, column)


def test_profile_of_an_empty_table(spark):
    rows = profile.column_profile({"products": table(spark, "products", [])}).collect()
    assert {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0, None, None, None, 0)} and len(rows) == 7


def test_revenue_as_known_ends_with_the_merged_orders(shop):
    rows = history.revenue_as_known(shop.orders, shop.order_feed).collect()
    last, first = max(r.known_on for r in rows), min(r.known_on for r in rows)
    totals = lambda orders: {r[0]: (r[1], r[2] or 0) for r in orders.where("status = 'completed'").groupBy(
        F.trunc("order_date", "month")).agg(F.count("*"), F.sum("total_amount")).collect()}
    known = lambda day: {r.sale_month: (r.order_rows, r.revenue) for r in rows if r.known_on == day and r.order_rows}
    assert known(last) == totals(apply_order_feed(shop.orders, shop.order_feed))
    assert known(first) == totals(shop.orders.distinct())
    middle = first + (last - first) // 2
    delivered = shop.order_feed.where(F.to_date("delivered_at") <= F.lit(middle))
    assert known(middle) == totals(apply_order_feed(shop.orders, delivered))


def test_time_to_next_order_worked_by_hand(spark):
    days = {1: [1, 3, 3, 6], 2: [2, 4], 3: [5], 4: [9], None: [1, 2]}
    orders = table(spark, "orders", [order(10 * (c or 9) + i, c, f"2026-01-{day:02} 10:00:00", 5.0)
                                     for c, own in days.items() for i, day in enumerate(own)])
    # First orders: 2 and 2 days, 4 and 0 so far. Later ones: 3 days, 3 and 5 so far.
    got = {tuple(r)[:4] + (round(r.not_yet, 6),) for r in history.time_to_next_order(orders).collect()}
    assert got == {("One-time Buyer", 2, 3, 2, 0.333333), ("Regular Customer", 3, 3, 1, 0.666667)}
    assert history.time_to_next_order(orders.where("false")).count() == 0


def test_no_deliveries_no_report_dates(spark):
    orders = table(spark, "orders", [order(1, 1, "2026-01-01 10:00:00", 5.0)])
    assert history.revenue_as_reported(orders, table(spark, "order_feed", [])).count() == 0

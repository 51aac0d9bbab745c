"""Daily sales as sums of differences equals the recomputed table after every
batch. All orders and deliveries are made up."""

import random

import pytest

from orderlens.plans import feed, marts
from orderlens.session import scratch_dir
from orderlens.sources import schemas
from orderlens.streaming import sales_sums
from tests.builders import item, order, product, table, ts


def made_up(rnd):
    days = ["2024-05-01 10:00:00", "2024-05-01 23:59:59", "2024-05-02 08:00:00", None]
    new = lambda i: order(i, rnd.choice([1, 2, 3, None]), rnd.choice(days), rnd.choice([5.0, 7.25, None]),
                          rnd.choice(["completed", "completed", "pending", "Completed", None]))
    snapshot = [new(rnd.randrange(12)) for _ in range(14)]
    snapshot += snapshot[:3]
    lines = [item(rnd.randrange(12), rnd.randrange(5), rnd.choice([1, 2, -1, None]), 2.0) for _ in range(30)]
    catalog = [product(0, "Home"), product(1, "Books"), product(1, "Books"), product(2, None), product(3, "Toys")]
    files = [[(*new(rnd.randrange(16)), ts(f"2024-07-{rnd.randrange(1, 29):02} 0{k}:{i:02}:00")) for i in range(9)]
             for k in range(3)]
    files[2] += files[0][:4]  # delivered again
    return snapshot, lines, catalog, files


@pytest.mark.parametrize("seed", [1, 2])
def test_sums_equal_the_mart_after_every_batch(spark, seed):
    snapshot, lines, catalog, files = made_up(random.Random(seed))
    orders, items, products = (table(spark, n, r) for n, r in
                               [("orders", snapshot), ("order_items", lines), ("products", catalog)])
    root = scratch_dir(spark, "sums-test")
    delivered = []
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.ORDER_FEED).coalesce(1).write.parquet(f"{root}/landing/{number}")
        delivered += rows
        sales_sums.maintain_sales_sums(spark, f"{root}/landing", orders, items, products, f"{root}/sums",
                                       f"{root}/checkpoint", partitions=2)
        merged = feed.apply_order_feed(orders, table(spark, "order_feed", delivered))
        want = marts.daily_sales(merged, items, products)
        got = sales_sums.daily_sales(spark, f"{root}/sums")
        assert got.schema.simpleString() == want.schema.simpleString()
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_changes_are_worked_out_by_spark_alone(spark):
    versions = (table(spark, "order_feed", made_up(random.Random(3))[3][0])
                .selectExpr("order_id", "delivered_at", f"cast(array() as {sales_sums.COUNTED}) as counted",
                            f"cast(null as {sales_sums.UNITS}) as sold"))
    changes = sales_sums.changes_of(versions)
    assert "Python" not in changes._jdf.queryExecution().executedPlan().toString() and not changes.collect()

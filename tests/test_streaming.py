"""Streaming feed jobs: versions land exactly once across stops and
restarts, late rows are kept, and the live state and daily sales equal
their batch counterparts over the merged orders."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import feed, marts
from orderlens.streaming import feed_stream as fs

from tests.builders import EXPORT, d, item, order, product, table, ts


def _v(oid, cid, placed, amount, status, delivered):
    return (*order(oid, cid, placed, amount, status), ts(delivered))


# A made-up delivery log in three files. File B re-delivers a version of
# file A and carries a row delivered before file A's last rows; file C holds
# an order placed long before its delivery and moves order 1 out of
# 'completed'.
FILE_A = [_v(1, 1, "2024-05-01 10:00:00", 40.0, "pending", "2024-07-01 09:00:00"),
          _v(1, 1, "2024-05-01 10:00:00", 40.0, "completed", "2024-07-01 12:00:00"),
          _v(5, 2, "2024-06-20 08:00:00", 15.0, "completed", "2024-07-01 13:00:00")]
FILE_B = [_v(1, 1, "2024-05-01 10:00:00", 40.0, "completed", "2024-07-01 12:00:00"),
          _v(2, 2, "2024-05-02 11:00:00", 8.0, "completed", "2024-07-01 11:00:00"),
          _v(6, None, None, None, None, "2024-07-02 10:00:00")]
FILE_C = [_v(7, 1, "2024-03-01 09:00:00", 70.0, "completed", "2024-07-03 10:00:00"),
          _v(1, 1, "2024-05-01 10:00:00", 40.0, "cancelled", "2024-07-03 11:00:00")]


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, EXPORT["order_feed"]).coalesce(1).write.parquet(
        f"{landing}/{name}")


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="run-")
    return {k: f"{root}/{k}" for k in ("landing", "versions", "checkpoint", "state", "wh")}


def _all_versions(spark):
    return table(spark, "order_feed", FILE_A + FILE_B + FILE_C).dropDuplicates(
        ["order_id", "delivered_at"])


def test_ingest_survives_restarts(spark, folders):
    landing = folders["landing"]
    _land(spark, landing, "a", FILE_A)
    fs.ingest_versions(spark, landing, folders["versions"], folders["checkpoint"])
    _land(spark, landing, "b", FILE_B)
    fs.ingest_versions(spark, landing, folders["versions"], folders["checkpoint"])
    _land(spark, landing, "c", FILE_C)
    fs.ingest_versions(spark, landing, folders["versions"], folders["checkpoint"])
    got = fs.versions_table(spark, folders["versions"])
    assert sorted(got.collect()) == sorted(_all_versions(spark).collect())


def test_replayed_batch_writes_nothing_twice(spark, folders):
    batch = table(spark, "order_feed", FILE_A + FILE_B)
    spark.createDataFrame([], fs.VERSIONS_SCHEMA).write.partitionBy("delivery_date").parquet(
        folders["versions"])
    fs.append_new_versions(batch, folders["versions"])
    fs.append_new_versions(batch, folders["versions"])
    assert fs.versions_table(spark, folders["versions"]).count() == 5


def test_latest_state_and_status_counts(spark, folders):
    landing = folders["landing"]
    _land(spark, landing, "a", FILE_A)
    fs.maintain_latest_state(spark, landing, folders["state"], folders["checkpoint"])
    _land(spark, landing, "b", FILE_B)
    _land(spark, landing, "c", FILE_C)
    fs.maintain_latest_state(spark, landing, folders["state"], folders["checkpoint"])
    state = {r.order_id: r for r in fs.current_state(spark, folders["state"]).collect()}
    assert sorted(state) == [1, 2, 5, 6, 7]
    assert (state[1].status, state[1].versions) == ("cancelled", 3)
    assert state[6].status is None and state[6].versions == 1
    counts = {r.status: (r.orders, r.amount) for r in
              fs.status_counts(fs.current_state(spark, folders["state"])).collect()}
    assert counts["completed"][0] == 3 and counts["cancelled"][0] == 1 and counts[None][0] == 1


def test_live_daily_sales_equals_batch(spark, folders):
    snapshot = table(spark, "orders", [order(1, 1, "2024-05-01 10:00:00", 40.0, "pending"),
                                       order(2, 2, "2024-05-02 11:00:00", 8.0, "pending"),
                                       order(3, 2, "2024-05-02 12:00:00", 5.0),
                                       order(4, 1, None, 3.0)])
    items = table(spark, "order_items", [item(1, 10, 2, 20.0), item(2, 11, 1, 8.0),
                                         item(3, 10, 1, 5.0), item(7, 11, 4, 17.5)])
    products = table(spark, "products", [product(10, "Home"), product(11, "Books")])
    landing = folders["landing"]
    _land(spark, landing, "a", FILE_A)
    args = (snapshot, items, products, folders["versions"], "live_test", folders["wh"],
            folders["checkpoint"])
    fs.maintain_daily_sales(spark, landing, *args)
    _land(spark, landing, "b", FILE_B)
    _land(spark, landing, "c", FILE_C)
    fs.maintain_daily_sales(spark, landing, *args)
    merged = feed.apply_order_feed(snapshot, table(spark, "order_feed", FILE_A + FILE_B + FILE_C))
    expected = marts.daily_sales(merged, items, products)
    got = spark.table("live_test.daily_sales")
    def key(r):
        return (r.sale_date is not None, r.sale_date or 0)

    assert sorted(got.collect(), key=key) == sorted(expected.collect(), key=key)
    days = {r.sale_date.isoformat() if r.sale_date else None for r in got.collect()}
    assert "2024-05-01" not in days and "2024-03-01" in days and None in days


def test_candidate_merge_equals_full_merge(spark):
    import random

    from orderlens.streaming.feed_stream import merged_orders_on_days

    rng = random.Random(11)
    dates = ["2024-05-01", "2024-05-02", "2024-05-03", "2024-05-04", None]
    for _ in range(6):
        snap_rows = [order(i, 1, f"{rng.choice(dates[:4])} 10:00:00"
                           if rng.random() > 0.15 else None, 5.0,
                           rng.choice(["completed", "pending"])) for i in range(1, 9)]
        feed_rows = [(*order(rng.randint(1, 11), 1,
                             f"{rng.choice(dates[:4])} 11:00:00" if rng.random() > 0.15 else None,
                             7.0, rng.choice(["completed", "cancelled"])),
                      ts(f"2024-07-0{rng.randint(1, 9)} 0{rng.randint(0, 9)}:00:00"))
                     for _ in range(10)]
        feed_rows = list({(r[0], r[7]): r for r in feed_rows}.values())
        chosen = rng.sample(dates, rng.randint(0, len(dates)))
        days = spark.createDataFrame([(d(x) if x else None,) for x in chosen], "sale_date date")
        snapshot = table(spark, "orders", snap_rows)
        versions = table(spark, "order_feed", feed_rows)
        full = feed.apply_order_feed(snapshot, versions)
        want = full.join(days, F.to_date(full["order_date"]).eqNullSafe(days["sale_date"]),
                         "left_semi")
        got = merged_orders_on_days(snapshot, versions, days)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_feed_merge_is_idempotent_and_order_free(spark):
    import random

    rng = random.Random(5)
    snapshot = table(spark, "orders", [order(i, 1, "2024-05-01 10:00:00", 5.0, "pending")
                                       for i in (1, 2, 3, 3)])
    rows = [(*order(rng.randint(1, 5), 1, "2024-05-02 10:00:00", float(k), "completed"),
             ts(f"2024-07-0{rng.randint(1, 9)} 10:00:00")) for k in range(12)]
    rows = list({(r[0], r[7]): r for r in rows}.values())
    once = feed.apply_order_feed(snapshot, table(spark, "order_feed", rows))
    expected = sorted(map(str, once.collect()))
    twice = feed.apply_order_feed(once, table(spark, "order_feed", rows))
    assert sorted(map(str, twice.collect())) == expected
    shuffled = rows[:]
    rng.shuffle(shuffled)
    half = len(shuffled) // 2
    stepwise = feed.apply_order_feed(
        feed.apply_order_feed(snapshot, table(spark, "order_feed", shuffled[half:])),
        table(spark, "order_feed", shuffled[:half]))
    assert sorted(map(str, stepwise.collect())) == expected


def test_daily_sales_batches_follow_their_own_orders(spark, folders, monkeypatch):
    """All orders and deliveries are made up at random. Other orders of the touched
    days are not worked out again, and the table equals the mart after every batch."""
    from orderlens.streaming import day_sums
    from tests.test_sales_sums import made_up

    snapshot, lines, catalog, files = made_up(random.Random(7))
    orders, items, products = (table(spark, n, r) for n, r in
                               [("orders", snapshot), ("order_items", lines), ("products", catalog)])
    add, added = day_sums.KeptSums.add, []

    def watched(self, number, changes):
        added.append({r.order_id for r in changes.select("order_id").collect()})
        add(self, number, changes)

    monkeypatch.setattr(day_sums.KeptSums, "add", watched)
    delivered = []
    for number, rows in enumerate(files):
        _land(spark, folders["landing"], str(number), rows)
        delivered += rows
        fs.maintain_daily_sales(spark, folders["landing"], orders, items, products, folders["versions"],
                                "live_sums", folders["wh"], folders["checkpoint"])
        assert len(added) == number + 2 and added[-1] <= {r[0] for r in rows}
        want = marts.daily_sales(feed.apply_order_feed(orders, table(spark, "order_feed", delivered)), items, products)
        got = spark.table("live_sums.daily_sales")
        assert got.schema.simpleString() == want.schema.simpleString()
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

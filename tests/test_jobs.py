"""Batch jobs: ingest gate and validation, refresh, backfill, reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import jobs, marts
from orderlens.sources import validation
from orderlens.sources.validation import ExportSchemaError

from tests.builders import EXPORT, customer, item, order, product

LOW = {"min_customers": 0, "min_products": 0, "min_orders": 0, "min_order_items": 0}
MART_LOW = {"min_customers": 1, "min_products": 1}


def _exports(spark, folder, customers=None, orders=None):
    # Made-up exports for the tests.
    rows = {
        "customers": customers or [customer(1, "Ada", "Lane", "a@example.com"),
                                   customer(2, "Bo", "Reed", "b@example.com")],
        "products": [product(10, "Home", 20.0, 5.0), product(11, "Books", 8.0, 9.0)],
        "orders": orders or [order(1, 1, "2024-05-01 10:00:00", 40.0),
                             order(2, 2, "2024-05-02 11:00:00", 8.0),
                             order(3, 2, "2024-05-03 12:00:00", 8.0, "pending")],
        "order_items": [item(1, 10, 2, 20.0), item(2, 11, 1, 8.0), item(3, 11, 1, 8.0)],
    }
    names = {"customers": "shop_customers", "products": "shop_products",
             "orders": "shop_orders", "order_items": "shop_order_items"}
    for t, r in rows.items():
        spark.createDataFrame(r, EXPORT[t]).write.parquet(f"{folder}/{names[t]}.parquet")
    return folder


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="run-")


def test_ingest_passes_and_reports(spark, root):
    exports = _exports(spark, f"{root}/exports")
    result = jobs.run_staging_ingest(spark, exports, f"{root}/wh", "stg_pass", thresholds=LOW)
    assert dict(result.loaded.collect()) == {"customers": 2, "products": 2, "orders": 3,
                                             "order_items": 3}
    assert all(passed for *_, passed in result.checks) and len(result.checks) == 6
    kpis = result.staging_kpis.collect()[0]
    assert (kpis.total_orders, str(kpis.total_revenue)) == (3, "48.00")
    assert spark.table("stg_pass.orders").count() == 3
    again = jobs.run_staging_ingest(spark, exports, f"{root}/wh", "stg_pass", thresholds=LOW)
    assert sorted(again.loaded.collect()) == sorted(result.loaded.collect())
    assert spark.table("stg_pass.orders").count() == 3


def test_ingest_gate_fails_after_reporting(spark, root):
    # A customer without an email fails the 'Null emails' check.
    exports = _exports(spark, f"{root}/exports",
                       customers=[customer(1, "Ada", "Lane", None)])
    with pytest.raises(jobs.GateFailed) as err:
        jobs.run_staging_ingest(spark, exports, f"{root}/wh", "stg_fail", thresholds=LOW)
    failed = [name for name, *_ in err.value.failed]
    assert failed == ["Null emails"]
    assert len(err.value.result.checks) == 6
    assert err.value.result.staging_kpis is None
    assert spark.table("stg_fail.customers").count() == 1


def test_missing_column_stops_before_replacing(spark, root):
    good = _exports(spark, f"{root}/good")
    jobs.run_staging_ingest(spark, good, f"{root}/wh", "stg_keep", thresholds=LOW)
    bad = f"{root}/bad"
    os.makedirs(bad)
    for t in ("shop_customers", "shop_products", "shop_order_items"):
        spark.read.parquet(f"{good}/{t}.parquet").write.parquet(f"{bad}/{t}.parquet")
    (spark.read.parquet(f"{good}/shop_orders.parquet").drop("status")
     .write.parquet(f"{bad}/shop_orders.parquet"))
    with pytest.raises(ExportSchemaError):
        jobs.run_staging_ingest(spark, bad, f"{root}/wh", "stg_keep", thresholds=LOW)
    assert "status" in spark.table("stg_keep.orders").columns


def test_schema_validation_reports_differences(spark, root):
    good = _exports(spark, f"{root}/exports")
    delivered = validation.delivered_schemas(spark, jobs.export_paths(good))
    orders = spark.read.parquet(f"{good}/shop_orders.parquet")
    delivered["orders"] = (orders.withColumnRenamed("status", "Status")
                           .withColumn("customer_id", F.col("customer_id").cast("string"))
                           .schema)
    rows = {(r.table_name, r.column_name): r.status
            for r in validation.validate_exports(spark, delivered).collect()}
    assert rows[("orders", "status")] == "missing"
    assert rows[("orders", "Status")] == "extra"
    assert rows[("orders", "customer_id")] == "type_mismatch"
    assert rows[("customers", "email")] == "ok"


def _staged(spark, folder):
    from orderlens.sources.shop import read_shop

    s = read_shop(spark, folder)
    return s.customers, s.products, s.orders, s.order_items


def test_refresh_builds_checks_and_reports(spark, root):
    c, p, o, i = _staged(spark, _exports(spark, f"{root}/exports"))
    r1 = jobs.run_analytics_refresh(spark, c, p, o, i, f"{root}/wh", "mart_ok", "2024-06-30",
                                    MART_LOW)
    assert dict(r1.written.collect()) == {"customer_metrics": 2, "product_performance": 2,
                                          "daily_sales": 2}
    assert set(r1.reports) == {"customer_tier_summary", "top_categories",
                               "customer_status_summary", "business_kpis"}
    assert tuple(r1.mart_row_counts.collect()[0]) == (2, 2, 2)
    first = sorted(spark.table("mart_ok.customer_metrics").collect())
    jobs.run_analytics_refresh(spark, c, p, o, i, f"{root}/wh", "mart_ok", "2024-06-30",
                               MART_LOW)
    assert sorted(spark.table("mart_ok.customer_metrics").collect()) == first


def test_refresh_gate_failure_keeps_marts(spark, root):
    c, p, o, i = _staged(spark, _exports(spark, f"{root}/exports"))
    with pytest.raises(jobs.GateFailed) as err:
        jobs.run_analytics_refresh(spark, c, p, o, i, f"{root}/wh", "mart_bad", "2024-06-30")
    assert {n for n, *_ in err.value.failed} == {"Customer analytics row count",
                                                 "Product analytics row count"}
    assert err.value.result.reports == {}
    assert tuple(err.value.result.mart_row_counts.collect()[0]) == (2, 2, 2)
    assert spark.table("mart_bad.daily_sales").count() == 2


def test_backfill_replaces_only_the_range(spark, root):
    from orderlens.operators.tables import publish_table

    c, p, o, i = _staged(spark, _exports(spark, f"{root}/exports"))
    publish_table(spark, marts.daily_sales(o, i, p), "bf", "daily_sales", f"{root}/wh")
    before = {r.sale_date.isoformat(): r for r in spark.table("bf.daily_sales").collect()}
    assert sorted(before) == ["2024-05-01", "2024-05-02"]
    # Order 2 is now cancelled: its day disappears inside the range; the
    # day outside the range is kept even though it would change too.
    changed = o.withColumn("status", F.when(F.col("order_id") == 2, "cancelled")
                           .otherwise(F.col("status")))
    changed = changed.withColumn("total_amount", F.when(F.col("order_id") == 1, F.lit(99))
                                 .otherwise(F.col("total_amount")).cast("decimal(18,2)"))
    out = jobs.backfill_daily_sales(spark, changed, i, p, "bf", f"{root}/wh",
                                    "2024-05-02", "2024-05-31")
    assert out.count() == 0
    after = {r.sale_date.isoformat(): r for r in spark.table("bf.daily_sales").collect()}
    assert after == {"2024-05-01": before["2024-05-01"]}
    jobs.backfill_daily_sales(spark, changed, i, p, "bf", f"{root}/wh", "2024-05-02",
                              "2024-05-31")
    assert {r.sale_date.isoformat(): r for r in spark.table("bf.daily_sales").collect()} == after


def test_quarantine_split(spark, root):
    from orderlens.plans import audits

    exports = _exports(spark, f"{root}/exports", orders=[
        order(1, 1, "2024-05-01 10:00:00", 40.0), order(1, 1, "2024-05-01 10:00:00", 40.0),
        order(2, 9, None, None, "Completed"), order(3, 2, "2024-05-03 12:00:00", 8.0)])
    _, _, o, _ = _staged(spark, exports)
    c = _staged(spark, exports)[0]
    tagged = audits.quarantine_orders(o, c)
    counts = jobs.split_quarantine(spark, tagged, "q", f"{root}/wh", "orders", "orders_bad")
    assert counts == {"orders": 2, "orders_bad": 2}
    bad = {(r.order_id, tuple(r.reasons)) for r in spark.table("q.orders_bad").collect()}
    assert bad == {(1, ("repeated",)),
                   (2, ("bad_status", "null_amount", "null_order_date", "unknown_customer"))}
    assert spark.table("q.orders").columns == o.columns and spark.table("q.orders").count() == 2
    # Without rows of one kind, or of any, both tables still exist.
    for rows, n in [(tagged.where("size(reasons) = 0"), 2), (tagged.limit(0), 0)]:
        assert jobs.split_quarantine(spark, rows, "q", f"{root}/wh", "orders", "orders_bad") == {"orders": n, "orders_bad": 0}
        assert spark.table("q.orders").count() == n and spark.table("q.orders_bad").columns == tagged.columns


def test_feed_merge_publish_is_idempotent(spark, root):
    from orderlens.plans import feed

    from tests.builders import table, ts

    _, _, o, _ = _staged(spark, _exports(spark, f"{root}/exports"))
    versions = table(spark, "order_feed", [
        (*order(2, 2, "2024-05-02 11:00:00", 8.0, "cancelled"), ts("2024-07-01 10:00:00")),
        (*order(2, 2, "2024-05-02 11:00:00", 8.0, "shipped"), ts("2024-06-30 10:00:00")),
        (*order(9, 1, "2024-06-01 10:00:00", 5.0), ts("2024-07-02 10:00:00"))])
    merged = feed.apply_order_feed(o, versions)
    jobs.publish_merged_orders(spark, merged, "fm", f"{root}/wh")
    first = sorted(spark.table("fm.orders").collect())
    status = {r.order_id: r.status for r in first}
    assert status == {1: "completed", 2: "cancelled", 3: "pending", 9: "completed"}
    again = feed.apply_order_feed(spark.table("fm.orders"), versions)
    jobs.publish_merged_orders(spark, again, "fm", f"{root}/wh")
    assert sorted(spark.table("fm.orders").collect()) == first


def test_generated_csv_exports_ingest_and_refresh_twice(spark, root):
    out = jobs.run_sample_generation(spark, f"{root}/csv", 120, 30, 400, seed=3,
                                     ref_date="2024-06-30")
    sizes = dict(out.collect())
    assert (sizes["customers"], sizes["products"], sizes["orders"]) == (120, 30, 400)
    assert 400 <= sizes["order_items"] <= 2000
    for _ in range(2):
        ingest = jobs.run_staging_ingest(spark, f"{root}/csv", f"{root}/wh", "gen_stg",
                                         fmt="csv", thresholds=LOW)
        assert dict(ingest.loaded.collect()) == sizes
        t = {n: spark.table(f"gen_stg.{n}") for n in jobs.STAGED_TABLES}
        refresh = jobs.run_analytics_refresh(spark, t["customers"], t["products"], t["orders"],
                                             t["order_items"], f"{root}/wh", "gen_mart",
                                             "2024-06-30", MART_LOW)
        written = dict(refresh.written.collect())
        assert (written["customer_metrics"], written["product_performance"]) == (120, 30)
        kpis = refresh.reports["business_kpis"].first()
        assert kpis.total_customers == 120
    revenue = spark.table("gen_mart.daily_sales").agg(F.sum("total_revenue")).first()[0]
    assert revenue == ingest.staging_kpis.first().total_revenue

"""Physical plan properties of the main jobs: no Python functions, no
cartesian products, filters and projections pushed into the scans."""

import re

import pytest

from orderlens import runs
from orderlens.plans import feed, profile
from orderlens.sources.shop import read_shop

QUERIES = ["customer_metrics", "product_performance", "product_performance_completed",
           "daily_sales", "staging_kpis", "orphan_key_report", "quarantine_orders",
           "late_delivery_report", "order_feed_upsert", "approx_daily_unique_customers"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(runs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_status_filter_reaches_the_scan(spark, sf001):
    plan = _plan(runs.daily_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(runs.monthly_sales_summary(spark, sf001))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:timestamp_ntz," \
           "total_amount:double,status:string>" in plan
    assert "payment_method" not in plan


def _join_inputs_aggregated(plan) -> bool:
    """Whether one input of the plan's first join is already an aggregate."""
    node = plan
    while node is not None and "Join" not in node.nodeName():
        node = node.children().apply(0) if node.children().size() else None
    if node is None:
        return False
    sides = [node.children().apply(i).toString() for i in range(node.children().size())]
    return any("HashAggregate" in s for s in sides)


@pytest.mark.parametrize("name", ["customer_metrics", "product_performance"])
def test_hot_keys_are_aggregated_before_joining(spark, sf001, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(runs, name)(spark, sf001)._jdf.queryExecution().executedPlan()
        assert _join_inputs_aggregated(plan)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _table_in_memory(df, *keys) -> bool:
    """Whether a task groups by ``keys`` (the first ones), one entry per value in memory."""
    return bool(re.search(r"keys=\[" + ", ".join(rf"{k}#\d+L?" for k in keys), _plan(df)))


@pytest.mark.parametrize("name", ["product_performance", "product_performance_completed"])
def test_orders_are_counted_without_a_table_of_all_lines(spark, sf001, name):
    assert not _table_in_memory(getattr(runs, name)(spark, sf001), "product_id", "order_id")


def test_merge_keeps_no_table_of_whole_orders(spark, sf001):
    shop = read_shop(spark, sf001)
    assert not _table_in_memory(feed.apply_order_feed(shop.orders, shop.order_feed), "order_id", "customer_id")


def test_profile_counts_each_column_by_itself(spark, sf001):
    df = profile.column_profile({"orders": read_shop(spark, sf001).orders})
    assert not _table_in_memory(df, "column_name") and _table_in_memory(df, "value")

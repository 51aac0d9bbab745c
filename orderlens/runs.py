"""Every job of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the shop's Parquet exports
(``shop_customers``, ``shop_products``, ``shop_orders``, ``shop_order_items``
and ``shop_order_feed``). Each function opens the exports it needs and
returns the job's result as a DataFrame; nothing runs until an action.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.tables import publish_table, publish_tables
from orderlens.plans import (accounts, audits, baskets, cube, demand, feed, history, jobs, marts, models,
                             profile, quality, recommendations, reports, segments, sequences, sketches)
from orderlens.session import scratch_dir
from orderlens.sources import csv, generate, schemas, validation
from orderlens.sources.shop import read_export, read_shop


def customer_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.customer_metrics(s.customers, s.orders, as_of)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.product_performance(s.products, s.order_items, s.orders)


def product_performance_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.product_performance(s.products, s.order_items, s.orders, completed_only=True)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.daily_sales(s.orders, s.order_items, s.products)


def daily_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.daily_top_category(s.orders, s.order_items, s.products)


def completed_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.completed_order_lines(s.orders, s.order_items, s.products)


def category_daily_units_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.category_daily_units_revenue(s.orders, s.order_items, s.products)


def monthly_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.monthly_sales_summary(s.orders)


# ----------------------------------------------------------------- reports

def _customer_mart(spark, tables_dir, as_of=None):
    s = read_shop(spark, tables_dir)
    return marts.customer_metrics(s.customers, s.orders, as_of)


def _product_mart(spark, tables_dir):
    s = read_shop(spark, tables_dir)
    return marts.product_performance(s.products, s.order_items, s.orders)


def staging_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return reports.staging_kpis(s.customers, s.products, s.orders)


def order_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_status_breakdown(read_shop(spark, tables_dir).orders)


def customer_tier_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return reports.customer_tier_summary(_customer_mart(spark, tables_dir, as_of))


def customer_status_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return reports.customer_status_summary(_customer_mart(spark, tables_dir, as_of))


def business_kpis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return reports.business_kpis(_customer_mart(spark, tables_dir, as_of))


def top_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_categories(_product_mart(spark, tables_dir), k)


def mart_row_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return reports.mart_row_counts(
        marts.customer_metrics(s.customers, s.orders, as_of),
        marts.product_performance(s.products, s.order_items, s.orders),
        marts.daily_sales(s.orders, s.order_items, s.products))


def customer_country_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return reports.customer_country_summary(_customer_mart(spark, tables_dir, as_of))


def segment_value_matrix(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return reports.segment_value_matrix(_customer_mart(spark, tables_dir, as_of))


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products_by_revenue(_product_mart(spark, tables_dir), k)


def top_customers_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10,
                             as_of=None) -> DataFrame:
    return reports.top_customers_by_revenue(_customer_mart(spark, tables_dir, as_of), k)


def category_margin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_margin_summary(_product_mart(spark, tables_dir))


# ------------------------------------------------------------------ checks

def staging_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging check report (enforce it with ``quality.enforce``)."""
    s = read_shop(spark, tables_dir)
    return quality.staging_checks(s.customers, s.products, s.orders, s.order_items)


def mart_quality_checks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The mart check report (enforce it with ``quality.enforce``)."""
    s = read_shop(spark, tables_dir)
    return quality.mart_checks(
        marts.customer_metrics(s.customers, s.orders, as_of),
        marts.product_performance(s.products, s.order_items, s.orders),
        marts.daily_sales(s.orders, s.order_items, s.products))


# ------------------------------------------------------------------ audits

def orphan_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return audits.orphan_key_report(s.customers, s.products, s.orders, s.order_items)


def _quarantine(spark: SparkSession, tagged: DataFrame, name: str, root: str | None,
                database: str | None) -> DataFrame:
    """Split tagged rows into a clean staging table and a quarantine table,
    then return all rows, read back, with their reasons."""
    root = root or scratch_dir(spark, f"quarantine-{name}")
    database = database or f"staging_{uuid.uuid4().hex[:8]}"
    jobs.split_quarantine(spark, tagged, database, root, name, f"{name}_quarantine")
    clean = spark.table(f"`{database}`.`{name}`").withColumn(
        "reasons", F.array().cast("array<string>"))
    return clean.unionByName(spark.table(f"`{database}`.`{name}_quarantine`"))


def quarantine_orders(spark: SparkSession, tables_dir: str, root: str | None = None,
                      database: str | None = None) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return _quarantine(spark, audits.quarantine_orders(s.orders, s.customers), "orders",
                       root, database)


def quarantine_order_items(spark: SparkSession, tables_dir: str, root: str | None = None,
                           database: str | None = None) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return _quarantine(spark, audits.quarantine_order_items(s.order_items, s.orders, s.products),
                       "order_items", root, database)


def dedupe_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dedupe_customers(read_shop(spark, tables_dir).customers)


def dedupe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.dedupe_orders(read_shop(spark, tables_dir).orders)


def order_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return audits.order_total_reconciliation(s.orders, s.order_items)


def line_price_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return audits.line_price_mismatch(s.order_items, s.products)


def duplicate_email_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_email_report(read_shop(spark, tables_dir).customers)


def orders_before_registration(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return audits.orders_before_registration(_customer_mart(spark, tables_dir, as_of))


def status_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.status_variant_audit(read_shop(spark, tables_dir).orders)


def late_delivery_report(spark: SparkSession, tables_dir: str,
                         late_after: str = "3 days") -> DataFrame:
    return audits.late_delivery_report(read_shop(spark, tables_dir).order_feed, late_after)


# -------------------------------------------------------------------- feed

def order_feed_upsert(spark: SparkSession, tables_dir: str, root: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Merge the feed into the orders, publish the result as the new staging
    orders table and return that table."""
    s = read_shop(spark, tables_dir)
    root = root or scratch_dir(spark, "feed-merge")
    database = database or f"staging_{uuid.uuid4().hex[:8]}"
    jobs.publish_merged_orders(spark, feed.apply_order_feed(s.orders, s.order_feed), database,
                               root)
    return spark.table(f"`{database}`.`orders`")


def customer_metrics_after_feed(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return feed.customer_metrics_after_feed(s.customers, s.orders, s.order_feed, as_of)


def product_performance_after_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return feed.product_performance_after_feed(s.products, s.order_items, s.orders, s.order_feed)


# -------------------------------------------------------------------- jobs

def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def staging_ingest_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                       database: str = "staging", fmt: str = "parquet") -> DataFrame:
    """Load the exports (``fmt`` parquet or csv) into the staging tables and
    return the rows loaded per table.

    A failed check fails the job, after all checks were reported. Otherwise
    the tables ``staging_kpis`` and ``order_status_breakdown`` are written too.
    """
    root = root or _warehouse(spark)
    result = jobs.run_staging_ingest(spark, tables_dir, root, database, fmt)
    publish_tables(spark, {"staging_kpis": result.staging_kpis,
                           "order_status_breakdown": result.order_status_breakdown}, database, root)
    return result.loaded


def analytics_refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                          database: str = "analytics", as_of=None,
                          staging: str | None = None) -> DataFrame:
    """Rebuild the marts from the exports, or from the tables of the database
    ``staging`` where one is named, and return the rows written per mart.

    ``mart_row_counts`` is written in any case. A failed check then fails the
    job; otherwise the summary reports are written as tables too.
    """
    root = root or _warehouse(spark)
    if staging:
        tables = [spark.table(f"`{staging}`.`{t}`") for t in jobs.STAGED_TABLES]
    else:
        s = read_shop(spark, tables_dir)
        tables = [s.customers, s.products, s.orders, s.order_items]
    try:
        result = jobs.run_analytics_refresh(spark, *tables, root, database, as_of)
    except jobs.GateFailed as failure:
        publish_tables(spark, {"mart_row_counts": failure.result.mart_row_counts}, database, root)
        raise
    publish_tables(spark, {"mart_row_counts": result.mart_row_counts, **result.reports}, database, root)
    return result.written


def csv_to_marts_run(spark: SparkSession, tables_dir: str, root: str | None = None, staging: str = "staging",
                     analytics: str = "analytics", as_of=None) -> DataFrame:
    """Load the CSV exports of ``tables_dir``, refresh the marts from them and
    return how each task ended; a failed check fails the run after its report
    was saved."""
    return jobs.run_csv_to_marts(spark, tables_dir, root or _warehouse(spark), staging, analytics, as_of)


def daily_sales_backfill(spark: SparkSession, tables_dir: str, start=None, end=None,
                         root: str | None = None) -> DataFrame:
    """Save daily sales, then recompute and replace the days in [start, end]
    (the whole history when both are None); returns the recomputed rows."""
    s = read_shop(spark, tables_dir)
    root = root or scratch_dir(spark, "backfill")
    database = f"analytics_{uuid.uuid4().hex[:8]}"
    publish_table(spark, marts.daily_sales(s.orders, s.order_items, s.products), database,
                  "daily_sales", root)
    return jobs.backfill_daily_sales(spark, s.orders, s.order_items, s.products, database,
                                     root, start, end)


def export_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = jobs.export_paths(tables_dir)
    return validation.validate_exports(spark, validation.delivered_schemas(spark, paths))


def csv_customer_export(spark: SparkSession, tables_dir: str,
                        root: str | None = None) -> DataFrame:
    """Write the customers as a CSV export and return the rows read back."""
    path = f"{root or scratch_dir(spark, 'export')}/customers_csv"
    customers = read_shop(spark, tables_dir).customers
    csv.write_csv_export(customers, path)
    return csv.read_csv_export(spark, path, schemas.CUSTOMERS)


# -------------------------------------------------------------- generation

def _in_export_order(spark: SparkSession, tables_dir: str, table: str, rows: DataFrame) -> DataFrame:
    return rows.select(*read_export(spark, tables_dir, table).columns)


def generate_customers(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42,
                       ref_date=None) -> DataFrame:
    """``n`` generated customers in the column order of the customer export."""
    return _in_export_order(spark, tables_dir, "customers",
                            generate.generate_customers(spark, n, seed, ref_date))


def generate_products(spark: SparkSession, tables_dir: str, n: int = 200, seed: int = 42,
                      ref_date=None) -> DataFrame:
    return _in_export_order(spark, tables_dir, "products",
                            generate.generate_products(spark, n, seed, ref_date))


def generate_order_items(spark: SparkSession, tables_dir: str, n_orders: int = 5000,
                         n_products: int = 200, seed: int = 42) -> DataFrame:
    return _in_export_order(spark, tables_dir, "order_items",
                            generate.generate_order_items(spark, n_orders, n_products, seed))


def generate_orders(spark: SparkSession, tables_dir: str, n_orders: int = 5000,
                    n_customers: int = 1000, n_products: int = 200, seed: int = 42,
                    ref_date=None) -> DataFrame:
    return _in_export_order(spark, tables_dir, "orders", generate.generate_orders(
        spark, n_orders, n_customers, n_products, seed, ref_date))


def sample_data_generation_job(spark: SparkSession, tables_dir: str, n_customers: int = 1000,
                               n_products: int = 200, n_orders: int = 5000, seed: int = 42,
                               ref_date=None, out_dir: str | None = None) -> DataFrame:
    """Write generated sample tables as CSV exports; returns rows per export."""
    return jobs.run_sample_generation(spark, out_dir or scratch_dir(spark, "samples"), n_customers,
                                      n_products, n_orders, seed, ref_date)


# ---------------------------------------------------- sketches and baskets

def approx_daily_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_unique_customers(read_shop(spark, tables_dir).orders)


def approx_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_order_value_percentiles(read_shop(spark, tables_dir).orders)


def heavy_hitter_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return sketches.heavy_hitter_products(s.orders, s.order_items, share)


def approx_distinct_buyers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return sketches.approx_distinct_buyers_per_product(s.orders, s.order_items)


def frequent_product_pairs(spark: SparkSession, tables_dir: str,
                           min_orders: int = 20) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return baskets.frequent_product_pairs(s.orders, s.order_items, min_orders)


def association_rules(spark: SparkSession, tables_dir: str, min_orders: int = 20,
                      min_confidence: float = 0.1) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return baskets.association_rules(s.orders, s.order_items, min_orders, min_confidence)


def category_sequences(spark: SparkSession, tables_dir: str, min_customers: int = 20,
                       max_length: int = 3) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return sequences.category_sequences(s.orders, s.order_items, s.products, min_customers, max_length)


# ---------------------------------------------------------- segments, models

def rfm_kmeans_segments(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42,
                        as_of=None) -> DataFrame:
    return segments.rfm_kmeans_segments(_customer_mart(spark, tables_dir, as_of), k, seed)


def churn_propensity_model(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return models.churn_propensity(s.customers, s.orders, as_of)


def customer_value_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return models.customer_value_forecast(s.customers, s.orders, as_of)


def category_demand_forecast(spark: SparkSession, tables_dir: str,
                             horizon_days: int = 28) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return models.category_demand_forecast(s.orders, s.order_items, s.products, horizon_days)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(read_shop(spark, tables_dir).orders)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_method_mix(read_shop(spark, tables_dir).orders)


def repeat_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_purchase_interval(read_shop(spark, tables_dir).orders)


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.order_status_transitions(read_shop(spark, tables_dir).order_feed)


def category_monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return marts.category_monthly_profit(s.orders, s.order_items, s.products)


def customer_status_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return history.customer_status_trend(s.customers, s.orders)


def feed_revenue_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return history.feed_revenue_shift(s.orders, s.order_feed)


def order_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return history.order_state_history(s.orders, s.order_feed)


def staging_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return profile.column_profile({t: getattr(s, t) for t in jobs.STAGED_TABLES})


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, until=None) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return recommendations.product_recommendations(s.orders, s.order_items, s.products, k, until)


def revenue_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return history.revenue_as_known(s.orders, s.order_feed)


def revenue_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return history.revenue_as_reported(s.orders, s.order_feed)


def time_to_next_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.time_to_next_order(read_shop(spark, tables_dir).orders)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return cube.sales_cube(s.orders, s.order_items, s.products, s.customers)


def customer_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.customer_account_groups(read_shop(spark, tables_dir).customers)


def product_demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_shop(spark, tables_dir)
    return demand.product_demand_shifts(s.orders, s.order_items)

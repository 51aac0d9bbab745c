"""The batch jobs: daily staging ingest, the analytics refresh, and the
daily sales backfill.

Jobs take their inputs as paths or DataFrames and a ``root`` folder on
shared storage below which they write versioned tables; catalog tables
``staging.*`` and ``analytics.*`` point at the latest complete versions.
Re-running a job with the same inputs writes a new version with the same
rows, so a restart after a failure at any step converges.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.functions.dates import as_of_date
from orderlens.operators.tables import (ensure_database, new_run_id, point_table, publish_table,
                                        publish_tables, version_path)
from orderlens.plans import marts, quality, reports
from orderlens.sources import generate, schemas, validation
from orderlens.sources.csv import read_csv_export, write_csv_export
from orderlens.sources.shop import TABLE_FILES, stage

log = logging.getLogger(__name__)

STAGED_TABLES = ("customers", "products", "orders", "order_items")
MARTS = ("customer_metrics", "product_performance", "daily_sales")


def _counts_frame(spark: SparkSession, name_col: str, count_col: str,
                  counts: dict[str, int]) -> DataFrame:
    schema = StructType([StructField(name_col, StringType(), False),
                         StructField(count_col, LongType(), False)])
    return spark.createDataFrame(list(counts.items()), schema)


# ------------------------------------------------------------------ ingest

@dataclass
class IngestResult:
    loaded: DataFrame                     # (table_name, rows_loaded)
    checks: list[tuple]                   # (check_name, observed, expected, passed)
    staging_kpis: DataFrame | None = None
    order_status_breakdown: DataFrame | None = None


class GateFailed(quality.QualityGateError):
    """A gate failed after the job's tables were written; carries the result."""

    def __init__(self, failed, result):
        super().__init__(failed)
        self.result = result


def export_paths(exports_dir: str, fmt: str = "parquet") -> dict[str, str]:
    ext = "csv" if fmt == "csv" else "parquet"
    return {t: f"{exports_dir.rstrip('/')}/{TABLE_FILES[t]}.{ext}" for t in STAGED_TABLES}


def read_exports(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> dict:
    """Each export read by column name with its declared types, staged."""
    out = {}
    for table, path in paths.items():
        declared = schemas.EXPORTS[table]
        if fmt == "csv":
            raw = read_csv_export(spark, path, declared)
        else:
            raw = spark.read.parquet(path).select(
                *[F.col(f.name).cast(f.dataType) for f in declared.fields])
        out[table] = stage(raw, table)
    return out


def run_staging_ingest(spark: SparkSession, exports_dir: str, root: str,
                       database: str = "staging", fmt: str = "parquet",
                       thresholds: dict | None = None) -> IngestResult:
    """Load the four exports into ``database``, check them, then report.

    1. Every export's columns and types are compared with the declared
       schemas; a missing file, a missing or extra column, or another type
       stops the job before any staging table is replaced.
    2. Each export is written as a new version of its staging table (rows
       written are counted); only when all four are written are the tables
       switched, so a malformed row in any export replaces nothing.
    3. All six staging checks are evaluated on the new tables and reported;
       if any failed, ``GateFailed`` is raised with the tables left in place.
    4. Only after a passing gate are the KPI and status reports produced.
    """
    paths = export_paths(exports_dir, fmt)
    report = validation.validate_exports(spark, validation.delivered_schemas(spark, paths, fmt))
    validation.require_valid([tuple(r) for r in report.collect()])

    staged = read_exports(spark, paths, fmt)
    counts = publish_tables(spark, staged, database, root)
    result = IngestResult(_counts_frame(spark, "table_name", "rows_loaded", counts), [])

    tables = {t: spark.table(f"`{database}`.`{t}`") for t in STAGED_TABLES}
    check_report = quality.staging_checks(tables["customers"], tables["products"],
                                          tables["orders"], tables["order_items"],
                                          **(thresholds or {}))
    try:
        result.checks = quality.enforce(check_report)
    except quality.QualityGateError as e:
        result.checks = [tuple(r) for r in check_report.collect()]
        for name, observed, expected, passed in result.checks:
            log.warning("%s: %s (expected %s) %s", name, observed, expected, "passed" if passed else "FAILED")
        raise GateFailed(e.failed, result) from None
    result.staging_kpis = reports.staging_kpis(tables["customers"], tables["products"],
                                               tables["orders"])
    result.order_status_breakdown = reports.order_status_breakdown(tables["orders"])
    return result


# ----------------------------------------------------------------- refresh

@dataclass
class RefreshResult:
    written: DataFrame                    # (mart_name, rows_written)
    as_of: dt.date
    mart_row_counts: DataFrame
    checks: list[tuple] = field(default_factory=list)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def resolve_as_of(spark: SparkSession, as_of=None) -> dt.date:
    """The run's reference date, fixed once (today in the session time zone)."""
    if as_of is not None:
        return dt.date.fromisoformat(str(as_of))
    return spark.range(1).select(F.current_date()).first()[0]


def run_analytics_refresh(spark: SparkSession, customers: DataFrame, products: DataFrame,
                          orders: DataFrame, order_items: DataFrame, root: str,
                          database: str = "analytics", as_of=None,
                          thresholds: dict | None = None) -> RefreshResult:
    """Rebuild the three marts for one ``as_of`` date, check them, report.

    Each mart is written as a new version and swapped in atomically. The
    five mart checks run on the saved marts; a failure raises
    ``GateFailed`` after reporting, leaving the new marts in place. The four
    summary reports are built from the saved marts after a passing gate;
    the mart row counts are produced either way.
    """
    day = resolve_as_of(spark, as_of)
    built = {
        "customer_metrics": marts.customer_metrics(customers, orders, day),
        "product_performance": marts.product_performance(products, order_items, orders),
        "daily_sales": marts.daily_sales(orders, order_items, products),
    }
    counts = publish_tables(spark, built, database, root)
    saved = {m: spark.table(f"`{database}`.`{m}`") for m in MARTS}
    result = RefreshResult(
        written=_counts_frame(spark, "mart_name", "rows_written", counts), as_of=day,
        mart_row_counts=reports.mart_row_counts(saved["customer_metrics"],
                                                saved["product_performance"],
                                                saved["daily_sales"]))
    check_report = quality.mart_checks(saved["customer_metrics"], saved["product_performance"],
                                       saved["daily_sales"], **(thresholds or {}))
    try:
        result.checks = quality.enforce(check_report)
    except quality.QualityGateError as e:
        result.checks = [tuple(r) for r in check_report.collect()]
        for name, observed, expected, passed in result.checks:
            log.warning("%s: %s (expected %s) %s", name, observed, expected, "passed" if passed else "FAILED")
        raise GateFailed(e.failed, result) from None
    cm, pp = saved["customer_metrics"], saved["product_performance"]
    result.reports = {
        "customer_tier_summary": reports.customer_tier_summary(cm),
        "top_categories": reports.top_categories(pp),
        "customer_status_summary": reports.customer_status_summary(cm),
        "business_kpis": reports.business_kpis(cm),
    }
    return result


# --------------------------------------------------------------- whole run

def run_csv_to_marts(spark: SparkSession, exports_dir: str, root: str, staging: str = "staging",
                     analytics: str = "analytics", as_of=None) -> DataFrame:
    """Load the CSV exports, rebuild the marts from the staging tables and save
    how each task ended as the table ``run_report`` of ``analytics``.

    A failed staging gate stops only the staging summary. The report (task,
    outcome, rows) is saved before a failed gate fails the run with
    ``GateFailed``, which carries it.
    """
    failures = []

    def passed_gate(run, *args):
        try:
            return run(spark, *args), True
        except GateFailed as failure:
            failures.extend(failure.failed)
            return failure.result, False

    def checked(task: str, summary: str, checks: list[tuple], passed: bool) -> list[tuple]:
        return [(task, "done" if passed else "failed", sum(not c[3] for c in checks)),
                (summary, "done" if passed else "skipped", None)]

    ingest, loaded_well = passed_gate(run_staging_ingest, exports_dir, root, staging, "csv")
    if loaded_well:
        publish_tables(spark, {"staging_kpis": ingest.staging_kpis,
                               "order_status_breakdown": ingest.order_status_breakdown}, staging, root)
    tables = [spark.table(f"`{staging}`.`{t}`") for t in STAGED_TABLES]
    refresh, built_well = passed_gate(run_analytics_refresh, *tables, root, analytics, as_of)
    publish_tables(spark, {"mart_row_counts": refresh.mart_row_counts, **refresh.reports}, analytics, root)

    tasks = {"customer_metrics": "build_customer_analytics", "product_performance": "build_product_analytics",
             "daily_sales": "build_daily_sales_summary"}
    report = ([(f"load_{table}", "done", rows) for table, rows in ingest.loaded.collect()]
              + checked("validate_data_quality", "generate_summary", ingest.checks, loaded_well)
              + [(tasks[mart], "done", rows) for mart, rows in refresh.written.collect()]
              + checked("run_data_quality_checks", "generate_analytics_summary", refresh.checks, built_well))
    publish_table(spark, spark.createDataFrame(report, "task string, outcome string, rows bigint").coalesce(1),
                  analytics, "run_report", root)
    saved = spark.table(f"`{analytics}`.`run_report`")
    if failures:
        raise GateFailed(failures, saved)
    return saved


# ---------------------------------------------------------------- backfill

def _in_range(col: str, start, end):
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(str(end)).cast("date"))
    return cond


def daily_sales_for_range(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                          start=None, end=None) -> DataFrame:
    """Daily sales of the days in [start, end] (either end open when None).

    Orders are filtered on their timestamp before anything else, so the
    range reaches the Parquet scan as a pushed-down filter.
    """
    o = orders
    if start is not None:
        o = o.where(F.col("order_date") >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        o = o.where(F.col("order_date") < F.date_add(F.lit(str(end)).cast("date"), 1)
                    .cast("timestamp_ntz"))
    o = o.where(F.col("order_date").isNotNull())
    return marts.daily_sales(o, order_items, products)


def backfill_daily_sales(spark: SparkSession, orders: DataFrame, order_items: DataFrame,
                         products: DataFrame, database: str, root: str, start=None, end=None,
                         table: str = "daily_sales") -> DataFrame:
    """Recompute the days in [start, end] and replace exactly those days of
    the saved ``database.table``: days outside keep their rows, days inside
    take the recomputed rows, and an in-range day the recomputation lacks
    disappears. The new version is swapped in atomically, so re-running
    changes nothing. Returns the recomputed rows."""
    name = f"`{database}`.`{table}`"
    fresh = daily_sales_for_range(orders, order_items, products, start, end)
    kept = spark.table(name).where(~_in_range("sale_date", start, end))
    publish_table(spark, kept.unionByName(fresh), database, table, root)
    return spark.table(name).where(_in_range("sale_date", start, end))


# -------------------------------------------------------------- quarantine

def split_quarantine(spark: SparkSession, tagged: DataFrame, database: str, root: str,
                     clean_table: str, quarantine_table: str) -> dict[str, int]:
    """Write the rows of a tagged table once, clean rows apart from the others,
    and point the clean table (without the reason column) and the quarantine
    table at their parts; returns the rows of each."""
    path = version_path(root, database, clean_table, new_run_id())
    split = tagged.withColumn("clean", F.size("reasons") == 0)
    split.write.partitionBy("clean").parquet(path)
    rows = {r.clean: r["count"] for r in
            spark.read.schema(split.schema).parquet(path).groupBy("clean").count().collect()}
    parts = {clean_table: (True, "* EXCEPT (reasons)"), quarantine_table: (False, "*")}
    for clean, _ in parts.values():
        if clean not in rows:  # No row made this folder, and the table needs its columns.
            spark.createDataFrame([], tagged.schema).write.parquet(f"{path}/clean={str(clean).lower()}")
    ensure_database(spark, database, root)
    for table, (clean, columns) in parts.items():
        point_table(spark, f"`{database}`.`{table}`", f"{path}/clean={str(clean).lower()}", columns=columns)
    return {table: rows.get(clean, 0) for table, (clean, _) in parts.items()}


def publish_merged_orders(spark: SparkSession, merged: DataFrame, database: str, root: str,
                          table: str = "orders") -> int:
    """Write the orders merged with the feed as the new staging orders table.

    The merge is deterministic and idempotent, so repeating or resuming it
    writes the same rows again."""
    return publish_table(spark, merged, database, table, root)


# -------------------------------------------------------------- generation

def run_sample_generation(spark: SparkSession, out_dir: str, n_customers: int = 1000,
                          n_products: int = 200, n_orders: int = 5000, seed: int = 42,
                          ref_date=None) -> DataFrame:
    """Generate the four sample tables and write each as a CSV export with a
    header below ``out_dir``, named as the shop's exports (so that
    ``run_staging_ingest(..., fmt="csv")`` loads them); returns
    (table_name, rows) per export."""
    tables = {
        "customers": generate.generate_customers(spark, n_customers, seed, ref_date),
        "products": generate.generate_products(spark, n_products, seed, ref_date),
        "orders": generate.generate_orders(spark, n_orders, n_customers, n_products, seed, ref_date),
        "order_items": generate.generate_order_items(spark, n_orders, n_products, seed),
    }
    paths = export_paths(out_dir, "csv")
    for name, df in tables.items():
        write_csv_export(df.select(*schemas.EXPORTS[name].names), paths[name])
    return _counts_frame(spark, "table_name", "rows", {
        "customers": n_customers, "products": n_products, "orders": n_orders,
        "order_items": generate.count_order_items(spark, n_orders, seed)})

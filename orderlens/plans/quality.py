"""Data quality gates.

A check is a count observed on a table and a condition on it. All checks of
a gate are computed in one job (one aggregate over a tagged union of the
tables), reported as rows ``(check_name, observed, expected, passed)``, and
only then enforced: ``enforce`` raises ``QualityGateError`` listing every
failed check. Thresholds are parameters whose defaults fit the source's
sample sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.counts import from_table, tagged_union


class QualityGateError(ValueError):
    """Raised after a gate reported its checks and at least one failed."""

    def __init__(self, failed: list[tuple[str, int, str]]):
        self.failed = failed
        detail = "; ".join(f"{n}: observed {o}, expected {e}" for n, o, e in failed)
        super().__init__(f"{len(failed)} data quality check(s) failed: {detail}")


@dataclass(frozen=True)
class Check:
    name: str
    observed: Column   # an aggregate expression over the tagged union
    op: str            # '>' or '='
    threshold: int

    def row(self) -> Column:
        obs = F.col(self.name)
        passed = obs > self.threshold if self.op == ">" else obs == self.threshold
        return F.struct(F.lit(self.name).alias("check_name"),
                        obs.cast("bigint").alias("observed"),
                        F.lit(f"{self.op} {self.threshold}").alias("expected"),
                        passed.alias("passed"))


def _report(rows: DataFrame, checks: list[Check]) -> DataFrame:
    counts = rows.agg(*[c.observed.alias(c.name) for c in checks])
    return counts.select(F.inline(F.array(*[c.row() for c in checks])))


def staging_checks(customers: DataFrame, products: DataFrame, orders: DataFrame,
                   order_items: DataFrame, min_customers: int = 900, min_products: int = 190,
                   min_orders: int = 4000, min_order_items: int = 10000) -> DataFrame:
    """The six staging checks: table sizes, NULL emails, and prices that are
    zero or negative (a NULL price does not count)."""
    rows = tagged_union(
        {"customers": customers.select("email"), "products": products.select("price"),
         "orders": orders.select(), "order_items": order_items.select()},
        {"email": "string", "price": "decimal(18,2)"})
    checks = [
        Check("Customer count", F.count_if(from_table("customers")), ">", min_customers),
        Check("Product count", F.count_if(from_table("products")), ">", min_products),
        Check("Order count", F.count_if(from_table("orders")), ">", min_orders),
        Check("Order items count", F.count_if(from_table("order_items")), ">", min_order_items),
        Check("Null emails",
              F.count_if(from_table("customers") & F.col("email").isNull()), "=", 0),
        Check("Negative prices",
              F.count_if(from_table("products") & (F.col("price") <= 0)), "=", 0),
    ]
    return _report(rows, checks)


def mart_checks(customer_mart: DataFrame, product_mart: DataFrame, daily_mart: DataFrame,
                min_customers: int = 900, min_products: int = 190,
                min_days: int = 0) -> DataFrame:
    """The five mart checks: mart sizes, NULL full names, negative product revenue."""
    rows = tagged_union(
        {"customers": customer_mart.select("full_name"),
         "products": product_mart.select("total_revenue"),
         "days": daily_mart.select()},
        {"full_name": "string", "total_revenue": "decimal(28,2)"})
    checks = [
        Check("Customer analytics row count", F.count_if(from_table("customers")), ">",
              min_customers),
        Check("Product analytics row count", F.count_if(from_table("products")), ">",
              min_products),
        Check("Daily sales row count", F.count_if(from_table("days")), ">", min_days),
        Check("Customers with null names",
              F.count_if(from_table("customers") & F.col("full_name").isNull()), "=", 0),
        Check("Products with negative revenue",
              F.count_if(from_table("products") & (F.col("total_revenue") < 0)), "=", 0),
    ]
    return _report(rows, checks)


def enforce(report: DataFrame) -> list[tuple[str, int, str, bool]]:
    """Fetch the (few) report rows and raise if any check failed."""
    rows = [(r.check_name, r.observed, r.expected, r.passed) for r in report.collect()]
    failed = [(n, o, e) for n, o, e, p in rows if not p]
    if failed:
        raise QualityGateError(failed)
    return rows

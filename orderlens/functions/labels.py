"""Business label rules.

Each rule is an ordered list of conditions where the first match wins, as in a
SQL searched CASE, so each band needs its upper limit alone. Revenue of exactly
500 is Medium Value and 50 units is an Average Performer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY, _col

# The status value that counts as a sale; compared exactly (case and spaces matter).
COMPLETED = "completed"
# The four order statuses the source system emits.
CANONICAL_STATUSES = ("completed", "pending", "cancelled", "shipped")
# Most days since the last order at which a customer is active, at risk and dormant.
RECENCY_LIMITS = (30, 90, 180)


def is_completed(status: Column | str = "status") -> Column:
    return _col(status) == F.lit(COMPLETED)


def customer_tier(total_orders: Column | str = "total_orders") -> Column:
    """Frequency tier from the number of orders of any status."""
    n = _col(total_orders)
    return (F.when(n == 0, "No Orders")
            .when(n == 1, "One-time Buyer")
            .when(n <= 5, "Regular Customer")
            .when(n <= 10, "Loyal Customer")
            .otherwise("VIP Customer"))


def value_segment(total_revenue: Column | str = "total_revenue") -> Column:
    """Value segment from completed revenue; negative revenue is Low Value."""
    r = _col(total_revenue)
    return (F.when(r == 0, "No Value")
            .when(r < 100, "Low Value")
            .when(r <= 500, "Medium Value")
            .when(r <= 1000, "High Value")
            .otherwise("Premium Value"))


def customer_status(last_order_date: Column | str, as_of: Column) -> Column:
    """Recency status; the limits are inclusive."""
    d = _col(last_order_date)
    return (F.when(d.isNull(), "No Orders")
            .when(d >= F.date_sub(as_of, RECENCY_LIMITS[0]), "Active")
            .when(d >= F.date_sub(as_of, RECENCY_LIMITS[1]), "At Risk")
            .when(d >= F.date_sub(as_of, RECENCY_LIMITS[2]), "Dormant")
            .otherwise("Lost"))


def performance_category(units: Column | str = "total_quantity_sold") -> Column:
    """Sales band from units sold."""
    q = _col(units)
    return (F.when(q == 0, "No Sales")
            .when(q < 10, "Low Performer")
            .when(q <= 50, "Average Performer")
            .when(q <= 100, "Good Performer")
            .otherwise("Top Performer"))


def profit_margin_percentage(price: Column | str = "price",
                             cost: Column | str = "cost") -> Column:
    """Margin as a percentage of a positive list price, else 0.

    NULL when the price is positive and the cost is NULL; computed on decimals
    and rounded half away from zero to two places.
    """
    p, c = _col(price), _col(cost)
    pct = F.round(F.try_divide(p - c, p) * F.lit(100), 2)
    return F.when(p > 0, pct).otherwise(F.lit(0)).cast(MONEY)


def status_label(status: Column | str = "status") -> Column:
    """Display label: first letter of each space-separated word upper-cased,
    all other letters lower-cased, other characters unchanged."""
    return F.initcap(_col(status))

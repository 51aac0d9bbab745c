"""Declared schemas of the shop's exports and of their staged forms.

The exports deliver money as doubles; the staged tables hold it as exact
``decimal(18,2)``. Column order is the source order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# Exports as delivered by the source system.
CUSTOMERS = _schema(
    ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("email", StringType()), ("registration_date", DateType()), ("country", StringType()),
    ("city", StringType()), ("age", LongType()), ("customer_segment", StringType()))

PRODUCTS = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
    ("price", DoubleType()), ("cost", DoubleType()), ("supplier", StringType()),
    ("launch_date", DateType()))

ORDERS = _schema(
    ("order_id", LongType()), ("customer_id", LongType()), ("order_date", TimestampNTZType()),
    ("total_amount", DoubleType()), ("status", StringType()), ("payment_method", StringType()),
    ("discount_amount", DoubleType()))

ORDER_ITEMS = _schema(
    ("order_id", LongType()), ("product_id", LongType()), ("quantity", LongType()),
    ("unit_price", DoubleType()), ("total_amount", DoubleType()))

ORDER_FEED = StructType(ORDERS.fields + [StructField("delivered_at", TimestampNTZType(), True)])

# Export name -> declared schema. The staging table of each export carries the
# same name.
EXPORTS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# Money columns per table, rounded to cents when staged.
MONEY_COLUMNS = {
    "customers": (),
    "products": ("price", "cost"),
    "orders": ("total_amount", "discount_amount"),
    "order_items": ("unit_price", "total_amount"),
    "order_feed": ("total_amount", "discount_amount"),
}


def staged(schema: StructType, money_columns: tuple[str, ...]) -> StructType:
    """The staged form of an export schema: money columns become decimal(18,2)."""
    return StructType([
        StructField(f.name, MONEY if f.name in money_columns else f.dataType, True)
        for f in schema.fields
    ])


STAGED = {name: staged(s, MONEY_COLUMNS[name]) for name, s in EXPORTS.items()}
STAGED_FEED = staged(ORDER_FEED, MONEY_COLUMNS["order_feed"])

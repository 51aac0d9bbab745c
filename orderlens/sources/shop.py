"""Access to the shop's tables in a folder of Parquet exports.

``read_shop`` opens the five exports lazily; ``stage`` applies the staged
typing (money rounded to cents as ``decimal(18,2)``). Nothing is read until an
action runs, and each plan only scans the columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import money
from orderlens.sources import schemas

# File names of the shop exports inside a tables folder.
TABLE_FILES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "order_feed": "shop_order_feed",
}


def export_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{TABLE_FILES[table]}.parquet"


EXPORT_SCHEMAS = {**schemas.EXPORTS, "order_feed": schemas.ORDER_FEED}


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw export, read by column name with its declared schema.

    An export that lacks a declared column is refused: read by name, the column
    would be NULL throughout and, say, revenue 0.
    """
    path, declared = export_path(folder, table), EXPORT_SCHEMAS[table]
    delivered = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in declared.names if c.lower() not in delivered]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(declared).parquet(path)


def stage(df: DataFrame, table: str) -> DataFrame:
    """Round the table's money columns to cents, keeping column order."""
    cols = schemas.MONEY_COLUMNS[table]
    return df.select([money(c).alias(c) if c in cols else F.col(c) for c in df.columns])


class Shop:
    """The staged shop tables of one folder: money as decimal(18,2), everything
    else as delivered. Each table is opened on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _open(self, table: str) -> DataFrame:
        return stage(read_export(self.spark, self.folder, table), table)

    @cached_property
    def customers(self) -> DataFrame:
        return self._open("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self._open("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self._open("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._open("order_items")

    @cached_property
    def order_feed(self) -> DataFrame:
        return self._open("order_feed")


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """Open the exports of ``folder`` in their staged form."""
    return Shop(spark, folder)

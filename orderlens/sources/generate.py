"""Generating the four sample tables at any size.

Every drawn value is a function of (seed, column, row id) only, computed
with Spark's 64-bit xxHash, so the same parameters give the same rows on any
number of partitions or executors, and a different seed gives different
rows. Ids run 1..n. Names and places come from the small word lists below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY

# Product categories of the shop's catalog.
CATEGORIES = ["Electronics", "Clothing", "Books", "Home", "Sports", "Beauty"]
# Customer segments.
SEGMENTS = ["Premium", "Standard", "Basic"]
# Order statuses and payment methods.
STATUSES = ["completed", "pending", "cancelled", "shipped"]
PAYMENT_METHODS = ["credit_card", "paypal", "bank_transfer"]

# Invented word lists for names and places.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dara", "Elio", "Fenna", "Gus", "Hana", "Ivo", "Juno",
               "Kai", "Lena", "Milo", "Nora", "Otto", "Pia", "Quin", "Rosa", "Sami", "Tove"]
LAST_NAMES = ["Alder", "Brook", "Crane", "Dunmore", "Ellery", "Fairweather", "Glen", "Hollis",
              "Ives", "Jarrow", "Kestrel", "Linden", "Marsh", "Norcott", "Orwin", "Pryor"]
COUNTRIES = ["US", "GB", "DE", "FR", "ES", "IT", "NL", "SE", "PL", "CA", "AU", "BR", "IN",
             "JP", "MX", "NA", "ZA", "NZ", "IE", "PT"]
CITIES = ["Ashford", "Brightwater", "Coldharbour", "Deepdale", "Eastwick", "Fairhaven",
          "Greystone", "Highmoor", "Ironbridge", "Kingsport", "Longmere", "Millbrook"]
ADJECTIVES = ["Compact", "Classic", "Deluxe", "Everyday", "Lightweight", "Premium", "Rugged",
              "Smart", "Sturdy", "Vintage"]
NOUNS = ["Backpack", "Blender", "Headphones", "Jacket", "Lamp", "Notebook", "Racket",
         "Serum", "Speaker", "Sneakers", "Toaster", "Yoga Mat"]
SUPPLIER_WORDS = ["Acme", "Bluefield", "Cobalt", "Driftwood", "Evergreen", "Foxglove",
                  "Granite", "Harbor", "Juniper", "Keystone"]
SUPPLIER_SUFFIXES = ["Ltd", "Inc", "GmbH", "Trading", "Supply Co"]

ROWS_PER_PARTITION = 1_000_000


def draw(seed: int, column: str, *ids: Column) -> Column:
    """A reproducible 64-bit draw for (seed, column, ids)."""
    return F.xxhash64(F.lit(seed), F.lit(column), *ids)


def uniform(seed: int, column: str, lo: int, hi: int, *ids: Column) -> Column:
    """An integer in [lo, hi] drawn from (seed, column, ids)."""
    return F.lit(lo) + F.pmod(draw(seed, column, *ids), F.lit(hi - lo + 1))


def pick(seed: int, column: str, values: list[str], *ids: Column) -> Column:
    """One of ``values`` drawn from (seed, column, ids)."""
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        uniform(seed, column, 1, len(values), *ids).cast("int"))


def _ref(ref_date) -> dt.date:
    return dt.date.fromisoformat(str(ref_date)) if ref_date is not None else dt.date.today()


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    """Ids 1..n in partitions of a fixed size, so that files written from them
    are the same on any cluster."""
    return (spark.range(1, n + 1, numPartitions=max(1, -(-n // ROWS_PER_PARTITION)))
            .withColumnRenamed("id", name))


def list_price(seed: int, product_id: Column) -> Column:
    """The list price of a generated product, from its id alone."""
    return (uniform(seed, "price", 1000, 50000, product_id) / 100).cast(MONEY)


def generate_customers(spark: SparkSession, n: int, seed: int = 42,
                       ref_date=None) -> DataFrame:
    """Customers 1..n: names, email, registration in the two years up to
    ``ref_date``, two-letter country, city, age 18..70 and segment."""
    ref = _ref(ref_date)
    i = F.col("customer_id")
    first = pick(seed, "first_name", FIRST_NAMES, i)
    last = pick(seed, "last_name", LAST_NAMES, i)
    return _ids(spark, n, "customer_id").select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), i.cast("string"),
                 F.lit("@example.com")).alias("email"),
        F.date_sub(F.lit(ref), uniform(seed, "registration_date", 0, 729, i).cast("int"))
        .alias("registration_date"),
        pick(seed, "country", COUNTRIES, i).alias("country"),
        pick(seed, "city", CITIES, i).alias("city"),
        uniform(seed, "age", 18, 70, i).cast("bigint").alias("age"),
        pick(seed, "customer_segment", SEGMENTS, i).alias("customer_segment"),
    )


def generate_products(spark: SparkSession, n: int, seed: int = 42,
                      ref_date=None) -> DataFrame:
    """Products 1..n: name, one of six categories, price 10.00..500.00 and
    cost 5.00..300.00 in whole cents drawn independently, supplier, and a
    launch date in the year up to ``ref_date``."""
    ref = _ref(ref_date)
    i = F.col("product_id")
    return _ids(spark, n, "product_id").select(
        "product_id",
        F.concat_ws(" ", pick(seed, "adjective", ADJECTIVES, i), pick(seed, "noun", NOUNS, i),
                    F.concat(F.lit("#"), i.cast("string"))).alias("product_name"),
        pick(seed, "category", CATEGORIES, i).alias("category"),
        list_price(seed, i).alias("price"),
        (uniform(seed, "cost", 500, 30000, i) / 100).cast(MONEY).alias("cost"),
        F.concat_ws(" ", pick(seed, "supplier", SUPPLIER_WORDS, i),
                    pick(seed, "supplier_suffix", SUPPLIER_SUFFIXES, i)).alias("supplier"),
        F.date_sub(F.lit(ref), uniform(seed, "launch_date", 0, 364, i).cast("int"))
        .alias("launch_date"),
    )


def _lines_per_order(seed: int, order_id: Column) -> Column:
    return uniform(seed, "lines", 1, 5, order_id).cast("int")


def _order_lines(seed: int, n_products: int, order_id: Column) -> Column:
    """The lines of an order as an array of (product_id, quantity, unit_price)."""
    def line(no: Column) -> Column:
        product = uniform(seed, "product_id", 1, n_products, order_id, no)
        return F.struct(product.alias("product_id"),
                        uniform(seed, "quantity", 1, 3, order_id, no).alias("quantity"),
                        list_price(seed, product).alias("unit_price"))

    return F.transform(F.sequence(F.lit(1), _lines_per_order(seed, order_id)), line)


def count_order_items(spark: SparkSession, n_orders: int, seed: int = 42) -> int:
    """The number of lines of orders 1..n_orders, without generating them."""
    lines = F.sum(_lines_per_order(seed, F.col("order_id")))
    return _ids(spark, n_orders, "order_id").agg(lines).first()[0] or 0


def generate_order_items(spark: SparkSession, n_orders: int, n_products: int,
                         seed: int = 42) -> DataFrame:
    """One to five lines per order 1..n_orders; products 1..n_products drawn
    with replacement, quantity 1..3, unit price the list price and total
    exactly price times quantity."""
    return (_ids(spark, n_orders, "order_id")
            .select("order_id", F.inline(_order_lines(seed, n_products, F.col("order_id"))))
            .withColumn("total_amount", (F.col("unit_price") * F.col("quantity")).cast(MONEY)))


def generate_orders(spark: SparkSession, n_orders: int, n_customers: int, n_products: int,
                    seed: int = 42, ref_date=None) -> DataFrame:
    """Order headers 1..n_orders consistent with the lines that
    ``generate_order_items`` gives for the same seed and catalog: a customer
    1..n_customers, a time in the year up to ``ref_date``, status, payment
    method, total equal to the sum of line totals and a discount of whole cents
    from 0 to 20% of it."""
    ref = _ref(ref_date)
    o = F.col("order_id")
    total = F.aggregate(_order_lines(seed, n_products, o), F.lit(0).cast(MONEY),
                        lambda sum_, line: (sum_ + line["unit_price"] * line["quantity"]).cast(MONEY))
    day = F.date_sub(F.lit(ref), uniform(seed, "order_day", 0, 364, o).cast("int"))
    seconds = uniform(seed, "order_second", 0, 86399, o)
    cents = (F.col("total_amount") * 100).cast("bigint")
    discount = F.floor(cents * uniform(seed, "discount", 0, 2000, o) / 10000) / 100
    return (_ids(spark, n_orders, "order_id").withColumn("total_amount", total)
            .select("order_id",
                    uniform(seed, "customer_id", 1, n_customers, o).alias("customer_id"),
                    F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz")).alias("order_date"),
                    "total_amount",
                    pick(seed, "status", STATUSES, o).alias("status"),
                    pick(seed, "payment_method", PAYMENT_METHODS, o).alias("payment_method"),
                    discount.cast(MONEY).alias("discount_amount")))

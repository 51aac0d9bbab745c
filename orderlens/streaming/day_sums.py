"""The sums behind daily sales, changed order by order.

A change is a completed order row with a sign: ``n`` is -1 for rows as they were
and 1 for rows as they are. Changes are added up per day and per day and category.
Distinct customers need the number of rows that each customer has on a day, which
is kept as a log beside the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY_SUM, rounded_ratio
from orderlens.operators.tables import new_run_id
from orderlens.plans import marts
from orderlens.plans.feed import MERGED_COLUMNS, apply_order_feed
from orderlens.session import materialise

# Keys that every task may hold to find their rows in a large table (about 80 MB).
KEYS_TO_SEND = 1_000_000

SUMS = {"orders": "bigint", "amount": "decimal(28,2)", "amounts": "bigint", "customers": "bigint",
        "lines": "bigint", "units": "bigint", "quantities": "bigint"}
SUMS_SCHEMA = "sale_date date, of_day boolean, category string, " + ", ".join(f"{c} {t}" for c, t in SUMS.items())
BUYERS_SCHEMA = "sale_date date, customer_id bigint, n bigint"


def _sent(keys: DataFrame) -> DataFrame:
    """``keys``, sent to all tasks if they are few enough, so that a join finds
    their rows without shuffling the other table."""
    return F.broadcast(keys) if keys.count() <= KEYS_TO_SEND else keys


def completed_rows(orders: DataFrame, n: int = 1) -> DataFrame:
    return marts.completed_orders(orders).withColumn("n", F.lit(n).cast("bigint"))


def changes_by(batch: DataFrame, snapshot: DataFrame, versions: DataFrame) -> DataFrame:
    """The completed rows of the batch's orders before and after it."""
    ids = _sent(materialise(batch.select("order_id").distinct()))
    known, earlier = (materialise(df.join(ids, "order_id", "left_semi")) for df in (snapshot, versions))
    return (completed_rows(apply_order_feed(known, earlier), -1)
            .unionByName(completed_rows(apply_order_feed(known, earlier.unionByName(batch.select(*MERGED_COLUMNS))))))


def changed_buyers(changes: DataFrame) -> DataFrame:
    """By how many completed rows each customer's days change."""
    return (changes.where("customer_id IS NOT NULL").groupBy("sale_date", "customer_id")
            .agg(F.sum("n").alias("n")).where("n != 0"))


def _sums(df: DataFrame, of_day: bool) -> DataFrame:
    """``df`` with the columns of the sums; those it lacks add nothing."""
    category = F.lit(None).cast("string").alias("category") if of_day else F.col("category")
    return df.select("sale_date", F.lit(of_day).alias("of_day"), category, *[
        F.coalesce(F.col(c) if c in df.columns else F.lit(None), F.lit(0)).cast(t).alias(c) for c, t in SUMS.items()])


def added_up(sums: DataFrame) -> DataFrame:
    """One row per day and per day and category, for those that have any rows."""
    return (sums.groupBy("sale_date", "of_day", "category")
            .agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()]).where("orders != 0 OR lines != 0"))


def changed_sums(changes: DataFrame, buyers: DataFrame, known_buyers: DataFrame, order_items: DataFrame,
                 products: DataFrame) -> DataFrame:
    """What ``changes`` add to the sums. Repeated lines and catalog rows multiply."""
    n, amount = F.col("n"), F.col("total_amount")
    # An order counts once a day, however many rows it has there.
    orders = materialise(
        changes.groupBy("order_id", "sale_date")
        .agg((F.max(F.greatest(n, F.lit(0))) + F.min(F.least(n, F.lit(0)))).alias("orders"), F.sum("n").alias("k"),
             F.sum(F.when(n > 0, amount).otherwise(-amount)).alias("amount"),
             F.sum(F.when(amount.isNotNull(), n)).alias("amounts")))

    pairs = _sent(buyers.select(F.col("sale_date").alias("_day"), F.col("customer_id").alias("_customer")))
    same = F.col("sale_date").eqNullSafe(F.col("_day")) & (F.col("customer_id") == F.col("_customer"))
    had = (known_buyers.join(pairs, same, "left_semi")
           .select("sale_date", "customer_id", F.lit(0).alias("n"), F.col("n").alias("had")))
    buys = lambda rows: (rows > 0).cast("int")
    customers = (buyers.withColumn("had", F.lit(0)).unionByName(had)
                 .groupBy("sale_date", "customer_id").agg(F.sum("n").alias("n"), F.sum("had").alias("had"))
                 .select("sale_date", (buys(F.col("had") + n) - buys(F.col("had"))).alias("customers")))

    k = F.col("k")
    sold = (order_items.select("order_id", "product_id", "quantity")
            .join(_sent(orders.where("k != 0").select("order_id", "sale_date", "k")), "order_id")
            .groupBy("sale_date", "product_id")
            .agg(F.sum(k).alias("lines"), F.sum(F.col("quantity") * k).alias("units"),
                 F.sum(F.when(F.col("quantity").isNotNull(), k)).alias("quantities")))
    catalog = products.groupBy("product_id", "category").agg(F.count("*").alias("m"))
    categories = sold.join(catalog, "product_id").select(
        "sale_date", "category", *[(F.col(c) * F.col("m")).alias(c) for c in ("lines", "units", "quantities")])
    return _sums(orders, True).unionByName(_sums(customers, True)).unionByName(_sums(categories, False))


def daily_sales(sums: DataFrame) -> DataFrame:
    """The daily sales mart of the sums."""
    known = F.col("amounts") > 0
    top = marts.top_category_per_day(sums.where("NOT of_day").select(
        "sale_date", "category", F.when(F.col("quantities") > 0, F.col("units")).alias("units")))
    return (sums.where("of_day").drop("category")
            .join(top.select("sale_date", F.col("category").alias("top_category")), "sale_date", "left")
            .select("sale_date", F.col("orders").alias("total_orders"),
                    F.when(known, F.col("amount")).cast(MONEY_SUM).alias("total_revenue"),
                    F.when(known, rounded_ratio("amount", "amounts")).alias("avg_order_value"),
                    F.col("customers").alias("unique_customers"),
                    F.coalesce("top_category", F.lit("Unknown")).alias("top_category")))


class KeptSums:
    """The sums after each batch, below ``path``.

    A batch counts once its row in ``done`` is written, which comes last, so an
    attempt that failed leaves nothing that is read.
    """

    def __init__(self, spark: SparkSession, path: str, order_items: DataFrame, products: DataFrame):
        self.spark, self.path, self.order_items, self.products = spark, path, order_items, products
        self._mark(spark.range(0))
        self.done = {r.batch: r.attempt for r in spark.read.parquet(f"{path}/done").collect()}

    def _mark(self, batches: DataFrame, attempt: str = "") -> None:
        (batches.select(F.col("id").alias("batch"), F.lit(attempt).alias("attempt")).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/done"))

    def _read(self, schema: str, kind: str, attempts: list[str]) -> DataFrame:
        if not attempts:
            return self.spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{kind}/{a}" for a in attempts])

    def latest(self) -> DataFrame:
        return self._read(SUMS_SCHEMA, "sums", [self.done[max(self.done)]] if self.done else [])

    def add(self, number: int, changes: DataFrame) -> None:
        """Add the changes of batch ``number``."""
        attempt, changes = new_run_id(), materialise(changes)
        changed_buyers(changes).write.parquet(f"{self.path}/buyers/{attempt}")
        change = changed_sums(changes, self._read(BUYERS_SCHEMA, "buyers", [attempt]),
                              self._read(BUYERS_SCHEMA, "buyers", [*self.done.values()]), self.order_items, self.products)
        added_up(change.unionByName(self.latest())).write.parquet(f"{self.path}/sums/{attempt}")
        self._mark(self.spark.range(number, number + 1), attempt)
        self.done[number] = attempt

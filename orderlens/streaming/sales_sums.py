"""Daily sales kept as partial sums that each delivery changes by its difference.

The stream's state knows what every order counts for: its completed rows and the
units of its lines. A newer version takes the old row out and puts the new one
in, so a batch costs what its own orders cost; neither the snapshot nor the order
lines are read again. The differences are summed and appended to a log, and daily
sales is the sum of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.labels import is_completed
from orderlens.functions.money import rounded_ratio
from orderlens.operators.tables import new_run_id
from orderlens.plans.marts import MONEY_SUM, top_category_per_day
from orderlens.session import SETTINGS
from orderlens.streaming.feed_stream import _run, feed_stream, state_partitions

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
COUNTED = "array<struct<sale_date:date,customer_id:bigint,total_amount:decimal(18,2)>>"
UNITS = "array<struct<category:string,units:bigint,counted:bigint,lines:bigint>>"


def changes_of(versions: DataFrame) -> DataFrame:
    """What each order adds to and takes from the days' sums, batch by batch.

    The versions of an order are kept with the time of the batch that read them;
    what it counted for before is the latest one that this batch didn't read.
    """
    read_at = F.when(F.col("delivered_at").isNotNull(), F.current_timestamp())
    orders = (versions.withColumn("read_at", read_at).groupBy("order_id")
              .agg(F.collect_set(F.struct("delivered_at", "read_at", "counted")).alias("versions"), F.max("sold").alias("sold"))
              .withColumn("this_batch", F.current_timestamp())
              .select(F.array_max("versions").alias("now"), F.coalesce("sold", F.array().cast(UNITS)).alias("sold"),
                      F.array_max(F.filter("versions", lambda v: ~v["read_at"].eqNullSafe(F.col("this_batch")))).alias("before")))
    changed = orders.where(~F.col("now.delivered_at").eqNullSafe(F.col("before.delivered_at")))
    before = F.coalesce("before.counted", F.array().cast(COUNTED))
    return _rows(changed, F.concat(_signed(before, -1), _signed(F.col("now.counted"), 1)))


def _signed(counted: Column, sign: int) -> Column:
    """Rows of an order with their sign. The first row of a day stands for the
    order there: an order counts once a day, however many rows it has."""
    def row(r: Column, i: Column) -> Column:
        again = F.exists(F.slice(counted, F.lit(1), i), lambda e: e["sale_date"].eqNullSafe(r["sale_date"]))
        return F.struct(r["sale_date"].alias("sale_date"), r["customer_id"].alias("customer_id"),
                        r["total_amount"].alias("total_amount"), F.lit(sign).alias("n"),
                        F.when(again, 0).otherwise(sign).alias("orders"))
    return F.transform(counted, row)


def _rows(orders: DataFrame, signed: Column) -> DataFrame:
    return orders.select(F.explode(signed).alias("row"), "sold").select("row.*", "sold")


def orders_at_start(snapshot: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """The first state of every order: ``order_id``, ``counted`` (its distinct
    completed rows) and ``sold`` (units per category; repeated lines and catalog
    rows multiply)."""
    rows = (snapshot.distinct().groupBy("order_id").agg(F.collect_list(F.when(is_completed(), F.struct(
        F.to_date("order_date").alias("sale_date"), "customer_id", "total_amount"))).alias("counted")))
    catalog = products.groupBy("product_id", "category").agg(F.count("*").alias("m"))
    units = (order_items.groupBy("order_id", "product_id")
             .agg(F.sum("quantity").alias("units"), F.count("quantity").alias("counted"), F.count("*").alias("lines"))
             .join(catalog, "product_id").groupBy("order_id", "category")
             .agg(*[F.coalesce(F.sum(F.col(c) * F.col("m")), F.lit(0)).alias(c) for c in ("units", "counted", "lines")])
             .groupBy("order_id").agg(F.collect_list(F.struct("category", "units", "counted", "lines")).alias("sold")))
    return rows.join(units, "order_id", "left").select(
        "order_id", "counted", F.coalesce("sold", F.array().cast(UNITS)).alias("sold"))


def _kept_start(spark: SparkSession, start: DataFrame, sums_dir: str) -> str:
    """The folder with the orders' first states, written at the first start."""
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sums_dir}/_start/*/_SUCCESS")
    found = written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(written)
    if found:
        return found[0].getPath().getParent().toString()
    path = f"{sums_dir}/_start/{new_run_id()}"
    start.write.mode("errorifexists").parquet(path)
    return path


def summed(changes: DataFrame) -> DataFrame:
    """The changes as sums per day (``kind`` 0), per day and customer (1), and
    per day and category (2). A stream's changes can be read only once, so every
    change is dealt to its sums first."""
    def part(kind: int, n, customer=None, category=None, amount=None, units=None, counted=None):
        value = lambda v, t: (F.lit(None) if v is None else v).cast(t)
        return F.struct(F.lit(kind).alias("kind"), value(customer, "bigint").alias("customer_id"),
                        value(category, "string").alias("category"), value(n, "bigint").alias("n"),
                        value(amount, MONEY_SUM).alias("amount"), value(units, "bigint").alias("units"),
                        value(counted, "bigint").alias("counted"))

    n, amount = F.col("n"), F.col("total_amount")
    day = part(0, F.col("orders"), amount=F.coalesce(amount * n, F.lit(0)), counted=F.when(amount.isNull(), 0).otherwise(n))
    sold = F.transform("sold", lambda s: part(
        2, s["lines"] * n, category=s["category"], units=s["units"] * n, counted=s["counted"] * n))
    total = lambda c: F.sum(f"part.{c}").cast(MONEY_SUM if c == "amount" else "bigint").alias(c)
    return (changes.select("sale_date", F.explode(F.concat(F.array(day, part(1, n, customer=F.col("customer_id"))), sold))
                           .alias("part"))
            .where("part.kind != 1 OR part.customer_id IS NOT NULL")
            .groupBy("part.kind", "sale_date", "part.customer_id", "part.category")
            .agg(*map(total, ["n", "amount", "units", "counted"])))


def _append(changes: DataFrame, sums_dir: str, batch: int) -> None:
    """Add a batch to the log. A batch that is written again after a failure gets
    a later attempt, and only the latest one of a batch counts."""
    summed(changes).write.mode("errorifexists").parquet(f"{sums_dir}/batch={batch}/attempt={new_run_id()}")


def maintain_sales_sums(spark: SparkSession, landing_dir: str, snapshot: DataFrame, order_items: DataFrame,
                        products: DataFrame, sums_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                        available_now: bool = True, partitions: int | None = None):
    """Keep the log of sums in ``sums_dir`` current with the feed.

    The first start takes in the snapshot, its lines and the catalog; restarts
    go on from the checkpoint and don't read them. Orders that only the feed
    knows have no lines. ``partitions``: see ``state_partitions``.
    """
    start = _kept_start(spark, orders_at_start(snapshot, order_items, products), sums_dir)
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir}/commits/0")
    if not files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
        _append(_rows(spark.read.parquet(start), _signed(F.col("counted"), 1)), sums_dir, -1)

    row = F.struct(F.to_date("order_date").alias("sale_date"), "customer_id", "total_amount")
    versions = feed_stream(spark, landing_dir, files_per_batch).select(
        "order_id", "delivered_at", F.when(is_completed(), F.array(row)).otherwise(F.array()).cast(COUNTED).alias("counted"),
        F.lit(None).cast(UNITS).alias("sold"))
    # The first batch takes in all first states, which have no delivery time.
    first = (spark.readStream.schema(f"order_id bigint, counted {COUNTED}, sold {UNITS}").parquet(start)
             .select("order_id", F.lit(None).cast("timestamp_ntz").alias("delivered_at"), "counted", "sold"))
    writer = changes_of(first.unionByName(versions)).writeStream.outputMode("update").foreachBatch(
        lambda batch, number: _append(batch, sums_dir, number))
    with state_partitions(spark, partitions, {STATE_STORE: SETTINGS[STATE_STORE]}):
        return _run(writer, checkpoint_dir, available_now)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The rows of every batch's latest attempt."""
    log = spark.read.parquet(log_dir)
    latest = log.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return log.join(latest, ["batch", "attempt"])


def daily_sales(spark: SparkSession, sums_dir: str) -> DataFrame:
    """Daily sales as the sums stand now, in the columns of the daily sales mart."""
    log = read_log(spark, sums_dir)
    now = lambda *c: F.sum(*c)
    of = lambda kind: log.where(F.col("kind") == kind)
    some = F.col("counted") > 0
    days = (of(0).groupBy("sale_date").agg(now("n").alias("total_orders"), now("amount").alias("amount"),
                                               now("counted").alias("counted")).where("total_orders > 0"))
    customers = (of(1).groupBy("sale_date", "customer_id").agg(now("n").alias("n")).where("n > 0")
                 .groupBy(F.col("sale_date").alias("_day")).agg(F.count("*").alias("unique_customers")))
    top = top_category_per_day(
        of(2).groupBy("sale_date", "category").agg(now("n").alias("n"), now("units").alias("units"),
                                                            now("counted").alias("counted"))
        .where("n > 0").select("sale_date", "category", F.when(some, F.col("units")).alias("units"))
    ).select("sale_date", F.col("category").alias("top_category"))
    return (days.join(customers, days["sale_date"].eqNullSafe(F.col("_day")), "left").join(top, "sale_date", "left")
            .select("sale_date", "total_orders", F.when(some, F.col("amount")).cast(MONEY_SUM).alias("total_revenue"),
                    F.when(some, rounded_ratio(F.col("amount"), F.col("counted"))).alias("avg_order_value"),
                    F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
                    F.coalesce("top_category", F.lit("Unknown")).alias("top_category")))

"""Predictive models over order history, trained and scored with Spark ML.

Each model is trained on features as they stood at a cutoff one horizon
before ``as_of`` and the outcome observed over the following horizon, then
scores every customer with the features as of ``as_of``. ``as_of`` defaults
to the day after the latest order that isn't dated in the future, the end of
the known history.

Customers without an order by then have no features. They get the mean outcome
of the customers who had none at the cutoff (NULL if there were none).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import is_completed
from orderlens.plans.marts import category_day_sales

HISTORY_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days",
                    "completed_share"]


def history_end(orders: DataFrame) -> dt.date:
    """The day after the latest order date up to today (one scalar aggregate)."""
    day = F.to_date("order_date")
    last = orders.agg(F.max(F.when(day <= F.current_date(), day))).first()[0]
    return (last or dt.date.today()) + dt.timedelta(days=1)


def _as_of(orders: DataFrame, as_of) -> dt.date:
    return dt.date.fromisoformat(str(as_of)) if as_of is not None else history_end(orders)


def history_features(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with orders before ``cutoff``: days since the last
    order, order count, completed revenue, days since the first order and
    the share of completed orders."""
    c = F.lit(cutoff)
    done = is_completed()
    day = F.to_date("order_date")
    return (orders.where(F.col("customer_id").isNotNull() & (day < c))
            .groupBy("customer_id")
            .agg(F.datediff(c, F.max(day)).cast("double").alias("recency_days"),
                 F.count(F.lit(1)).cast("double").alias("frequency"),
                 F.coalesce(F.sum(F.when(done, F.col("total_amount"))), F.lit(0))
                 .cast("double").alias("monetary"),
                 F.datediff(c, F.min(day)).cast("double").alias("tenure_days"),
                 (F.count_if(done) / F.count(F.lit(1))).alias("completed_share")))


def _window_outcome(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    day = F.to_date("order_date")
    return (orders.where(F.col("customer_id").isNotNull() & (day >= F.lit(start))
                         & (day < F.lit(end)))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders_after"),
                 F.coalesce(F.sum(F.when(is_completed(), F.col("total_amount"))), F.lit(0))
                 .cast("double").alias("revenue_after")))


def _scores_of_customers(customers: DataFrame, orders: DataFrame, train: DataFrame, scored: DataFrame | None,
                         cutoff: dt.date, end: dt.date, outcome: Column, output: str) -> DataFrame:
    """One row per customer id: features and the score ``output`` from
    ``scored``, or the mean ``outcome`` of earlier newcomers where it has none."""
    ids = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    usual = (ids.join(train, "customer_id", "left_anti")
             .join(_window_outcome(orders, cutoff, end), "customer_id", "left")
             .agg(F.avg(outcome)).first()[0])
    if scored is None:
        scored = history_features(orders, end).withColumn(output, F.lit(None).cast("double"))
    return (ids.join(scored, "customer_id", "left")
            .select("customer_id", *HISTORY_FEATURES,
                    F.when(F.col("frequency").isNull(), F.lit(usual).cast("double"))
                    .otherwise(F.col(output)).alias(output)))


def _assembler() -> list:
    return [VectorAssembler(inputCols=HISTORY_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)]


def churn_propensity(customers: DataFrame, orders: DataFrame, as_of=None,
                     horizon_days: int = 90) -> DataFrame:
    """Each customer's probability of placing no order in the next
    ``horizon_days``, from a logistic regression trained on the previous
    horizon (label 1 when a customer active before the cutoff ordered
    nothing after it)."""
    end = _as_of(orders, as_of)
    cutoff = end - dt.timedelta(days=horizon_days)
    lapsed = F.when(F.col("orders_after").isNull(), 1.0).otherwise(0.0)
    train = (history_features(orders, cutoff)
             .join(_window_outcome(orders, cutoff, end), "customer_id", "left")
             .withColumn("label", lapsed))
    scored = None
    if not train.isEmpty():
        model = Pipeline(stages=_assembler() + [
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01)]).fit(train)
        scored = (model.transform(history_features(orders, end))
                  .withColumn("churn_probability", vector_to_array(F.col("probability"))[1]))
    return _scores_of_customers(customers, orders, train, scored, cutoff, end, lapsed, "churn_probability")


def customer_value_forecast(customers: DataFrame, orders: DataFrame, as_of=None,
                            horizon_days: int = 90) -> DataFrame:
    """Each customer's predicted completed revenue over the next
    ``horizon_days``, from a linear regression of the revenue in one
    horizon on the history features at its start (never below 0)."""
    end = _as_of(orders, as_of)
    cutoff = end - dt.timedelta(days=horizon_days)
    revenue = F.coalesce(F.col("revenue_after"), F.lit(0.0))
    train = (history_features(orders, cutoff)
             .join(_window_outcome(orders, cutoff, end), "customer_id", "left")
             .withColumn("label", revenue))
    scored = None
    if not train.isEmpty():
        model = Pipeline(stages=_assembler() + [
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1)]).fit(train)
        scored = (model.transform(history_features(orders, end))
                  .withColumn("predicted_revenue", F.greatest(F.col("prediction"), F.lit(0.0))))
    return (_scores_of_customers(customers, orders, train, scored, cutoff, end, revenue, "predicted_revenue")
            .withColumn("horizon_days", F.lit(horizon_days)))


def category_demand_forecast(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                             horizon_days: int = 28, level_days: int = 28) -> DataFrame:
    """Daily units per category for the ``horizon_days`` after the history:
    the mean of the last ``level_days`` days (days without sales count as 0)
    times the category's weekday factor over its whole history."""
    daily = (category_day_sales(orders, order_items, products)
             .where(F.col("sale_date").isNotNull())
             .select("sale_date", "category", F.coalesce(F.col("units"), F.lit(0))
                     .cast("double").alias("units")))
    last = daily.agg(F.max("sale_date")).first()[0]
    if last is None:
        spark = orders.sparkSession
        return spark.createDataFrame([], "category string, forecast_date date, "
                                         "forecast_units double")
    spans = daily.groupBy("category").agg(F.min("sale_date").alias("first"))
    calendar = spans.select("category", F.explode(F.sequence("first", F.lit(last)))
                            .alias("sale_date"))
    filled = (calendar.join(daily, ["category", "sale_date"], "left")
              .withColumn("units", F.coalesce("units", F.lit(0.0)))
              .withColumn("dow", F.dayofweek("sale_date")))
    overall = filled.groupBy("category").agg(
        F.avg("units").alias("mean_units"),
        F.avg(F.when(F.col("sale_date") > F.date_sub(F.lit(last), level_days), F.col("units")))
        .alias("level"))
    weekday = (filled.groupBy("category", "dow").agg(F.avg("units").alias("dow_units"))
               .join(overall, "category")
               .select("category", "dow",
                       F.when(F.col("mean_units") > 0, F.col("dow_units") / F.col("mean_units"))
                       .otherwise(F.lit(1.0)).alias("factor"), "level"))
    future = overall.select("category", F.explode(F.sequence(
        F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon_days))).alias("forecast_date"))
    return (future.withColumn("dow", F.dayofweek("forecast_date"))
            .join(weekday, ["category", "dow"], "left")
            .select("category", "forecast_date",
                    (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0)))
                    .alias("forecast_units")))

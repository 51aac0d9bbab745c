"""Held-out accuracy of the models: each is trained only on history before
a cut date and judged on the period after it, against a naive baseline."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens.plans import models
from orderlens.plans.marts import category_day_sales
from orderlens.sources.shop import read_shop

from tests.builders import customer, order, table

CUT = dt.date(2026, 3, 1)
HORIZON = dt.timedelta(days=90)


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return read_shop(spark, sf001)


def _outcome(shop):
    return models._window_outcome(shop.orders, CUT, CUT + HORIZON)


def test_churn_ranks_lapsing_customers_higher(shop):
    scored = models.churn_propensity(shop.customers, shop.orders, CUT)
    labelled = (scored.join(_outcome(shop), "customer_id", "left")
                .withColumn("label", F.when(F.col("orders_after").isNull(), 1.0).otherwise(0.0)))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability",
                                        labelCol="label").evaluate(labelled)
    assert auc > 0.53
    assert labelled.where((F.col("churn_probability") < 0) |
                          (F.col("churn_probability") > 1)).count() == 0


def test_value_forecast_beats_the_mean(shop):
    scored = models.customer_value_forecast(shop.customers, shop.orders, CUT)
    joined = (scored.join(_outcome(shop), "customer_id", "left")
              .withColumn("actual", F.coalesce("revenue_after", F.lit(0.0))))
    mean = joined.agg(F.avg("actual")).first()[0]
    r = joined.agg(F.avg(F.abs(F.col("predicted_revenue") - F.col("actual"))).alias("mae"),
                   F.avg(F.abs(F.lit(mean) - F.col("actual"))).alias("base"),
                   F.corr("predicted_revenue", "actual").alias("corr")).first()
    assert r.mae < r.base and r.corr > 0.3
    assert joined.where(F.col("predicted_revenue") < 0).count() == 0


def test_demand_forecast_beats_the_history_mean(shop):
    cut = dt.date(2026, 5, 1)
    history = shop.orders.where(F.col("order_date") < F.lit(cut))
    forecast = models.category_demand_forecast(history, shop.order_items, shop.products, 28)
    days = [r.forecast_date for r in forecast.select("forecast_date").distinct().collect()]
    assert min(days) == cut and len(days) == 28
    actual = (category_day_sales(shop.orders, shop.order_items, shop.products)
              .where(F.col("sale_date").isin(days))
              .select("category", F.col("sale_date").alias("forecast_date"),
                      F.col("units").cast("double").alias("units")))
    past = category_day_sales(history, shop.order_items, shop.products)
    naive = past.groupBy("category").agg(
        (F.sum("units") / F.countDistinct("sale_date")).alias("naive"))
    joined = (forecast.join(actual, ["category", "forecast_date"], "left")
              .withColumn("units", F.coalesce("units", F.lit(0.0)))
              .join(naive, "category", "left"))
    r = joined.agg(F.avg(F.abs(F.col("forecast_units") - F.col("units"))).alias("mae"),
                   F.avg(F.abs(F.col("naive") - F.col("units"))).alias("naive_mae")).first()
    assert r.mae < r.naive_mae


def test_every_customer_is_scored_once(spark, shop):
    want = sorted(r[0] for r in shop.customers.select("customer_id").distinct().collect())
    for score in (models.churn_propensity, models.customer_value_forecast):
        assert sorted(r[0] for r in score(shop.customers, shop.orders).collect()) == want


def test_customers_without_orders_get_the_outcome_of_earlier_ones(spark):
    customers = table(spark, "customers", [customer(i) for i in (1, 1, 2, 3, 4)])
    orders = table(spark, "orders", [order(1, 1, "2025-01-01 00:00:00", 5.0), order(2, 2, "2025-08-01 00:00:00", 9.0),
                                     order(3, 77, "2025-08-01 00:00:00", 9.0),
                                     order(4, 1, "9999-01-01 00:00:00", 5.0)])
    # Of the customers without an order at the cutoff (2, 3 and 4), one then ordered for 9.00.
    churn = {r.customer_id: r.churn_probability for r in models.churn_propensity(customers, orders).collect()}
    value = {r.customer_id: r.predicted_revenue for r in models.customer_value_forecast(customers, orders).collect()}
    assert sorted(churn) == [1, 2, 3, 4] and churn[3] == churn[4] == pytest.approx(2 / 3)
    assert value[3] == pytest.approx(3.0)

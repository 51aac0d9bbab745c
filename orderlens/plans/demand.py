"""Lasting changes in the daily sales of products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import is_completed

# A sum of unrelated deviations strays this far, in standard deviations, in 1 of 200 series.
LIMIT = 1.73
# Fewest days of a level.
MIN_DAYS = 14
# A day counts for at most so many times the units of a good day (the 90th percentile).
BULK = 4


def _drift(units: np.ndarray, volume: np.ndarray) -> np.ndarray:
    """How far the sum of ``units`` up to each day strays from its share by
    ``volume``, in standard deviations of the whole sum."""
    rest = units - volume * (units.sum() / volume.sum())
    spread = np.sqrt((rest ** 2).sum())
    return np.cumsum(rest) / spread if spread > 0 else np.zeros(len(units))


def level_changes(units: np.ndarray, others: np.ndarray) -> list[int]:
    """The days on which ``units`` moves to another level.

    A change must show in the units themselves and against ``others``, the orders
    without the product on each day, so that neither a busier shop nor other
    products' growth counts as one. The series is cut where both sums of
    deviations stray furthest, and the parts are searched in turn.
    """
    sold = units[units > 0]
    if not len(sold):
        return []
    units = np.minimum(units, BULK * np.quantile(sold, 0.9))
    found, parts = [], [(0, len(units))]
    while parts:
        start, end = parts.pop()
        if end - start < 2 * MIN_DAYS:
            continue
        part, flat = units[start:end], np.ones(end - start)
        volume = others[start:end] if others[start:end].sum() > 0 else flat
        plain, relative = _drift(part, flat), _drift(part, volume)
        both = np.where(plain * relative > 0, np.minimum(abs(plain), abs(relative)), 0)
        both = both[MIN_DAYS - 1:-MIN_DAYS]
        at = int(both.argmax())
        if both[at] >= LIMIT:
            day = start + MIN_DAYS + at
            found.append(day)
            parts += [(start, day), (day, end)]
    return sorted(found)


def product_demand_shifts(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """The days on which a product's daily units moved to another level, with the
    mean units a day of the level before and of the new one.

    Units of completed orders count on the order's earliest completed date; days
    without sales count as 0. Single bulk orders and levels of less than two weeks
    are no change. Orders without a date and lines without a product are left out.

    Lines are summed per product and day first. A row then holds one product's
    days, and every task knows the shop's orders a day: one number per calendar day.
    """
    spark = orders.sparkSession
    day = F.unix_date(F.min(F.to_date("order_date"))).alias("day")
    dated = orders.where(is_completed()).groupBy("order_id").agg(day).where("day IS NOT NULL")
    schema = "product_id bigint, change_date int, units_before double, units_after double"
    per_day = dated.groupBy("day").count().toPandas()
    first = int(per_day["day"].min()) if len(per_day) else 0
    shop = np.bincount(per_day["day"] - first, per_day["count"]).astype(float)

    def changes(products: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in products:
            rows = []
            for product, days, sold, count in batch.itertuples(index=False):
                units = np.bincount(days - first, sold, len(shop))
                found = level_changes(units, shop - np.bincount(days - first, count, len(shop)))
                means = [part.mean() for part in np.split(units, found)]
                rows += [(product, first + d, *levels) for d, *levels in zip(found, means, means[1:])]
            yield pd.DataFrame(rows, columns=["product_id", "change_date", "units_before", "units_after"])

    sold = (order_items.where("product_id IS NOT NULL").groupBy("order_id", "product_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")).join(dated, "order_id")
            .groupBy("product_id", "day").agg(F.sum("units").cast("double").alias("units"), F.count("*").alias("orders"))
            .groupBy("product_id").agg(F.collect_list(F.struct("day", "units", "orders")).alias("d"))
            .select("product_id", "d.day", "d.units", "d.orders"))
    return sold.mapInPandas(changes, schema).withColumn("change_date", F.date_from_unix_date("change_date"))

"""Products that customers are likely to buy next.

Purchases are turned into latent factors (alternating least squares on implicit
feedback), a few numbers for each customer and product whose product sum tells
how well the two fit. Similar products share a cell, and a customer is only
scored against the cells that may hold one of their best products, so the work
for a customer grows much more slowly than the catalog.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import is_completed
from orderlens.session import materialise

FACTORS = 16
# Products whose factors a task holds at once (80 MB), and the pairs of customer and cell it weighs at once.
PRODUCTS_AT_ONCE = 1_000_000
PAIRS_AT_ONCE = 4_000_000
CELL = 64
# Cells that every customer is scored against before the others are weighed.
FIRST_CELLS = 4


def purchases(orders: DataFrame, order_items: DataFrame, until=None) -> DataFrame:
    """Distinct pairs of customer and product on lines of completed orders,
    dated before ``until`` if that is given."""
    done = orders.where(is_completed() & F.col("customer_id").isNotNull())
    if until is not None:
        done = done.where(F.to_date("order_date") < F.lit(str(until)).cast("date"))
    return (done.select("order_id", "customer_id").distinct()
            .join(order_items.select("order_id", "product_id").where("product_id IS NOT NULL"), "order_id")
            .select("customer_id", "product_id").distinct())


def numbered(ids: DataFrame, number: str) -> DataFrame:
    """``ids`` with the integers from 0 on, which the factor model needs.

    Each partition counts for itself and starts where the earlier ones end.
    """
    ids = materialise(ids.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ids.groupBy(part.alias("_part")).agg(F.count("*").alias("n"), F.min("_at").alias("_first"))
              .select("_part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (ids.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(number, (F.col("_at") + F.col("_shift")).cast("int")).drop("_at", "_part", "_shift"))


def _by_likeness(factors: np.ndarray) -> np.ndarray:
    """An order of the rows in which every ``CELL`` consecutive ones are alike:
    they are halved along the direction in which they differ most, again and again."""
    done, open_ = [], [np.arange(len(factors))]
    while open_:
        rows = open_.pop()
        if len(rows) <= CELL:
            done.append(rows)
            continue
        apart = factors[rows] - factors[rows].mean(axis=0)
        half = CELL * max(1, len(rows) // CELL // 2)
        rows = rows[np.argpartition(apart @ np.linalg.eigh(apart.T @ apart)[1][:, -1], half)]
        open_ += [rows[half:], rows[:half]]
    return np.concatenate(done)


class Cells:
    """Products in cells of ``CELL`` similar ones, to find those with the highest
    scores for a customer without scoring all.

    No product of a cell scores more than the cell's highest (for negative
    customer factors: lowest) factors together. Cells whose limit doesn't exceed
    the customer's ``k``-th best score so far are left out, which changes no
    result: scores that differ only by rounding count as equal. The factors are
    turned to their main axes, where these limits are closest.
    """

    def __init__(self, ids: np.ndarray, factors: np.ndarray):
        self.axes = np.linalg.eigh(factors.T @ factors)[1].astype(np.float32)
        factors = factors @ self.axes
        order = _by_likeness(factors)
        n_cells = -(-len(ids) // CELL)
        places = np.minimum(np.arange(n_cells * CELL), len(ids) - 1)  # The last cell is filled up.
        self.ids, self.factors = ids[order][places], factors[order][places].reshape(n_cells, CELL, -1)
        self.filler = (np.arange(n_cells * CELL) >= len(ids)).reshape(n_cells, CELL)
        self.low, self.high = self.factors.min(axis=1), self.factors.max(axis=1)
        self.rounding = 1e-6 * np.sqrt((factors ** 2).sum(axis=1).max())
        self.by_id = np.argsort(self.ids[:len(ids)])

    def _owned(self, bought: list[np.ndarray]) -> np.ndarray:
        """The products that customers have, as sorted numbers: customer x places + place."""
        customer, wanted = np.repeat(np.arange(len(bought)), [len(b) for b in bought]), np.concatenate(bought)
        at = np.searchsorted(self.ids[:len(self.by_id)], wanted, sorter=self.by_id)
        place = self.by_id[np.minimum(at, len(self.by_id) - 1)]
        known = self.ids[place] == wanted
        return np.sort(customer[known] * len(self.ids) + place[known])

    def best(self, customers: np.ndarray, bought: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each customer's ``k`` best products that they don't
        have; the score is infinitely low where there are fewer."""
        customers, owned = customers @ self.axes, self._owned(bought)
        scores = np.full((len(customers), k), -np.inf, np.float32)
        places = np.zeros((len(customers), k), np.int64)
        limits = np.maximum(customers, 0) @ self.high.T + np.minimum(customers, 0) @ self.low.T
        rounding = self.rounding * np.sqrt((customers ** 2).sum(axis=1))

        def score(rows: np.ndarray, cells: np.ndarray) -> None:
            """Let the products of one cell for each of ``rows`` compete."""
            new = np.matmul(self.factors[cells], customers[rows][:, :, None])[:, :, 0]
            new[self.filler[cells]] = -np.inf
            row, column = np.nonzero(new > scores[rows].min(axis=1)[:, None])
            if len(owned):
                number = rows[row] * len(self.ids) + cells[row] * CELL + column
                has = owned[np.minimum(np.searchsorted(owned, number), len(owned) - 1)] == number
                new[row[has], column[has]] = -np.inf
            both = np.hstack([scores[rows], new])
            where = np.hstack([places[rows], cells[:, None] * CELL + np.arange(CELL)])
            top = np.argpartition(-both, k - 1, axis=1)[:, :k]
            scores[rows], places[rows] = np.take_along_axis(both, top, 1), np.take_along_axis(where, top, 1)

        # The most promising cells first, until everyone has k products to beat.
        rows, turn = np.arange(len(customers)), 0
        while len(rows):
            cells = limits[rows].argmax(axis=1)
            left = limits[rows, cells] > -np.inf
            rows, cells = rows[left], cells[left]
            score(rows, cells)
            limits[rows, cells] = -np.inf
            turn += 1
            rows = rows[(turn < FIRST_CELLS) | (scores[rows].min(axis=1) == -np.inf)]

        # Then the others that may hold a better one, at most one for each customer at a time.
        rows, cells = np.nonzero(limits > (scores.min(axis=1) + rounding)[:, None])
        nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
        for some in np.split(np.argsort(nth, kind="stable"), np.cumsum(np.bincount(nth))[:-1]) if len(rows) else []:
            row, cell = rows[some], cells[some]
            better = limits[row, cell] > scores[row].min(axis=1) + rounding[row]
            score(row[better], cell[better])
        return self.ids[places], scores


def _best_of(customers: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``products`` for each of ``customers`` (``customer_id``,
    ``factors`` and the products they have, ``bought``)."""
    rows = products.select("product_id", "factors").toArrow().combine_chunks()
    factors = rows["factors"].combine_chunks().flatten().to_numpy().reshape(-1, FACTORS)
    shared = customers.sparkSession.sparkContext.broadcast(Cells(rows["product_id"].to_numpy(), factors))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = shared.value
        most = min(k, len(cells.by_id))
        for batch in batches:
            for at in range(0, len(batch), step := max(1, PAIRS_AT_ONCE // len(cells.low))):
                some = batch.iloc[at:at + step]
                ids, scores = cells.best(np.stack(some["factors"].to_numpy()).astype(np.float32),
                                         some["bought"].to_list(), most)
                found = pd.DataFrame({"customer_id": np.repeat(some["customer_id"].to_numpy(), most),
                                      "product_id": ids.ravel(), "score": scores.ravel().astype(float)})
                yield found[np.isfinite(found["score"])]

    return customers.mapInPandas(score, "customer_id long, product_id long, score double")


def product_recommendations(orders: DataFrame, order_items: DataFrame, products: DataFrame, k: int = 10,
                            until=None, seed: int = 11) -> DataFrame:
    """For each customer with a purchase, the ``k`` catalog products that fit best
    and that they don't have yet: ``customer_id``, ``rank`` from 1, ``product_id``
    and ``score``. A customer who lacks fewer than ``k`` products gets all those.

    Products that nobody bought have a score of 0. Repeats and quantities don't
    matter. Without a purchase there is no row.
    """
    bought = materialise(purchases(orders, order_items, until))
    customers = numbered(bought.select("customer_id").distinct(), "user")
    items = numbered(bought.select("product_id").distinct(), "item")
    catalog = products.select("product_id").where("product_id IS NOT NULL").distinct()
    if bought.isEmpty():
        return orders.sparkSession.createDataFrame([], "customer_id long, rank int, product_id long, score double")

    pairs = (bought.join(customers, "customer_id").join(items, "product_id")
             .select("user", "item", F.lit(1.0).cast("float").alias("rating")))
    model = ALS(rank=FACTORS, maxIter=8, regParam=0.1, alpha=10.0, implicitPrefs=True, userCol="user",
                itemCol="item", ratingCol="rating", seed=seed).fit(pairs)
    owned = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("bought"))
    known = materialise(customers.join(model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("factors")),
                                       "user").join(owned, "customer_id").select("customer_id", "factors", "bought"))
    nothing = F.array(*[F.lit(0.0).cast("float")] * FACTORS)
    placed = numbered(
        catalog.join(items, "product_id", "left")
        .join(model.itemFactors.select(F.col("id").alias("item"), "features"), "item", "left")
        .select("product_id", F.coalesce("features", nothing).alias("factors")), "number")

    # A large catalog is scored in parts, and the best of all parts compete.
    best = None
    for start in range(0, placed.count(), PRODUCTS_AT_ONCE):
        part = placed.where((F.col("number") >= start) & (F.col("number") < start + PRODUCTS_AT_ONCE))
        found = _best_of(known, part, k)
        best = found if best is None else best.unionByName(found)
    if best is None:
        return orders.sparkSession.createDataFrame([], "customer_id long, rank int, product_id long, score double")
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "product_id", "score"))

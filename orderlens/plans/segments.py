"""Data-driven customer segments: k-means over recency, frequency and value.

Points are computed once, standardised and checkpointed to the shared
checkpoint folder. Centres are seeded by k-means++ and moved to the mean of
their points until no centre moves, each time by one distributed aggregate
with the k centres as literals. Sums are taken over whole numbers and random
draws hash the customer id, so the result doesn't depend on how the rows are
partitioned. Only k centres ever reach the driver.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.marts import CUSTOMER_KEY
from orderlens.session import materialise

# Standardised features are kept to this fraction of a deviation.
UNIT = 10**9
FEATURES = ["days_since_last_order", "total_orders", "total_revenue"]


def rfm_points(customer_mart: DataFrame) -> DataFrame:
    """One point per customer id with orders: the first mart row in key
    order, with its three features as doubles."""
    rest = [c for c in CUSTOMER_KEY if c != "customer_id"]
    first = (customer_mart.where(F.col("last_order_date").isNotNull())
             .groupBy("customer_id")
             .agg(F.min(F.struct(*rest, *FEATURES)).alias("_row")))
    return first.select("customer_id",
                        *[F.col(f"_row.{c}").cast("double").alias(c) for c in FEATURES])


def standardise(points: DataFrame) -> DataFrame:
    """Each feature to mean 0 and population deviation 1 (constant -> 0)."""
    cents = lambda c: F.round(F.col(c) * 100).cast("decimal(18,0)")
    stats = points.agg(F.count("*").alias("n"), *[F.sum(cents(c)).alias(f"s_{c}") for c in FEATURES],
                       *[F.sum(cents(c) * cents(c)).alias(f"q_{c}") for c in FEATURES]).first()
    cols = []
    for c in FEATURES:
        n = max(stats["n"], 1)
        mean = Fraction(stats[f"s_{c}"] or 0) / n
        deviation = float(Fraction(stats[f"q_{c}"] or 0) / n - mean**2) ** 0.5 / 100
        cols.append((F.round((F.col(c) - float(mean / 100)) / deviation * UNIT) / UNIT if deviation > 0
                     else F.lit(0.0)).alias(c))
    return points.select("customer_id", *cols)


def _sq_distance(center: list[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(FEATURES, center)),
               F.lit(0.0))


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centroid (lowest index on ties) and the distance to it."""
    d = [_sq_distance(c) for c in centers]
    best = F.least(*d) if len(d) > 1 else d[0]
    cluster = F.coalesce(*[F.when(di == best, F.lit(i)) for i, di in enumerate(d)])
    return points.withColumn("cluster", cluster.cast("int"))


def _nearest(centers: list[list[float]]) -> Column:
    d = [_sq_distance(c) for c in centers]
    return F.least(*d) if len(d) > 1 else d[0]


def _seeds(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """k-means++: each further centre is a point drawn with a probability in
    proportion to its squared distance from the centres so far. Where fewer
    than ``k`` points differ, there are as many centres as different points."""
    centers: list[list[float]] = []
    while len(centers) < k:
        weight = _nearest(centers) if centers else F.lit(1.0)
        share = (F.pmod(F.xxhash64(F.lit(seed), F.lit(len(centers)), "customer_id"), F.lit(2**52)) + 0.5) / 2**52
        best = points.where(weight > 0).agg(F.max(F.struct(
            (F.log(share) / weight).alias("rank"), "customer_id", *FEATURES)).alias("p")).first().p
        if best is None:
            break
        centers.append([best[c] for c in FEATURES])
    return centers


def _means(assigned: DataFrame, centers: list[list[float]]) -> list[list[float]]:
    """The mean of each cluster's points. The centre of an empty cluster moves to
    the point that is farthest from its own centre."""
    total = lambda c: F.sum(F.round(F.col(c) * UNIT).cast("decimal(20,0)"))
    rows = {r["cluster"]: [float(Fraction(r[c]) / r["n"] / UNIT) for c in FEATURES] for r in assigned.groupBy("cluster")
            .agg(F.count("*").alias("n"), *[total(c).alias(c) for c in FEATURES]).collect()}
    empty = [i for i in range(len(centers)) if i not in rows]
    if empty:
        far = assigned.agg(F.max(F.struct(_nearest(centers).alias("d"), "customer_id", *FEATURES)).alias("p")).first().p
        rows[empty[0]] = [far[c] for c in FEATURES]
    return [rows.get(i, centers[i]) for i in range(len(centers))]


def rfm_kmeans_segments(customer_mart: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster (0..k-1) and distance to the cluster mean for every customer
    with orders, over standardised recency, frequency and value."""
    points = materialise(standardise(materialise(rfm_points(customer_mart))))
    if points.isEmpty():
        return points.select("customer_id", F.lit(None).cast("int").alias("cluster"),
                             F.lit(None).cast("double").alias("distance"))
    centers, moved = _seeds(points, k, seed), True
    while moved:
        fresh = _means(_assign(points, centers), centers)
        moved, centers = fresh != centers, fresh
    assigned = _assign(points, centers)
    distance = F.sqrt(F.coalesce(*[F.when(F.col("cluster") == i, _sq_distance(c))
                                   for i, c in enumerate(centers)]))
    return assigned.select("customer_id", "cluster", distance.alias("distance"))

"""Latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """For each ``key``, the row with the greatest ``version``.

    Computed as a grouping aggregate (``max_by`` over a struct of the row),
    so a key with very many versions is reduced by the map-side partial
    aggregate. Rows tied on the greatest version must be copies of each
    other for the result to be deterministic; NULL versions never win over
    a non-NULL one.
    """
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))

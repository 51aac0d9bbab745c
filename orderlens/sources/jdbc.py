"""Publishing a table to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                 properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``.

    Rows are inserted in batches of ``batch_size``; ``truncate`` keeps the
    target's definition when the database allows it. Any failure raises,
    so a failed run cannot report success.
    """
    (df.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("truncate", "true")
     .options(**(properties or {}))
     .mode("overwrite").save())


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {})).load())

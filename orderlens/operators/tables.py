"""Publishing tables without exposing partial results.

Every write goes to a new versioned folder; only after it succeeded is the
published name pointed at it, so readers see either the previous complete
version or the new one, also when the columns change. Rows written are
counted from the written files' footers.
Earlier versions are left in place for readers still using them; expiring
them is a retention decision outside these jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` to a new folder and return the number of rows written.

    The count is read back from what was written: for Parquet that touches
    only the file footers, so it costs no second pass over the data, and it
    counts what readers will see.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path).count()


def ensure_database(spark: SparkSession, database: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/{database}.db'")


def point_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", columns: str = "*") -> None:
    """Let ``name`` show the rows in ``path`` (with the ``columns`` of a select list).

    The name is a view over the current version, so creating it, switching it
    and changing its columns are one catalog update each: readers always find it.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {fmt}.`{path}`")


def version_path(root: str, database: str, table: str, run_id: str) -> str:
    return f"{root}/{database}/{table}/v={run_id}"


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], database: str,
                   root: str, run_id: str | None = None, fmt: str = "parquet") -> dict[str, int]:
    """Write every frame as a new version first, then switch all tables.

    A failure while computing or writing any of them (a malformed input
    row, say) happens before any table is switched, so the set is replaced
    only as a whole.
    """
    ensure_database(spark, database, root)
    run_id = run_id or new_run_id()
    paths = {t: version_path(root, database, t, run_id) for t in frames}
    counts = {t: write_counted(df, paths[t], fmt) for t, df in frames.items()}
    for t, path in paths.items():
        point_table(spark, f"`{database}`.`{t}`", path, fmt)
    return counts


def publish_table(spark: SparkSession, df: DataFrame, database: str, table: str, root: str,
                  run_id: str | None = None, fmt: str = "parquet") -> int:
    """Write ``df`` as a new version of ``database.table`` below ``root`` and
    switch the table to it; returns the rows written."""
    ensure_database(spark, database, root)
    path = version_path(root, database, table, run_id or new_run_id())
    rows = write_counted(df, path, fmt)
    point_table(spark, f"`{database}`.`{table}`", path, fmt)
    return rows

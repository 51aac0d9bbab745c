"""Comparing delivered exports with their declared schemas before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.sources import schemas

REPORT_SCHEMA = StructType([StructField(n, StringType(), True) for n in
                            ("table_name", "column_name", "declared_type", "delivered_type",
                             "status")])


def compare_schema(table: str, declared: StructType,
                   delivered: StructType) -> list[tuple[str, str, str | None, str | None, str]]:
    """One entry per column declared or delivered, with status ``ok``,
    ``missing``, ``extra`` or ``type_mismatch``; names compare exactly."""
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    got = {f.name: f.dataType.simpleString() for f in delivered.fields}
    rows = []
    for name in list(want) + [n for n in got if n not in want]:
        d, g = want.get(name), got.get(name)
        status = ("missing" if g is None else "extra" if d is None
                  else "ok" if d == g else "type_mismatch")
        rows.append((table, name, d, g, status))
    return rows


def validate_exports(spark: SparkSession, delivered: dict[str, StructType],
                     declared: dict[str, StructType] | None = None) -> DataFrame:
    """The schema comparison of every export as a small DataFrame."""
    declared = declared or schemas.EXPORTS
    rows = []
    for table, schema in declared.items():
        rows += compare_schema(table, schema, delivered.get(table, StructType([])))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def delivered_schemas(spark: SparkSession, paths: dict[str, str],
                      fmt: str = "parquet") -> dict[str, StructType]:
    """The schemas of the delivered export files (footers or headers only).

    CSV carries no types: a header column that is declared counts as
    delivered with its declared type (its values are checked when they are
    parsed), and any other header column as text. A missing file raises
    here, before anything is loaded.
    """
    out = {}
    for table, path in paths.items():
        if fmt == "csv":
            header = spark.read.options(header="true").csv(path).columns
            declared = {f.name: f for f in schemas.EXPORTS[table].fields}
            out[table] = StructType([declared.get(c, StructField(c, StringType(), True))
                                     for c in header])
        else:
            out[table] = spark.read.format(fmt).load(path).schema
    return out


class ExportSchemaError(ValueError):
    pass


def require_valid(rows: list[tuple]) -> None:
    """Raise if any column is not ``ok``: missing, extra or of another type."""
    bad = [r for r in rows if r[4] != "ok"]
    if bad:
        detail = "; ".join(f"{t}.{c}: {s}" for t, c, _, _, s in bad)
        raise ExportSchemaError(f"exports do not match their declared schemas: {detail}")

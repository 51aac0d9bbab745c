"""Reusable operators: copy counts and their expansion (including a hot
group larger than one chunk), latest version per key, ranked top-k."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators.dedupe import distinct_with_copies, expand_copies
from orderlens.operators.latest import latest_per_key
from orderlens.operators.ranking import top_k_ranked
from tests.builders import order, table


def test_copies_law_and_expansion(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (2, None), (3, "c")],
                               "k int, v string")
    groups = distinct_with_copies(df)
    assert groups.agg(F.sum("copies")).first()[0] == df.count()
    assert sorted(map(tuple, groups.collect())) == [(1, "a", 2), (2, None, 3), (3, "c", 1)]
    rows = expand_copies(groups, "copies", chunk=2).select("k", "v", "copy_no")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [(1, "a", 1), (1, "a", 2), (2, None, 1), (2, None, 2), (2, None, 3), (3, "c", 1)],
        key=str)


def test_hot_group_is_expanded_exactly(spark):
    df = spark.createDataFrame([(1, 5), (2, 250_001)], "x int, c bigint")
    out = (expand_copies(df, "c", chunk=100_000).groupBy("x")
           .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("copy_no").alias("d"),
                F.max("copy_no").alias("hi")))
    assert sorted(map(tuple, out.collect())) == [(1, 5, 5, 5), (2, 250_001, 250_001, 250_001)]


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 30, None), (1, 20, "c"), (2, None, "x"),
                                (2, 5, "y")], "k int, ver int, v string")
    got = sorted(map(tuple, latest_per_key(df, "k", "ver").collect()))
    assert got == [(1, 30, None), (2, 5, "y")]


def test_top_k_ranked(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("g"), F.col("id"))
    top = top_k_ranked(df, [F.col("g").desc(), F.col("id").asc()], 5).collect()
    assert [(r["rank"], r.g, r.id) for r in top] == [
        (1, 6, 6), (2, 6, 13), (3, 6, 20), (4, 6, 27), (5, 6, 34)]


def test_an_export_without_a_column_is_refused(spark):
    from orderlens.session import scratch_dir
    from orderlens.sources.shop import export_path, read_export

    folder = scratch_dir(spark, "exports")
    table(spark, "orders", [order(1, 1, "2026-01-01 10:00:00", 5.0)]).drop("status").write.parquet(
        export_path(folder, "orders"))
    with pytest.raises(ValueError, match="no column status"):
        read_export(spark, folder, "orders")


def test_a_table_stays_readable_while_its_columns_change(spark, monkeypatch):
    from orderlens.operators import tables
    from orderlens.session import scratch_dir

    root = scratch_dir(spark, "publish")
    tables.publish_table(spark, spark.range(3), "switch", "t", root)
    before = spark.table("switch.t")
    # Every statement of the switch must leave the table readable.
    seen, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, *a, **k: (
        sql(self, *a, **k), seen.append(self.table("switch.t").columns))[0])
    tables.publish_table(spark, spark.range(2).withColumnRenamed("id", "key"), "switch", "t", root)
    assert seen[0] == ["id"] and seen[-1] == ["key"]
    assert before.count() == 3 and spark.table("switch.t").count() == 2

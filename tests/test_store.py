import pytest
from pyspark.sql import functions as F

from starloom.sources import store


def test_write_replace_replaces_schema_and_rows(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "x long, y string")
    second = spark.createDataFrame([(2.5,), (2.5,)], "z double")
    store.write_replace(first, scratch + "/t")
    back = store.write_replace(second, scratch + "/t")
    assert back.columns == ["z"] and back.count() == 2
    assert store.read_published(spark, scratch + "/t", "data").columns == ["z"]


def test_failed_check_keeps_previous_run(spark, scratch):
    root = scratch + "/star"
    good = store.publish_tables(spark, root, {"a": spark.range(3)})

    def fail(run):
        raise store.PublishError("bad keys")

    with pytest.raises(store.PublishError):
        store.publish_tables(spark, root, {"a": spark.range(5)}, fail)
    assert store.current_run(spark, root) == good.run_id
    assert store.read_published(spark, root, "a").count() == 3


def test_insert_select_continues_identity(spark, scratch):
    path = scratch + "/ins"
    store.create_empty(spark, path, "k bigint, code bigint, label string")
    store.insert_select(spark, path, spark.createDataFrame([(5, "e"), (1, "a"), (3, "c")], "c long, l string"), "k", ["code", "label"])
    store.insert_select(spark, path, spark.createDataFrame([(2, "b"), (4, "d")], "c long, l string"), "k", ["code", "label"])
    got = sorted((r.k, r.code) for r in spark.read.parquet(path).collect())
    assert got == [(1, 1), (2, 3), (3, 5), (4, 2), (5, 4)]


def test_row_counts_observed_during_write(spark, scratch):
    run = store.Run(spark, scratch + "/obs")
    assert run.write("t", spark.range(42).where(F.col("id") % 2 == 0)) == 21


def test_views_read_one_run(spark, scratch):
    root = scratch + "/views"
    store.publish_tables(spark, root, {"a": spark.range(2), "b": spark.range(3)})
    newest = store.publish_tables(spark, root, {"a": spark.range(4), "b": spark.range(5)})
    assert store.register_published_views(spark, root) == newest.run_id
    assert spark.sql("SELECT (SELECT count(*) FROM a) + (SELECT count(*) FROM b) AS n").first().n == 9

"""Late headers, exact values and tables stored as folders."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions.dates import parse_timestamp
from starloom.operators.clean import enforce_schema
from starloom.plans import incremental
from starloom.plans.raw import read_landed
from starloom.session import work_root
from starloom.sources import store


def test_headers_that_arrive_late_are_loaded_exactly_once(spark, scratch):
    def append(*ids, **options):
        headers = {"A": spark.createDataFrame([(i, i * 10) for i in ids], "id long, amount long")}
        build = {"A": lambda fresh: fresh.select("amount", F.col("id").alias("header_id"))}
        return incremental.append_fact_batch(
            spark, scratch, build, headers, {"A": "id"}, ["factsalekey", "amount"], ["amount"], **options
        )

    append(1, 5)
    with pytest.raises(store.PublishError):
        append(1, 3, 5, 6, stop_before_commit=True)
    append(1, 3, 5, 6)
    append(2, 6)
    rows = incremental.committed_fact(spark, scratch).orderBy("factsalekey").collect()
    assert [(row.factsalekey, row.header_id) for row in rows] == [(1, 1), (2, 5), (3, 3), (4, 6), (5, 2)]


def test_a_line_break_after_a_date_is_not_a_date(spark):
    dates = spark.createDataFrame([("2021-01-01\n",), ("2021-01-01",)], "text string")
    assert dates.select(parse_timestamp("text").isNull()).collect() == [(True,), (False,)]


def test_large_decimals_keep_every_digit(spark):
    values = spark.createDataFrame([(Decimal("9007199254740993.0"),), (Decimal("2.5"),)], "id decimal(20,1)")
    assert [row.id for row in enforce_schema(values, [("id", "bigint")]).collect()] == [9007199254740993, 2]


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name.startswith(("music_", "goods_order_details")):
            os.symlink(os.path.join(source, name), os.path.join(scratch, name))
    for name in ("music_invoice", "goods_order_details"):
        os.unlink(os.path.join(scratch, f"{name}.parquet"))
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.stream_daily_revenue, jobs.stream_dedupe_order_details):
        as_files, as_folders = job(spark, source), job(spark, scratch)
        assert as_files.count() > 0 and as_files.exceptAll(as_folders).isEmpty() and as_folders.exceptAll(as_files).isEmpty()


def test_a_refresh_publishes_the_star(spark, data_dir):
    published = jobs.refresh_warehouse(spark, os.path.join(data_dir, "sf0.001"))
    assert published.count() == 6


def test_raw_tables_survive_a_failed_star_build(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    for name in os.listdir(odd):
        if name != "goods_categories.parquet":
            os.symlink(os.path.join(odd, name), os.path.join(scratch, name))
    categories = spark.read.parquet(f"{odd}/goods_categories.parquet")
    categories.withColumn("CategoryName", F.repeat(F.lit("x"), 256)).write.parquet(f"{scratch}/goods_categories.parquet")
    with pytest.raises(PySparkException):  # category names there are over their declared length
        jobs.refresh_warehouse(spark, scratch).collect()
    landed = read_landed(spark, work_root(spark, "warehouse", "raw"), "nw_raw_customers")
    assert landed.count() == spark.read.parquet(f"{odd}/goods_customers.parquet").count()
    too_long = jobs.values_over_declared_length(spark, odd).collect()
    assert [(row.table_name, row.column_name, row.declared_length) for row in too_long] == [("dimcustomer", "address", 255)]


def test_a_stopped_build_needs_no_cleanup(spark, data_dir):
    assert jobs.rebuild_after_failed_run(spark, os.path.join(data_dir, "sf0.001")).count() == 6

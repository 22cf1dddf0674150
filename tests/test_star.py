import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.plans import star
from starloom.plans.raw import RawLayer
from starloom.sources import store


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_rebuild_is_equal_and_failed_build_keeps_previous(spark, data_dir, scratch):
    small = RawLayer.from_store_folder(spark, os.path.join(data_dir, "sf0.001"))
    root = scratch + "/star"
    first = star.build_star_schema(spark, small, root)
    second = star.build_star_schema(spark, small, root)
    for name in star.STAR_TABLES:
        assert _bag(first.read(name)) == _bag(second.read(name)), name
    assert first.row_counts["dimdate"] == 11323 and first.row_counts["dimsource_system"] == 2

    lines = small["chinook_raw_invoice_line"].join(small["chinook_raw_invoice"], "invoiceid").count() + \
        small["nw_raw_order_details"].join(small["nw_raw_orders"], "orderid").count()
    fact = store.read_published(spark, root, "factsales")
    assert fact.count() == lines
    assert sorted(r[0] for r in fact.select("factsalekey").collect()) == list(range(1, lines + 1))
    chn_max = fact.where(F.col("sourcesystemkey") == "CHN").agg(F.max("factsalekey")).first()[0]
    nwd_min = fact.where(F.col("sourcesystemkey") == "NWD").agg(F.min("factsalekey")).first()[0]
    assert chn_max < nwd_min

    long_city = small["nw_raw_customers"].withColumn("city", F.repeat(F.lit("x"), 101))  # 100 are declared
    with pytest.raises(PySparkException):
        star.build_star_schema(spark, {**small, "nw_raw_customers": long_city}, root)
    assert store.current_run(spark, root) == second.run_id


def test_addresses_of_any_length_are_published_whole(spark, data_dir, scratch):
    small = RawLayer.from_store_folder(spark, os.path.join(data_dir, "sf0.001"))
    customers = small["nw_raw_customers"].withColumn("address", F.repeat(F.concat("customerid", F.lit(" Long Road ")), 300))
    run = star.build_star_schema(spark, {**small, "nw_raw_customers": customers}, scratch + "/star")
    stored = run.read("dimcustomer").where("customer_id LIKE 'NWD%'").select("address")
    assert _bag(stored) == _bag(customers.select("address"))


def test_stopped_build_is_invisible(spark, data_dir, scratch):
    small = RawLayer.from_store_folder(spark, os.path.join(data_dir, "sf0.001"))
    root = scratch + "/star"
    first = star.build_star_schema(spark, small, root)
    with pytest.raises(store.PublishError):
        star.build_star_schema(spark, small, root, stop_after="dimcustomer")
    assert store.current_run(spark, root) == first.run_id
    assert len(store.published_runs(spark, root)) == 1

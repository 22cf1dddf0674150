"""Customer history, matching across sources, and the web shop as a third source."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans import customers, history, star
from starloom.plans.sales import sales_lines
from starloom.plans.raw import RawLayer


def _time(day):
    return dt.datetime(2020, 1, day)


def test_versions_open_only_when_details_change(spark):
    def rows(schema, *values):
        wide = spark.createDataFrame(values, schema)
        return wide.select("*", *[F.lit(None).cast("string").alias(c) for c in star.CUSTOMER_COLS if c != "city"])

    before = rows("customer_id string, city string", ("A", "Rome"), ("A", "Oslo"), (None, "Bonn"))
    updates = rows(
        "customer_id string, city string, updated_at timestamp_ntz, update_id long",
        ("A", "Paris", _time(9), 5), ("A", "Rome", _time(3), 2), ("A", "Bern", _time(5), 3), ("A", "Kyiv", _time(5), 4),
        ("A", "Kyiv", _time(5), 4), ("B", "Lima", _time(2), 1),
    )
    versions = history.customer_versions(before, updates).orderBy("customer_id", "version").collect()
    assert [(v.customer_id, v.version, v.city, v.valid_from, v.valid_to, v.is_current) for v in versions] == [
        ("A", 1, "Rome", None, _time(5), False),
        ("A", 2, "Kyiv", _time(5), _time(9), False),
        ("A", 3, "Paris", _time(9), None, True),
        ("B", 1, "Lima", _time(2), None, True),
    ]


def test_every_sale_counts_for_the_version_of_its_time(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    versions = defaultdict(list)
    for v in jobs.scd2_dim_customer(spark, odd).collect():
        versions[v.customer_id].append(v)
    expected = defaultdict(int)
    for line in sales_lines(RawLayer.from_store_folder(spark, odd)).select("customer_id", "sale_ts").collect():
        fits = [
            v.version for v in versions[line.customer_id]
            if line.sale_ts and (v.valid_from or dt.datetime.min) <= line.sale_ts < (v.valid_to or dt.datetime.max)
        ]
        assert len(fits) <= 1
        expected[line.customer_id, fits[0] if fits else None] += 1
    got = {(r.customer_id, r.version): r.lines for r in jobs.sales_by_customer_version(spark, odd).collect()}
    assert got == expected


def test_streamed_customers_equal_the_current_versions(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    columns = ["customer_id", *star.CUSTOMER_COLS]
    streamed = jobs.stream_current_customers(spark, odd).select(columns)
    current = jobs.scd2_dim_customer(spark, odd).where("is_current").select(columns)
    assert streamed.count() > 0 and streamed.exceptAll(current).isEmpty() and current.exceptAll(streamed).isEmpty()


def test_web_shop_leaves_other_sources_as_they_are(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    summary = {r.sourcesystemkey: r for r in jobs.onboard_web_shop(spark, small).collect()}
    fact = {r["sourcesystemkey"]: r["count"] for r in jobs.fact_sales(spark, small).groupBy("sourcesystemkey").count().collect()}
    assert {source: summary[source].fact_rows for source in fact} == fact
    purchases = spark.read.parquet(f"{small}/goods_web_purchases.parquet").count()
    assert summary["WEB"].fact_rows == purchases and len(summary) == 3


def test_another_session_can_query_the_star_by_name(spark, data_dir):
    columns = jobs.publish_star_catalog(spark, os.path.join(data_dir, "sf0.001"))
    assert columns.select("table_name").distinct().count() == 6
    later = spark.newSession()
    assert later.table("factsales").join(later.table("dimcustomer"), "customerkey").count() > 0


def test_customer_360_adds_up_to_all_sales(spark):
    day = dt.datetime(2024, 5, 1)
    later = dt.datetime(2024, 6, 1)
    sales = spark.createDataFrame(
        [
            ("music", "CHN_1", Decimal("2.0000"), day),
            ("music", "CHN_1", None, later),
            ("web", "WEB_9", Decimal("5.5000"), None),
            ("goods", "NWD_x", Decimal("7.0000"), day),
            ("goods", None, Decimal("1.0000"), later),
            ("goods", "NWD_B", None, None),
        ],
        "source string, customer_id string, totalamount decimal(29,4), sale_ts timestamp_ntz",
    )
    accounts = spark.createDataFrame(
        [("CHN_1", "CHN_1", 2), ("WEB_9", "CHN_1", 2), ("NWD_B", "NWD_B", 1), ("NWD_X", "NWD_X", 1)],
        "customer_id string, master_id string, accounts long",
    )
    found = {row.master_id: tuple(row)[1:] for row in customers.customer_360(sales, accounts).collect()}
    assert found == {
        "CHN_1": (2, Decimal("2.0000"), None, Decimal("5.5000"), later),
        "NWD_B": (1, None, None, None, None),
        "NWD_X": (1, None, None, None, None),
        None: (0, None, Decimal("8.0000"), None, later),
    }

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import date_key, date_parts, date_series, line_amount, namespace_key, parse_timestamp


def test_parse_timestamp_accepts_iso_forms(spark):
    df = spark.createDataFrame(
        [("2021-03-04",), ("2021-03-04T05:06:07.123",), ("2021-03-04 05:06:07",), ("2021-01-01 10:00:00+00:00",),
         ("2300-01-01",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [
        dt.datetime(2021, 3, 4), dt.datetime(2021, 3, 4, 5, 6, 7, 123000), dt.datetime(2021, 3, 4, 5, 6, 7),
        dt.datetime(2021, 1, 1, 10), dt.datetime(2300, 1, 1),
    ]


def test_parse_timestamp_rejects_everything_else(spark):
    bad = ["2021-02-30", "junk", "", "   ", "03/04/2021", "31/12/2019", "0000-00-00 00:00:00", " 2021-01-01", None]
    df = spark.createDataFrame([(v,) for v in bad], "s string")
    assert [r[0] for r in df.select(parse_timestamp("s")).collect()] == [None] * len(bad)


def test_parse_timestamp_extra_format(spark):
    df = spark.createDataFrame([("03/04/2021",)], "s string")
    assert df.select(parse_timestamp("s", ["MM/dd/yyyy"])).first()[0] == dt.datetime(2021, 3, 4)


def test_date_key_and_parts(spark):
    days = ["2000-01-01", "2000-02-29", "2021-01-03", "2024-12-30", "2030-12-31", "2021-02-03"]
    df = spark.createDataFrame([(d,) for d in days], "s string").select(F.to_date("s").alias("d"))
    parts = date_parts("d")
    rows = df.select(date_key("d").alias("k"), *[parts[p].alias(p) for p in
                     ("year", "quarter", "month", "week", "day", "dayofweek")]).collect()
    assert [tuple(r) for r in rows] == [
        (20000101, 2000, 1, 1, 52, 1, 6),
        (20000229, 2000, 1, 2, 9, 29, 2),
        (20210103, 2021, 1, 1, 53, 3, 7),
        (20241230, 2024, 4, 12, 1, 30, 1),
        (20301231, 2030, 4, 12, 1, 31, 2),
        (20210203, 2021, 1, 2, 5, 3, 3),
    ]


def test_namespace_key_whole_numbers_and_nulls(spark):
    df = spark.createDataFrame([(3.0, 3), (None, None)], "d double, i long")
    rows = df.select(namespace_key("CHN", "d"), namespace_key("CHN", "i")).collect()
    assert [tuple(r) for r in rows] == [("CHN_3", "CHN_3"), (None, None)]


def test_line_amount_is_exact(spark):
    df = spark.createDataFrame([(3, 0.99), (None, 1.0), (2, None)], "q long, p double")
    got = [r[0] for r in df.select(line_amount("q", "p")).collect()]
    assert got == [Decimal("2.9700"), None, None]
    assert str(df.select(line_amount("q", "p")).schema[0].dataType) == "DecimalType(29,4)"


def test_date_series_bounds(spark):
    assert date_series(spark, "2021-01-05", "2021-01-01").count() == 0
    assert date_series(spark, "2000-01-01", "2030-12-31").count() == 11323

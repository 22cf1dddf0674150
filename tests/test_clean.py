import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starloom.operators.clean import (
    ColumnCollisionError, coerce_temporal, dedupe_rows, enforce_schema, normalize_columns, union_sources,
)


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "UnitPrice long, `Ship Via` long")
    assert normalize_columns(df).columns == ["unitprice", "ship_via"]


def test_normalize_columns_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` long, a_b long")
    with pytest.raises(ColumnCollisionError):
        normalize_columns(df)


def test_coerce_temporal_keeps_rows_and_other_columns(spark):
    df = spark.createDataFrame(
        [("2021-03-04", "x", "2021-03-04"), ("junk", "y", "n/a"), (None, "z", "")],
        "orderdate string, name string, starttime string",
    )
    out = coerce_temporal(df, tokens=("date",))
    assert out.count() == 3
    assert dict(out.dtypes)["starttime"] == "string"
    assert [r.orderdate for r in out.collect()] == [dt.datetime(2021, 3, 4), None, None]


def test_coerce_temporal_extra_formats(spark):
    df = spark.createDataFrame([("03/04/2021",)], "shippeddate string")
    assert coerce_temporal(df).first()[0] is None
    assert coerce_temporal(df, formats=["MM/dd/yyyy"]).first()[0] == dt.datetime(2021, 3, 4)


def test_enforce_schema_lengths_and_rounding(spark):
    df = spark.createDataFrame([("abc   ", 2.5, 0.99), ("ab", 2.7, 1.0), ("a", 3.5, None)], "t string, d double, p double")
    rows = enforce_schema(df, "t varchar(3), d int, p decimal(18,4)").collect()
    assert [tuple(r) for r in rows] == [("abc", 2, Decimal("0.9900")), ("ab", 3, Decimal("1.0000")), ("a", 4, None)]


def test_enforce_schema_rejects_long_text(spark):
    df = spark.createDataFrame([("abcd",)], "t string")
    with pytest.raises(PySparkException):
        enforce_schema(df, "t varchar(3)").collect()
    assert enforce_schema(df, "t varchar(3)", check_lengths=False).first()[0] == "abcd"


def test_enforce_schema_rejects_int_overflow(spark):
    df = spark.createDataFrame([(2**40,)], "x long")
    with pytest.raises(PySparkException):
        enforce_schema(df, "x int").collect()


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v long")
    assert union_sources([a, a]).count() == 2


def test_dedupe_null_equals_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a long, b long")
    assert dedupe_rows(df).count() == 2


def test_profile_counts_and_empty_tables(spark):
    from starloom.plans.quality import profile_table

    df = spark.createDataFrame([(1, 0.0, b"\x00"), (1, -0.0, None), (None, None, b"\x00")], "a long, b double, c binary")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in profile_table("t", df).collect()}
    assert got == {"a": (3, 1, 1), "b": (3, 1, 1), "c": (3, 1, 1)}
    empty = spark.createDataFrame([], "a long, b string")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in profile_table("e", empty).collect()}
    assert got == {"a": (0, 0, 0), "b": (0, 0, 0)}


def test_enforce_schema_fails_without_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        big = spark.createDataFrame([(2**40,), (5,)], "x long")
        with pytest.raises(PySparkException):
            enforce_schema(big, "x int").collect()
        wide = spark.createDataFrame([(1e20,)], "p double")
        with pytest.raises(PySparkException):
            enforce_schema(wide, "p decimal(18,4)").collect()
        ok = spark.createDataFrame([(2.5, 7)], "d double, x long")
        assert tuple(enforce_schema(ok, "d int, x int").first()) == (2, 7)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)

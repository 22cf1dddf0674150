from collections import Counter

from pyspark.sql import functions as F

from starloom.functions import namespace_key
from starloom.operators import joins
from starloom.operators.joins import enrich_lookup, join_lines_to_headers, lookup_surrogate_key, lookup_via_bridge


def test_lookup_multiplies_on_repeated_ids_and_keeps_misses(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "pid long")
    dim = spark.createDataFrame([("NWD_1", 10), ("NWD_1", 11)], "product_id string, productkey long")
    out = lookup_surrogate_key(fact, dim, namespace_key("NWD", F.col("pid")), "product_id", "productkey")
    got = Counter((r.pid, r.productkey) for r in out.collect())
    assert got == Counter([(1, 10), (1, 11), (2, None), (None, None)])


def test_bridge_lookup_unknown_customer_and_missing_rep(spark):
    inv = spark.createDataFrame([(100, 1), (101, 2), (102, 3)], "invoiceid long, customerid long")
    cust = spark.createDataFrame([(1, 7), (2, None)], "customerid long, supportrepid long")
    emp = spark.createDataFrame([("CHN_7", 70)], "employee_id string, employeekey long")
    out = lookup_via_bridge(inv, cust, "customerid", "customerid", "supportrepid", emp, "CHN", "employee_id", "employeekey")
    assert {(r.invoiceid, r.employeekey) for r in out.collect()} == {(100, 70), (101, None), (102, None)}


def test_header_join_drops_orphans_and_multiplies(spark):
    lines = spark.createDataFrame([(1, 5), (1, 6), (2, 7), (None, 8)], "oid long, q long")
    heads = spark.createDataFrame([(1, "a"), (1, "a"), (3, "c")], "oid long, c string")
    assert join_lines_to_headers(lines, heads, "oid").count() == 4


def test_lines_are_joined_in_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(joins, "LINES_PER_TASK", 10, raising=False)
    lines = spark.range(1000).selectExpr("id % 400 AS oid", "id AS q")
    heads = spark.range(300).selectExpr("id AS oid", "id * 2 AS c")
    joined = join_lines_to_headers(lines, heads, "oid")
    assert joined.rdd.getNumPartitions() >= 100
    assert {tuple(r) for r in joined.collect()} == {(q % 400, q, q % 400 * 2) for q in range(1000) if q % 400 < 300}


def test_enrich_keeps_unknown_codes(spark):
    tracks = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "trackid long, genreid long")
    genres = spark.createDataFrame([(10, "Rock")], "genreid long, name string")
    out = enrich_lookup(tracks, genres, "genreid", [("name", "genrename")])
    assert {(r.trackid, r.genreid, r.genrename) for r in out.collect()} == {(1, 10, "Rock"), (2, 99, None), (3, None, None)}

import random

from pyspark.sql import functions as F

from starloom.operators.keys import (
    assign_surrogate_keys, grouped_positions, grouped_rank, ntile_scores, primary_key_violations,
)


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # Values drawn from a small range so that many rows tie; some are NULL.
    return [(rnd.choice(["a", "b", "c", None]), rnd.choice([1, 2, 3, None])) for _ in range(n)]


def test_keys_same_for_any_partitioning(spark):
    rows = _rows()
    base = spark.createDataFrame(rows, "g string, v long")
    one = assign_surrogate_keys(base.coalesce(1), "k", ["g"]).collect()
    seven = assign_surrogate_keys(base.repartition(7), "k", ["g"]).collect()
    assert sorted(tuple(r) for r in one) == sorted(tuple(r) for r in seven)
    assert sorted(r.k for r in one) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), (r[1] is not None, r[1] or 0)))
    assert [(r.g, r.v) for r in sorted(one, key=lambda r: r.k)] == ordered


def test_keys_empty_input_and_start(spark):
    empty = spark.createDataFrame([], "g string")
    assert assign_surrogate_keys(empty, "k").count() == 0
    df = spark.createDataFrame([("x",), ("y",)], "g string")
    assert [r.k for r in assign_surrogate_keys(df, "k", ["g"], start=26).orderBy("k").collect()] == [26, 27]


def test_primary_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    got = {(r.id, r.row_count) for r in primary_key_violations(df, ["id"]).collect()}
    assert got == {(1, 2), (None, 1)}


def test_grouped_positions_and_ntile_match_brute_force(spark):
    rows = [(g, i) for g in ("a", "b") for i in range(23 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    pos = grouped_positions(df, ["g"], [F.col("v").desc()], "p")
    scored = pos.select("g", "v", "p", ntile_scores(F.col("p"), F.col("group_size"), 5).alias("s")).collect()
    for r in scored:
        n = 23 if r.g == "a" else 7
        assert r.p == n - r.v
        base, rem = divmod(n, 5)
        sizes = [base + 1] * rem + [base] * (5 - rem)
        bounds = [sum(sizes[: i + 1]) for i in range(5)]
        assert r.s == next(i + 1 for i, b in enumerate(bounds) if r.p <= b)


def test_grouped_rank_matches_sql_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), rnd.randint(1, 5), i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    got = {r.id: r.rank for r in grouped_rank(df, ["g"], "v", ["id"]).collect()}
    for g, v, i in rows:
        better = sum(1 for g2, v2, _ in rows if g2 == g and v2 > v)
        assert got[i] == better + 1


def test_sorted_key_check(spark, scratch):
    from starloom.operators.keys import check_primary_key, keys_proven_unique

    keyed = assign_surrogate_keys(spark.range(5000).withColumn("g", F.col("id") % 7), "k", ["g"])
    keyed.write.parquet(scratch + "/ok")
    assert keys_proven_unique(spark.read.parquet(scratch + "/ok"), "k")
    check_primary_key(spark.read.parquet(scratch + "/ok"), ["k"])

    dup = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k long").coalesce(1)
    assert not keys_proven_unique(dup, "k")
    with_null = spark.createDataFrame([(1,), (None,)], "k long").coalesce(1)
    assert not keys_proven_unique(with_null, "k")
    unsorted = spark.createDataFrame([(3,), (1,), (2,)], "k long").coalesce(1)
    assert keys_proven_unique(unsorted, "k")
    overlapping = spark.createDataFrame([(5,), (6,), (7,), (6,)], "k long").coalesce(1)
    assert not keys_proven_unique(overlapping, "k")
    check_primary_key(unsorted, ["k"])

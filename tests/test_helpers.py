import time
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.functions import namespace_key
from starloom.session import checkpoint_dir, run_concurrently


def test_run_concurrently_keeps_order_and_waits_before_raising():
    finished = []

    def slow(i):
        time.sleep(0.2)
        finished.append(i)
        return i

    def fail():
        raise RuntimeError("boom")

    assert run_concurrently([lambda i=i: slow(i) for i in range(5)]) == list(range(5))
    finished.clear()
    with pytest.raises(RuntimeError):
        run_concurrently([fail, lambda: slow(1), lambda: slow(2)])
    assert sorted(finished) == [1, 2]


def test_namespace_key_of_large_whole_doubles(spark):
    df = spark.createDataFrame([(1e20,), (2.5,)], "d double")
    got = [r[0] for r in df.select(namespace_key("CHN", "d")).collect()]
    assert got == ["CHN_100000000000000000000", "CHN_2.5"]


def test_double_ids_find_their_dimension_row(spark):
    ids = spark.createDataFrame([(3.0, Decimal("3.00"), "3.0")], "d double, e decimal(10,2), s string")
    got = ids.select(*[namespace_key("CHN", F.col(c)) for c in ids.columns]).first()
    assert tuple(got) == ("CHN_3", "CHN_3", "CHN_3.0")


def test_a_cluster_without_a_shared_folder_is_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://cluster:7077")
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)

import os

import numpy as np
from pyspark.sql import functions as F

from starloom import jobs


def test_approx_distinct_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    approx = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = {(r[0], r[1], r[2]): r[3] for r in jobs.monthly_active_customers(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_bound(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    from starloom.plans.customers import basket_sizes
    from starloom.plans.sales import sales_lines
    from starloom.plans.raw import RawLayer

    values = (
        basket_sizes(sales_lines(RawLayer.from_store_folder(spark, folder)))
        .where(F.col("value").isNotNull())
        .select("sourcesystemkey", F.col("value").cast("double").alias("v"))
        .collect()
    )
    by_source = {}
    for r in values:
        by_source.setdefault(r.sourcesystemkey, []).append(r.v)
    for r in jobs.approx_order_value_quantiles(spark, folder).collect():
        vals = np.sort(np.array(by_source[r.sourcesystemkey]))
        n = len(vals)
        assert r.baskets == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(vals, got, side="left") + 1
            hi = np.searchsorted(vals, got, side="right")
            assert got in vals
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1

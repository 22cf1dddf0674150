import datetime as dt
from decimal import Decimal

import numpy as np

from starloom.plans.forecast import forecast_monthly_revenue, last_full_month

LINE_SCHEMA = ("sourcesystemkey string, header_id long, customer_id string, product_id string, "
               "sale_ts timestamp_ntz, totalamount decimal(29,4)")


def test_forecast_on_months_held_out(spark):
    # Made-up history: a steady rise with a little noise, and one sale dated years ahead.
    rows = []
    for i in range(36):
        year, month = divmod(2015 * 12 + i, 12)
        rows.append(("CHN", year, month + 1, 100, 1000.0 + 25.0 * i + (7.0 if i % 3 else -3.0)))
    rows += [("CHN", 1996, 5, 1, 5.0), ("CHN", 2031, 5, 1, 5.0)]
    monthly = spark.createDataFrame(rows, "sourcesystemkey string, year int, month int, lines long, revenue double")
    got = forecast_monthly_revenue(monthly, "2017-06", horizon=6).orderBy("year", "month").collect()
    held_out = rows[30:36]
    assert last_full_month(monthly) == "2017-12" and last_full_month(monthly.limit(0)) is None
    assert [(r.year, r.month) for r in got] == [(y, m) for _, y, m, _, _ in held_out]
    assert max(abs(r.forecast_revenue - actual[4]) / actual[4] for r, actual in zip(got, held_out)) < 0.1

    known = [r for r in rows if (r[1], r[2]) <= (2017, 6)]
    t = np.array([(y - 2017) * 12 + m - 6 for _, y, m, _, _ in known], dtype=float)
    slope, level = np.polyfit(t, [r[4] for r in known], 1, w=np.sqrt([r[3] for r in known]))
    assert abs(got[0].forecast_revenue - (level + slope)) < 1e-6


def _purchases(customers=150, groups=5, goods=12, seed=3):
    """Made-up sales: (customer, order, product); each customer mostly buys from the goods of one group."""
    random = np.random.default_rng(seed)
    rows, order = [], 0
    for c in range(customers):
        for _ in range(4):
            order += 1
            for _ in range(3):
                group = c % groups if random.random() < 0.85 else random.integers(groups)
                rows.append((f"c{c}", order, f"p{group}_{int(goods * random.random() ** 2)}"))
            if random.random() < 0.5:
                rows.append((f"c{c}", order, "bag"))
    return rows


def _as_lines(spark, purchases):
    rows = [("NWD", o, c, p, None, Decimal("1")) for c, o, p in purchases]
    return spark.createDataFrame(rows, LINE_SCHEMA)

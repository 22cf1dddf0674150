"""Product sequences against a search of all orders in every customer's history."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from starloom.plans.sequences import product_sequences


def _expected(rows, enough: int) -> dict[tuple, int]:
    histories = {}
    for customer, product, day in rows:
        if None not in (customer, product, day):
            histories.setdefault(customer, set()).add((day, product))
    found = Counter()
    for history in histories.values():
        followed = set()
        for size in range(2, len(history) + 1):
            for chosen in itertools.combinations(sorted(history), size):
                if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:])):
                    followed.add(tuple(product for _, product in chosen))
        found.update(followed)
    return {products: customers for products, customers in found.items() if customers >= enough}


def test_sequences_match_a_full_search(spark):
    dice = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = [
        (customer, dice.choice([1, 1, 2, 3, 4, 50 + customer]), start + dt.timedelta(days=dice.randrange(6)))
        for customer in range(40)
        for _ in range(dice.randrange(1, 9))
    ]
    rows += rows[:30] + [(None, 1, start), (1, None, start), (2, 1, None)]
    customers = len({row[0] for row in rows} - {None})
    table = spark.createDataFrame(rows, "customer_id long, product_id long, bought_at timestamp_ntz")
    for min_share, min_customers in ((0.002, 4), (0.11, 1)):
        enough = max(min_customers, -int(-min_share * customers // 1))
        found = {tuple(row.products): row.customers for row in product_sequences(table, min_share, min_customers).collect()}
        assert found == _expected(rows, enough)
        assert max(map(len, found)) > 2
    assert product_sequences(table.limit(0)).isEmpty()

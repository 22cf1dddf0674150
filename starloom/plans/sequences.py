"""Products that customers buy one after another."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import stage


def product_sequences(bought: DataFrame, min_share: float = 0.002, min_customers: int = 10) -> DataFrame:
    """Sequences of two or more products that many customers follow.

    ``bought`` has ``customer_id``, ``product_id`` and ``bought_at``; rows without
    one of them are left out.  A customer follows a sequence if it bought the
    products in that order, each later than the one before, with any other
    purchases between.  Returns ``products`` and the number of ``customers``, for
    sequences that at least ``min_customers`` and ``min_share`` of all customers
    follow.

    Products that too few customers bought are in no such sequence and go first.  What is left of
    one customer's purchases becomes one row.
    """
    bought = stage(bought.select("customer_id", "product_id", "bought_at").dropna().distinct(), "purchases")
    customers = bought.agg(F.countDistinct("customer_id")).first()[0]
    enough = max(min_customers, math.ceil(Fraction(str(min_share)) * customers), 1)

    buyers = bought.groupBy("product_id").agg(F.countDistinct("customer_id").alias("buyers"))
    popular = bought.join(buyers.where(F.col("buyers") >= enough), "product_id", "left_semi")
    at_once = popular.groupBy("customer_id", "bought_at").agg(F.collect_list("product_id").alias("products"))
    histories = at_once.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("bought_at", "products"))).alias("history"))
    histories = stage(histories.select(F.col("history.products").alias("sequence")), "purchase-histories")

    # The share is taken of the rows that are left; half a customer less guards against rounding.
    share = min(1.0, (enough - 0.5) / max(histories.count(), 1))
    longest = 2**31 - 1
    found = PrefixSpan(minSupport=share, maxPatternLength=longest).findFrequentSequentialPatterns(histories)
    one_by_one = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda products: F.size(products) == 1))
    return one_by_one.where(F.col("freq") >= enough).select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers"))

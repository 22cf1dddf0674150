"""Goods-store operations: shipping, freight and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_timestamp


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each order, repeated rows counted once."""
    return orders.select("OrderID", *columns).distinct()


def shipping_delay_by_country(orders: DataFrame) -> DataFrame:
    """Whole days from order to shipment per ship country (parsed dates)."""
    shipped = distinct_orders(orders, "orderdate", "shippeddate", "shipcountry").where(F.col("orderdate").isNotNull() & F.col("shippeddate").isNotNull())
    delay = F.datediff(F.to_date("shippeddate"), F.to_date("orderdate"))
    return shipped.groupBy(F.col("shipcountry").alias("ship_country")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(delay.cast("double")).alias("avg_delay_days"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def late_shipments(raw_orders: DataFrame) -> DataFrame:
    """Orders shipped after their required date, or not shipped at all.

    Works on the delivered text: orders whose required date does not parse
    are left out, as are orders whose shipped-date text is present but does
    not parse.  Exact repeats of an order row count once.
    """
    orders = distinct_orders(raw_orders, "RequiredDate", "ShippedDate")
    required = parse_timestamp("RequiredDate")
    shipped = parse_timestamp("ShippedDate")
    status = (
        F.when(shipped.isNotNull() & (shipped > required), "late")
        .when(F.col("ShippedDate").isNull(), "unshipped")
    )
    return (
        orders.where(required.isNotNull())
        .select("OrderID", required.alias("required_date"), shipped.alias("shipped_date"), status.alias("status"))
        .where(F.col("status").isNotNull())
    )


def freight_by_ship_country(orders: DataFrame) -> DataFrame:
    """Orders, total and mean freight per ship country and shipper (exact repeats once)."""
    return distinct_orders(orders, "shipcountry", "shipvia", "freight").groupBy(
        F.col("shipcountry").alias("ship_country"), F.col("shipvia").alias("ship_via")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("freight").cast("double").alias("total_freight"),
        F.avg("freight").cast("double").alias("avg_freight"),
    )


def product_pairs_bought_together(details: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of distinct products sharing at least ``min_orders`` orders.

    Lines are reduced to distinct (order, product) first, so repeated lines
    add nothing.  The self-join on the order emits each order's product
    pairs (a < b) once; the pair counts are partially aggregated in the same
    stage before the shuffle on the pair.
    """
    basket = (
        details.where(F.col("OrderID").isNotNull() & F.col("ProductID").isNotNull())
        .select("OrderID", "ProductID").distinct()
    )
    a = basket.select(F.col("OrderID").alias("_o"), F.col("ProductID").alias("product_a"))
    b = basket.select(F.col("OrderID").alias("_o2"), F.col("ProductID").alias("product_b"))
    pairs = a.join(b, (a["_o"] == b["_o2"]) & (a["product_a"] < b["product_b"]))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def approx_top_products(details: DataFrame, share: float = 0.01) -> DataFrame:
    """Products in at least ``share`` of order-detail rows, with their counts.

    The counts are exact: a grouped count is partially aggregated per map
    partition, so even the hottest product costs one row per partition in
    the shuffle.  The row total is a scalar subquery, evaluated once and
    compared in the filter; only products above the share are returned.
    """
    total = details.agg(F.count(F.lit(1))).scalar()
    counts = details.groupBy("ProductID").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(share)).select("ProductID", "est_rows")

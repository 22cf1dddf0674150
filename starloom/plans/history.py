"""Customer history: how each customer's details changed, and sales by version.

The customer tables hold the state before any update; the update tables hold
whole rows as they stood from a point in time on.  Together they give each
customer a sequence of versions without gaps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.clean import union_sources
from starloom.plans import star

_UPDATE = [("updated_at", "updatedat", "timestamp_ntz"), ("update_id", "updateid", "bigint")]


def customer_details() -> Column:
    """A customer's details as one value."""
    return F.struct(*star.CUSTOMER_COLS).alias("details")


def conformed_updates(music: DataFrame, goods: DataFrame) -> DataFrame:
    """Both stores' cleaned customer updates on the shared columns, with
    ``updated_at`` and ``update_id``.  Updates without an id or a valid time are left out."""
    updates = union_sources([star.music_customers(music, _UPDATE), star.goods_customers(goods, _UPDATE)])
    return updates.where("customer_id IS NOT NULL AND updated_at IS NOT NULL")


def first_details(customers: DataFrame) -> DataFrame:
    """Each customer's ``details`` before any update.  Of differing rows with the
    same id, the one with the greatest values counts."""
    return customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max(customer_details()).alias("details"))


def customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per customer and version: ``version`` from 1, the details, and
    ``valid_from`` (NULL: since ever) up to but without ``valid_to`` (NULL: until ever).

    Of updates at the same time the highest id counts, and an update that
    changes nothing opens no version.
    """
    start = first_details(customers).withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    latest = F.max(F.struct("update_id", customer_details()))
    changes = updates.groupBy("customer_id", F.col("updated_at").alias("valid_from")).agg(latest.alias("update"))
    states = start.unionByName(changes.select("customer_id", "valid_from", "update.details"))

    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = (
        states.withColumns({"before": F.lag("details").over(in_time), "nth": F.row_number().over(in_time)})
        .where((F.col("nth") == 1) | ~F.col("details").eqNullSafe(F.col("before")))
    )
    return changed.select(
        "customer_id",
        F.row_number().over(in_time).alias("version"),
        "details.*",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def sales_by_customer_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines and revenue per customer version, by the details at the time of sale.

    ``lines`` are sales lines (:func:`starloom.plans.sales.sales_lines`).  Those
    that no version fits have a NULL version.  Lines are summed per customer and
    time first, so a customer with very many sales joins as fewer rows.
    """
    sold = lines.groupBy(F.col("customer_id").alias("buyer"), "sale_ts").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("totalamount").alias("revenue")
    )
    fits = (
        (F.col("buyer") == F.col("customer_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("sale_ts")))
        & (F.col("valid_to").isNull() | (F.col("sale_ts") < F.col("valid_to")))
        & F.col("sale_ts").isNotNull()
    )
    dated = versions.select("customer_id", "version", "country", "valid_from", "valid_to")
    return (
        sold.join(dated, fits, "left")
        .groupBy(F.col("buyer").alias("customer_id"), "version", "country")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    )

"""Customers' latest details, kept current from a stream of updates.

The state holds each customer's newest update and no watermark, so a late,
older update changes nothing and a repeated one is harmless.  Each micro-batch
appends the customers it changed, tagged with its batch id; a replayed batch
writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.history import customer_details, first_details
from starloom.streaming.sources import run_to_completion


def maintain_customers(updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Fold streamed updates (:func:`starloom.plans.history.conformed_updates`) into ``sink``."""
    newest = F.max(F.struct("updated_at", "update_id", customer_details()))

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = (
        updates.groupBy("customer_id").agg(newest.alias("newest")).writeStream
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changed)
    )
    return run_to_completion(writer, None, available_now)


def current_customers(spark: SparkSession, sink: str, customers: DataFrame) -> DataFrame:
    """Every customer's latest details, and ``updated_at`` (NULL if never updated)."""
    changed = spark.read.parquet(sink).groupBy("customer_id").agg(F.max_by("newest", "batch_id").alias("newest"))
    known = first_details(customers).withColumnRenamed("details", "first")
    return (
        known.join(changed, "customer_id", "full")
        .withColumn("details", F.coalesce("newest.details", "first"))
        .select("customer_id", "details.*", F.col("newest.updated_at").alias("updated_at"))
    )

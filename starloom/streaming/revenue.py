"""Daily music revenue maintained from a stream of invoices.

Invoice lines are static and pre-aggregated per invoice, so each streamed
invoice joins one row.  A stateful streaming aggregation keeps one row per
day (state bounded by the calendar span, not by the number of invoices) and
no watermark, so late invoices are folded into their own day and never
dropped.  Each micro-batch's changed days are appended with the batch id;
the current value of a day is its row from the newest batch.  A replayed
batch writes identical rows, so reading stays correct after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import parse_timestamp
from starloom.functions.keys import line_amount
from starloom.session import stage
from starloom.streaming.sources import run_to_completion


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Static per-invoice amount of the lines (NULL amounts skipped)."""
    return lines.groupBy(F.col("InvoiceId").alias("_iid")).agg(
        F.sum(line_amount("Quantity", "UnitPrice")).alias("_amount")
    )


def daily_revenue_stream(invoices_stream: DataFrame, lines: DataFrame) -> DataFrame:
    """Running (day, invoices, revenue) over invoices that have lines."""
    # Stored once, so that no batch sums up the lines again.
    totals = stage(invoice_totals(lines), "invoice-totals")
    dated = invoices_stream.select(
        "InvoiceId", F.to_date(parse_timestamp("InvoiceDate")).alias("day")
    ).where(F.col("day").isNotNull())
    joined = dated.join(totals, dated["InvoiceId"] == totals["_iid"])
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("_amount").cast("decimal(38,4)").alias("revenue"),
    )


def maintain_daily_revenue(invoices_stream: DataFrame, lines: DataFrame, sink: str,
                           checkpoint: str, available_now: bool = True, state_partitions: int | None = None):
    """Append each micro-batch's updated days, tagged with the batch id.

    The state holds one row per day, so a few state partitions suffice;
    ``state_partitions`` sets them on the first start.
    """

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = (
        daily_revenue_stream(invoices_stream, lines).writeStream
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_updates)
    )
    return run_to_completion(writer, None, available_now, invoices_stream.sparkSession, state_partitions)


def current_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The latest value of every day written by :func:`maintain_daily_revenue`."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy("day").agg(F.max_by(F.struct("invoices", "revenue"), "batch_id").alias("v"))
    return latest.select(
        "day", F.col("v.invoices").cast("bigint").alias("invoices"),
        F.col("v.revenue").cast("decimal(38,4)").alias("revenue"),
    )

"""Music fact rows produced from a stream of invoice lines.

Lines arrive as a stream; invoices, customers and the dimensions are
static.  Stream-static joins attach the header and the keys, and the parquet
file sink commits each micro-batch exactly once through its metadata log,
so a restart from the checkpoint neither loses nor repeats lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.operators.clean import clean_raw_table
from starloom.plans import star
from starloom.streaming.sources import run_to_completion


def invoice_line_fact_stream(lines_stream: DataFrame, raw: Mapping[str, DataFrame],
                             dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows (as ``fact_sales_invoices``) for a stream of raw invoice lines."""
    streamed = dict(raw)
    streamed["chinook_raw_invoice_line"] = clean_raw_table(lines_stream)
    return star.fact_sales_invoices(streamed, dims)


def load_invoice_lines_to_fact(lines_stream: DataFrame, raw: Mapping[str, DataFrame],
                               dims: Mapping[str, DataFrame], sink: str, checkpoint: str,
                               available_now: bool = True):
    """Append fact rows per micro-batch to the parquet folder ``sink``."""
    facts = invoice_line_fact_stream(lines_stream, raw, dims)
    writer = (
        facts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_to_completion(writer, sink, available_now)

"""Exact de-duplication of a stream of rows.

Every distinct row is kept in checkpointed state (no watermark), so a
repeat is dropped however far apart the copies arrive; NULL equals NULL.
The parquet file sink commits each batch once, so a restart emits no row
twice.  State grows with the number of distinct rows, which exact
de-duplication over an unbounded horizon requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.streaming.sources import run_to_completion


def dedupe_stream(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                  state_partitions: int | None = None):
    """Write each distinct row of a stream once to the parquet folder ``sink``.

    The state grows with the distinct rows; ``state_partitions`` (first
    start only) spreads it over that many state-store partitions.
    """
    deduped = rows.dropDuplicates()
    writer = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return run_to_completion(writer, sink, available_now, rows.sparkSession, state_partitions)

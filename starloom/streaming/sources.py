"""Reading a table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the parquet files of ``folder`` whose names match ``file_glob``.

    A table is one file or a folder of part files: a match that is a folder is
    streamed from the files in it.

    New files dropped into the folder arrive as new micro-batches; the
    schema is fixed up front, as streaming sources require.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def run_to_completion(writer, path: str | None = None, available_now: bool = True,
                      spark: SparkSession | None = None, state_partitions: int | None = None):
    """Start a stream writer, process what is available, and wait for it.

    ``state_partitions`` sets the number of state-store partitions of a
    stateful query for its first start only (Spark records it in the
    checkpoint, so restarts keep it); the session's setting is restored as
    soon as the query has started.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    previous = None
    if state_partitions and spark is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start(path) if path else writer.start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    return query

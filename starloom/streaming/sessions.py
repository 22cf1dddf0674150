"""Visits: runs of one user's events without a long pause, kept current from a stream.

Time is cut into slots as long as the pause that ends a visit.  A user's events
in one slot always belong together, so a slot's first and last time and its
counts are all that visits are made from.  A user therefore has no more slots
than the calendar, however many events it sends, and its events need not meet in
one task.

Each micro-batch adds what it changes in a slot; visits are joined from the slots
when they are read.  So a late event lengthens its visit, joins two or opens one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.streaming.sources import run_to_completion


def _slot(ts: Column, gap_seconds: int) -> Column:
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.floor(seconds / gap_seconds).alias("slot")


def maintain_sessions(
    events: DataFrame,
    sink: str,
    checkpoint: str,
    gap_seconds: int = 1800,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> None:
    """Write what a stream of events changes to the folder ``sink``.

    ``events`` has ``event_id``, ``user_id``, ``ts`` and ``event_type``; rows
    without a user or time are left out.  Two streaming queries run, each with its
    own folder under ``checkpoint``.  One counts events in slots, with exact repeats
    dropped.  The other finds events that were sent again with another time or type,
    which a visit must count once.  No event is too late, so their state
    grows with the number of distinct events.
    """
    spark = events.sparkSession
    seen = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", "event_id", "ts", F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("purchase")
    )

    def append(name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{sink}/{name}")

        return write

    def write_slots(batch: DataFrame, batch_id: int) -> None:
        slots = batch.groupBy("user_id", _slot(F.col("ts"), gap_seconds)).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("events"),
            F.count_if("purchase").alias("purchases"),
        )
        append("slots")(slots, batch_id)

    again = seen.groupBy("user_id", "event_id").agg(F.collect_set(F.struct("ts", "purchase")).alias("sent")).where(F.size("sent") > 1)
    for name, rows, mode, write in (
        ("slots", seen.dropDuplicates(), "append", write_slots),
        ("sent_again", again, "update", append("sent_again")),
    ):
        writer = rows.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(write)
        run_to_completion(writer, None, available_now, spark, state_partitions)


def current_sessions(spark: SparkSession, sink: str, gap_seconds: int = 1800) -> DataFrame:
    """The visits in what :func:`maintain_sessions` wrote with the same ``gap_seconds``.

    One row per visit: ``user_id``, ``session_start``, ``session_end`` and the
    numbers of distinct ``events`` and ``purchases``.
    """
    slots_schema = "user_id long, slot long, first_ts timestamp_ntz, last_ts timestamp_ntz, events long, purchases long, batch_id long"
    again_schema = "user_id long, event_id long, sent array<struct<ts: timestamp_ntz, purchase: boolean>>, batch_id long"
    # A batch that was repeated after a failure wrote the same rows again.
    written = spark.read.schema(slots_schema).parquet(f"{sink}/slots").distinct()
    slots = written.groupBy("user_id", "slot").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause_ends = F.lag("last_ts").over(in_time) + F.make_dt_interval(secs=F.lit(gap_seconds))
    opens = F.when(F.col("first_ts") <= pause_ends, 0).otherwise(1)
    visits = slots.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_time))

    # An event sent with several times counts once in each visit that it is in.
    sent = spark.read.schema(again_schema).parquet(f"{sink}/sent_again")
    sent = sent.groupBy("user_id", "event_id").agg(F.max_by("sent", F.size("sent")).alias("sent"))
    times = sent.select("user_id", "event_id", F.inline("sent")).withColumn("slot", _slot(F.col("ts"), gap_seconds))
    repeats = (
        times.join(visits.select("user_id", "slot", "visit"), ["user_id", "slot"])
        .groupBy("user_id", "visit", "event_id")
        .agg((1 - F.count(F.lit(1))).alias("events"), F.least(F.lit(0), 1 - F.count_if("purchase")).alias("purchases"))
    )
    counted = visits.select("user_id", "visit", "first_ts", "last_ts", "events", "purchases").unionByName(
        repeats.drop("event_id"), allowMissingColumns=True
    )
    return counted.groupBy("user_id", "visit").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    ).drop("visit")

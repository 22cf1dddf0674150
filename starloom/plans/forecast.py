"""Monthly revenue forecast per source.

A straight line is fitted to all months up to a stated one.  Each month weighs
as much as it has sales lines, so months that hold only a few misdated sales
hardly count.  The fit needs five weighted sums per source, which is one
aggregate however long the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_full_month(monthly: DataFrame) -> str | None:
    """The latest month (``YYYY-MM``) with a tenth or more of the sales lines that a usual month has.

    A usual month is the mean over all lines of how many their month has, so many
    later months that hold a few misdated sales each do not count.  None without
    lines.
    """
    months = monthly.groupBy("year", "month").agg(F.sum("lines").alias("n")).where("year IS NOT NULL AND n > 0")
    usual = months.agg((F.sum(F.col("n").cast("double") * F.col("n")) / F.sum("n")).alias("usual"))
    last = months.join(F.broadcast(usual), F.col("n") >= F.col("usual") / 10).agg(F.max(F.struct("year", "month")).alias("last")).first()["last"]
    return f"{last.year:04}-{last.month:02}" if last else None


def forecast_monthly_revenue(monthly: DataFrame, last_month: str, horizon: int = 3) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after ``last_month`` (``YYYY-MM``).

    ``monthly`` has (sourcesystemkey, year, month, lines, revenue).  Returns
    (sourcesystemkey, year, month, forecast_revenue, history_months, slope).
    """
    year, month = map(int, last_month.split("-"))
    # Months are counted back from the last one, which keeps the sums small.
    t = ((F.col("year") - year) * 12 + F.col("month") - month).cast("double")
    known = monthly.where(F.col("revenue").isNotNull() & (t <= 0)).select(
        "sourcesystemkey", t.alias("t"), F.col("revenue").cast("double").alias("y"), F.col("lines").alias("w")
    )
    w, t, y = F.col("w"), F.col("t"), F.col("y")
    sums = known.groupBy("sourcesystemkey").agg(
        F.count(F.lit(1)).cast("int").alias("history_months"),
        F.sum(w).alias("sw"), F.sum(w * t).alias("swt"), F.sum(w * y).alias("swy"),
        F.sum(w * t * t).alias("swtt"), F.sum(w * t * y).alias("swty"),
    )
    spread = F.col("sw") * F.col("swtt") - F.col("swt") ** 2
    slope = F.when(spread > 0, (F.col("sw") * F.col("swty") - F.col("swt") * F.col("swy")) / spread).otherwise(0.0)
    fitted = sums.withColumn("slope", slope).withColumn("level", (F.col("swy") - F.col("slope") * F.col("swt")) / F.col("sw"))
    ahead = fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    index = F.lit(year * 12 + month - 1) + F.col("h")
    return ahead.select(
        "sourcesystemkey",
        F.floor(index / 12).cast("int").alias("year"),
        (index % 12 + 1).cast("int").alias("month"),
        (F.col("level") + F.col("slope") * F.col("h")).alias("forecast_revenue"),
        "history_months",
        "slope",
    )

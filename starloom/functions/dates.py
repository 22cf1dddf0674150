"""Date and time expressions: parsing text, integer date keys, calendars."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text accepted as a timestamp: an ISO date, optionally followed by a space or
# "T", a time, a fraction of a second and a "+00:00" suffix.  Nothing is
# trimmed, so blanks around a value make it unparseable.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse text into ``timestamp_ntz``; anything unparseable gives NULL.

    ISO text (see ``ISO_TIMESTAMP_PATTERN``) is cast directly, keeping the
    wall-clock time of a ``+00:00`` suffix.  Impossible dates such as
    2021-02-30 give NULL.  ``formats`` adds Spark datetime patterns (for
    example ``"MM/dd/yyyy"``) tried in order after the ISO form.
    """
    text = _col(c)
    iso = F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.regexp_replace(text, r"\+00:00\z", "").try_cast("timestamp_ntz"),
    )
    if not formats:
        return iso
    extra = [
        F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz") for fmt in formats
    ]
    return F.coalesce(iso, *extra)


def date_key(c: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp; NULL stays NULL."""
    ts = _col(c)
    return (
        F.year(ts) * F.lit(10000) + F.month(ts) * F.lit(100) + F.dayofmonth(ts)
    ).cast("int")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date or timestamp.

    ``week`` is the ISO week number shown beside the calendar year (so
    2000-01-01 is year 2000, week 52) and ``dayofweek`` is the ISO weekday,
    Monday 1 to Sunday 7.
    """
    ts = _col(c)
    return {
        "date": F.to_date(ts),
        "year": F.year(ts).cast("int"),
        "quarter": F.quarter(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "dayofweek": (F.weekday(ts) + F.lit(1)).cast("int"),
    }


def date_series(
    spark: SparkSession, start: _dt.date | str, end: _dt.date | str
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Returns no rows when ``start`` is after ``end``.  The size is bounded by
    the two dates, so the result is safe to broadcast.  Days are generated as
    an id range split over the default parallelism.
    """
    start_d = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = max((end_d - start_d).days + 1, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("datum")
    )

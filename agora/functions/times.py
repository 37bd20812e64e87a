"""Strict event-time parsing and the canonical text form of timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Accepted event-time text: date, space or T, time, an optional fraction of up
# to six digits and an optional Z or +-HH:MM offset. Anything else is invalid.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_event_time(text: Column) -> Column:
    """Event time as a UTC timestamp; NULL for any text outside the accepted forms.

    The pattern fixes the shape; the cast then rejects impossible dates and
    times (February 30th, hour 24) and applies the offset. Text without an
    offset is read in the session zone, which the warehouse pins to UTC.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def format_ts(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC, with ``.ffffff`` only when the fraction is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


DEFAULT_FIRST_DAY = dt.date(2024, 3, 1)
DEFAULT_LAST_DAY = dt.date(2024, 4, 14)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def report_days(spark: SparkSession, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY) -> DataFrame:
    """One row per report day ``dt`` from ``first`` to ``last`` inclusive.

    Generated by Spark from the two bounds, so a single day and a multi-year
    backfill are the same call.
    """
    first, last = as_date(first), as_date(last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dt")
    )

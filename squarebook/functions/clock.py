"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1)


def moment(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_day(day: date) -> Column:
    """Return a date literal. Plain ``lit`` rejects years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def interval(length: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"INTERVAL {length // MICROSECOND} MICROSECONDS")


def elapsed(start: Column, end: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the time from ``start`` to ``end`` in multiples of ``unit``, truncated towards zero."""
    return F.call_function("div", end - start, interval(unit))


def interval_start(timestamp: Column, length: timedelta) -> Column:
    """Floor ``timestamp`` to a multiple of ``length`` since the epoch."""
    remainder_micros = F.pmod(
        elapsed(moment(EPOCH), timestamp), F.lit(length // MICROSECOND)
    )
    return timestamp - interval(MICROSECOND) * remainder_micros


def reporting_date(timestamp: Column, cutoff: time) -> Column:
    """Return the first date whose daily ``cutoff`` is at or after ``timestamp``."""
    cutoff_offset = datetime.combine(EPOCH, cutoff) - EPOCH
    return F.date_add(
        (timestamp - interval(cutoff_offset + MICROSECOND)).cast("date"), 1
    )


def days_late() -> Column:
    """Return the number of calendar days from a trade version's ``trade_date`` to its ingestion date."""
    return F.datediff(F.col("ingested_at").cast("date"), "trade_date")

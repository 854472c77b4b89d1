"""UTC days, Monday weeks, quarter-hour buckets and weekly slots.

``as_of`` is the moment a job runs for; ``D`` is its UTC date. Operators never
read the clock: every bound is a literal derived from ``as_of``, so Catalyst
folds it and pushes it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc
BUCKET_MINUTES = 15
DAY = "event_date"
_MICROS_PER_MINUTE = 60_000_000


def as_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def as_day(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return as_instant(value).date()
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip()[:10])
    return value


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def monday_of(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def report_week_start(as_of: dt.datetime) -> dt.date:
    """W0: the Monday of D - 8 days, 8 to 14 days before D."""
    return monday_of(as_of.date() - dt.timedelta(days=8))


def ts(value: dt.datetime) -> Column:
    """A timestamp literal."""
    return F.lit(value)


def in_range(col: str, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= col < end``."""
    return (F.col(col) >= ts(start)) & (F.col(col) < ts(end))


def rows_within(log: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """The log's rows with ``start <= time < end``; either may be missing.

    A log stored by day has its day in ``event_date``, and is read from the days of the range only.
    """
    stored_by_day = DAY in log.columns
    if start is not None:
        log = log.where(F.col("time") >= ts(start))
        if stored_by_day:
            log = log.where(F.col(DAY) >= F.lit(as_instant(start).date()))
    if end is not None:
        log = log.where(F.col("time") < ts(end))
        if stored_by_day:
            log = log.where(F.col(DAY) <= F.lit((as_instant(end) - dt.timedelta(microseconds=1)).date()))
    return log


def bucket_start(col: str | Column, minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the epoch-aligned ``minutes`` bucket holding the instant."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    width = minutes * _MICROS_PER_MINUTE
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_of(value: dt.datetime, minutes: int = BUCKET_MINUTES) -> dt.datetime:
    value = as_instant(value)
    base = value.replace(minute=(value.minute // minutes) * minutes, second=0, microsecond=0)
    return base


def may_be_in_weekly_slot(col: str, bucket: dt.datetime, weeks: int = 53) -> Column:
    """Whether ``col`` lies in ``bucket`` or the same quarter-hour of an earlier week.

    Ranges of plain times let the scan skip files and row groups. Times more than
    ``weeks`` weeks back all pass, so a test of the weekday and time of day must follow.
    """
    starts = [bucket - dt.timedelta(weeks=n) for n in range(weeks)]
    passes = F.col(col) < ts(starts[-1])
    for start in starts:
        passes = passes | in_range(col, start, start + dt.timedelta(minutes=BUCKET_MINUTES))
    return passes


def rows_in_weekly_slot(log: DataFrame, bucket: dt.datetime) -> DataFrame:
    """The log's rows that may lie in ``bucket`` or the same quarter-hour of an earlier week.

    A log stored by day is read from the days with that weekday only.
    """
    if DAY in log.columns:
        log = log.where(iso_weekday(DAY) == bucket.isoweekday())
    return log.where(may_be_in_weekly_slot("time", bucket))


def iso_weekday(col: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(col) + 1


def slot_columns(col: str = "date") -> list[Column]:
    """week_day (1 Monday to 7 Sunday), hour and minute of a bucket start."""
    return [iso_weekday(col).alias("week_day"), F.hour(col).alias("hour"), F.minute(col).alias("minute")]


SLOT = ["week_day", "hour", "minute"]

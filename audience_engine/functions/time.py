"""Time expressions that do not depend on the session time zone.

Run anchors are UTC instants built in Python, so comparisons against them
push down into Parquet scans as plain timestamp ranges. Calendar dates of
timestamps are computed from epoch seconds, which is the UTC date whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def midnight(day: dt.date | str) -> dt.datetime:
    """Midnight UTC starting ``day``: the run anchor ``run_ts``."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(as_instant(value)).cast("timestamp")


def date_lit(day: dt.date | str) -> Column:
    return F.lit(as_date(day)).cast("date")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_date_ceil(ts: Column | str) -> Column:
    """First UTC date whose midnight is at or after ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.ceil(F.unix_micros(c) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def on_day(ts: Column | str, day: dt.date | str) -> Column:
    """``ts`` falls on UTC date ``day``, written as a range so it pushes down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = midnight(day)
    return (c >= ts_lit(start)) & (c < ts_lit(start + dt.timedelta(days=1)))


def date_range_if_present(df, column: str, first: dt.date, last: dt.date) -> Column:
    """``first <= column <= last`` when ``df`` has that date column, else true.

    Used next to the timestamp filter so tables stored partitioned by date
    are pruned to the partitions a job needs.
    """
    if column not in df.columns:
        return F.lit(True)
    return F.col(column).between(date_lit(first), date_lit(last))


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    c = F.col(d) if isinstance(d, str) else d
    return F.unix_date(c)

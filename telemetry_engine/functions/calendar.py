"""Receive-bucket time from the integer calendar columns.

Activity rows carry their server receive time as integers (year, month, day,
hour, minutes, seconds); some stored rows hold impossible values such as hour
24 or 30 February.  These helpers build zone-free ``timestamp_ntz`` values
from the integers and yield null where the integers are not a real time, so a
malformed row is left out instead of failing the job (ANSI mode raises on
``make_timestamp_ntz``).  No helper depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def _between(col: Column, lo: int, hi: int) -> Column:
    return (col >= lo) & (col <= hi)


def bucket_second(year="year", month="month", day="day", hour="hour", minute="minutes", second="seconds") -> Column:
    """The receive second, or null when the six parts are not a real time."""
    ok = _between(_c(hour), 0, 23) & _between(_c(minute), 0, 59) & _between(_c(second), 0, 59)
    return F.when(ok, F.try_make_timestamp_ntz(_c(year), _c(month), _c(day), _c(hour), _c(minute), _c(second)))


def bucket_minute(year="year", month="month", day="day", hour="hour", minute="minutes") -> Column:
    """The receive minute, or null when the five parts are not a real minute."""
    ok = _between(_c(hour), 0, 23) & _between(_c(minute), 0, 59)
    return F.when(ok, F.try_make_timestamp_ntz(_c(year), _c(month), _c(day), _c(hour), _c(minute), F.lit(0)))


def bucket_hour(year="year", month="month", day="day", hour="hour") -> Column:
    """The receive hour, or null when the four parts are not a real hour."""
    ok = _between(_c(hour), 0, 23)
    return F.when(ok, F.try_make_timestamp_ntz(_c(year), _c(month), _c(day), _c(hour), F.lit(0), F.lit(0)))


def bucket_date(year="year", month="month", day="day") -> Column:
    """The receive date, or null when the three parts are not a real date."""
    return F.to_date(F.try_make_timestamp_ntz(_c(year), _c(month), _c(day), F.lit(0), F.lit(0), F.lit(0)))


def with_minute_ts(df: DataFrame, name: str = "minute_ts") -> DataFrame:
    """Add the receive minute built from the calendar columns, whole minutes only."""
    return df.withColumn(name, bucket_minute())


def with_time_parts(df: DataFrame, ts_col: str, shift_hours: int = 0, minute_name: str = "minutes") -> DataFrame:
    """Split a timestamp into the integer calendar columns, after an optional
    hour shift that rolls over day, month and year."""
    ts = _c(ts_col)
    if shift_hours:
        ts = F.timestamp_add("HOUR", F.lit(shift_hours), ts)
    return df.withColumns({
        "year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts),
        "hour": F.hour(ts), minute_name: F.minute(ts),
    })


def interval_seconds(delta: Column) -> Column:
    """Seconds in a day-to-second interval as a double, fractions kept.

    Subtracting two ``timestamp_ntz`` values gives such an interval without
    consulting any time zone; this turns it into a number.
    """
    return (
        F.extract(F.lit("DAY"), delta).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), delta).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), delta).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), delta).cast("double")
    )


def minute_ts_literal(when: dt.datetime) -> Column:
    """A zone-free literal for a naive datetime, floored to the minute."""
    return F.make_timestamp_ntz(
        F.lit(when.year), F.lit(when.month), F.lit(when.day), F.lit(when.hour), F.lit(when.minute), F.lit(0)
    )


def hour_parts(when: dt.datetime) -> dict[str, int]:
    """Calendar column values of the clock hour holding ``when``."""
    return {"year": when.year, "month": when.month, "day": when.day, "hour": when.hour}


def calendar_days_predicate(start: dt.datetime, stop: dt.datetime) -> Column:
    """A pushable predicate on year, month, day that keeps every row whose
    stored date lies in the days touched by ``[start, stop)``.

    It is a superset filter: rows are still checked against the exact bucket
    time afterwards.  Being a disjunction of equalities on stored columns, it
    reaches the Parquet reader and prunes day or hour partitions.
    """
    day = start.date()
    last = (stop - dt.timedelta(microseconds=1)).date()
    by_month: dict[tuple[int, int], list[int]] = {}
    while day <= last:
        by_month.setdefault((day.year, day.month), []).append(day.day)
        day += dt.timedelta(days=1)
    pred = F.lit(False)
    for (y, m), days in by_month.items():
        pred = pred | ((F.col("year") == y) & (F.col("month") == m) & F.col("day").isin(days))
    return pred

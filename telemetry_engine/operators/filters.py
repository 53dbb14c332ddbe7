"""Tenant and time predicates on the stored calendar columns.

All predicates compare stored columns with literals, so Catalyst pushes them
into the Parquet scan and prunes hour partitions of partitioned tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.functions.calendar import hour_parts


def context_predicate(context: Mapping[str, str]) -> Column:
    """All context columns equal their values exactly; a null never matches."""
    pred = F.lit(True)
    for col, value in context.items():
        pred = pred & (F.col(col) == F.lit(value))
    return pred


def filter_context(df: DataFrame, context: Mapping[str, str]) -> DataFrame:
    """Keep one tenant's rows: every column of ``context`` equals its value."""
    return df.where(context_predicate(context))


def hour_predicate(hour_start: dt.datetime) -> Column:
    pred = F.lit(True)
    for col, value in hour_parts(hour_start).items():
        pred = pred & (F.col(col) == value)
    return pred


def filter_hour(df: DataFrame, hour_start: dt.datetime) -> DataFrame:
    """Keep the rows of one clock hour."""
    return df.where(hour_predicate(hour_start))


def minute_range_predicate(start: int, stop: int, col: str = "minutes") -> Column:
    return (F.col(col) >= start) & (F.col(col) < stop)


def filter_minute_range(df: DataFrame, start: int, stop: int, col: str = "minutes") -> DataFrame:
    """Keep minutes in the half-open range ``[start, stop)``."""
    return df.where(minute_range_predicate(start, stop, col))


def floor_minute(end: dt.datetime) -> dt.datetime:
    return end.replace(second=0, microsecond=0, tzinfo=None)


def trailing_hour_predicate(end: dt.datetime, minute_col: str = "minutes") -> Column:
    """Rows in ``[end - 60 min, end)`` by their calendar columns.

    The window is two slices: minutes ``[m, 60)`` of the previous clock hour
    and ``[0, m)`` of the end's hour.  At minute 0 the second slice is empty
    and the window is the whole previous hour.
    """
    end = floor_minute(end)
    m = end.minute
    this_hour = end.replace(minute=0)
    prev_hour = this_hour - dt.timedelta(hours=1)
    pred = hour_predicate(prev_hour) & minute_range_predicate(m, 60, minute_col)
    if m > 0:
        pred = pred | (hour_predicate(this_hour) & minute_range_predicate(0, m, minute_col))
    return pred


def filter_trailing_hour(df: DataFrame, end: dt.datetime, minute_col: str = "minutes") -> DataFrame:
    """Keep the trailing hour before ``end`` in a single scan."""
    return df.where(trailing_hour_predicate(end, minute_col))

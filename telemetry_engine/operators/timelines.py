"""Per-device timelines without one task per device.

Consecutive-event logic (gaps, sessions, value changes) needs each device's
events in time order.  A window partitioned by device alone would put the
busiest device's whole history in one task.  These helpers partition by
device *and time bucket* (a day, hour or minute): within a bucket a window
does the work, and a small per-bucket summary (one row per device and
bucket) carries the state across bucket boundaries.  Choose the bucket so
that one device's events in one bucket fit a task: days suit events already
collapsed to distinct seconds (at most 86,400 a day), minutes suit raw
events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, unit: str) -> Column:
    if unit == "day":
        return F.to_date(F.col(ts))
    if unit in ("hour", "minute"):
        return F.date_trunc(unit, F.col(ts))
    raise ValueError(f"unknown bucket {unit!r}")


_COARSER = {"minute": "day", "hour": "day"}


def with_previous(
    df: DataFrame,
    device: str,
    ts: str,
    value: str | None = None,
    tie: list[Column] | None = None,
    bucket: str = "day",
) -> DataFrame:
    """Add ``_prev_ts`` (and ``_prev_value``): the previous event of the same
    device in ``(ts, *tie)`` order, across bucket boundaries.

    Within a (device, bucket) a window finds the previous event.  The first
    event of a bucket takes the last event of the device's previous non-empty
    bucket, found on a summary with one row per device and bucket: for day
    buckets by a window per device (at most one row per day), for finer
    buckets by the same method one level up (minutes within their day, then
    days), so no window ever holds more than a calendar-bounded number of a
    device's rows.  The first event of a device gets nulls.
    """
    tie = tie or []
    order = [F.col(ts)] + tie
    b = f"_b_{bucket}"
    df = df.withColumn(b, _bucket(ts, bucket))
    w = Window.partitionBy(device, b).orderBy(*order)
    df = df.withColumn("_lag_ts", F.lag(ts).over(w))
    if value is not None:
        df = df.withColumn("_lag_value", F.lag(value).over(w))

    event = F.struct(F.col(ts).alias("ts"), *([F.col(value).alias("v")] if value is not None else []))
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], event.alias("_e"))
    buckets = df.groupBy(device, b).agg(F.max(ordered).getField("_e").alias("_last"))
    if bucket == "day":
        carry = buckets.withColumn("_carry", F.lag("_last").over(Window.partitionBy(device).orderBy(b)))
    else:
        up = with_previous(buckets.withColumn("_bts", F.col(b)), device, "_bts", value="_last", bucket=_COARSER[bucket])
        carry = up.withColumn("_carry", F.col("_prev_value"))
    df = df.join(carry.select(device, b, "_carry"), [device, b], "left")
    df = df.withColumn("_prev_ts", F.coalesce(F.col("_lag_ts"), F.col("_carry.ts")))
    if value is not None:
        df = df.withColumn(
            "_prev_value", F.when(F.col("_lag_ts").isNotNull(), F.col("_lag_value")).otherwise(F.col("_carry.v"))
        )
    return df.drop("_lag_ts", "_lag_value", "_carry", b)


def carry_forward(
    df: DataFrame,
    device: str,
    ts: str,
    marker: str,
    out: str,
    tie: list[Column] | None = None,
    bucket: str = "day",
) -> DataFrame:
    """Set ``out`` to the latest non-null ``marker`` at or before each event
    of the device (e.g. the start of the session an event belongs to).
    Markers must grow with time, as session start times do."""
    tie = tie or []
    order = [F.col(ts)] + tie
    df = df.withColumn("_day", _bucket(ts, bucket))
    w_day = Window.partitionBy(device, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_within", F.max(marker).over(w_day))
    days = df.groupBy(device, "_day").agg(F.max(marker).alias("_day_marker"))
    w_days = Window.partitionBy(device).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_carried", F.max("_day_marker").over(w_days)).drop("_day_marker")
    df = df.join(days, [device, "_day"], "left")
    return df.withColumn(out, F.coalesce(F.col("_within"), F.col("_carried"))).drop("_within", "_carried", "_day")

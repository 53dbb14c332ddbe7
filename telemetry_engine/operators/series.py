"""Minute series: the 60-minute spine, gap filling, ordering and rolling sums."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_engine.functions.calendar import minute_ts_literal
from telemetry_engine.operators.filters import floor_minute

WINDOW_MINUTES = 60


def window_start(end: dt.datetime) -> dt.datetime:
    return floor_minute(end) - dt.timedelta(minutes=WINDOW_MINUTES)


def minute_spine(spark: SparkSession, end: dt.datetime) -> DataFrame:
    """The 60 minutes before ``end``: ``slot`` 0-59 and the minute start."""
    start = minute_ts_literal(window_start(end))
    return spark.range(WINDOW_MINUTES).select(
        F.col("id").cast("int").alias("slot"),
        F.timestamp_add("MINUTE", F.col("id"), start).alias("minute_ts"),
    )


def fill_minute_gaps(counts: DataFrame, end: dt.datetime, count_col: str = "txn_count") -> DataFrame:
    """Exactly 60 consecutive minutes before ``end``, 0 where ``counts`` has no row.

    ``counts`` holds at most one row per minute of the window (it is an
    aggregate restricted to that window), so broadcasting it is bounded by 60
    rows whatever the table size.
    """
    spine = minute_spine(counts.sparkSession, end)
    joined = spine.join(F.broadcast(counts.select("minute_ts", count_col)), "minute_ts", "left")
    return joined.select("slot", "minute_ts", F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col))


def order_series(df: DataFrame, start: dt.datetime | None = None) -> DataFrame:
    """Order oldest first; ``slot`` is the list position counted from ``start``."""
    if start is not None:
        base = minute_ts_literal(start)
        df = df.withColumn("slot", (minute_number(F.col("minute_ts")) - minute_number(base)).cast("int"))
    return df.orderBy("minute_ts")


def day_halo_window(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    halo: dt.timedelta,
    order_micros: Column | None = None,
) -> tuple[DataFrame, list[str]]:
    """Prepare ``df`` for a time-range window without one task per key.

    A range window partitioned only by key puts all of a hot key's history in
    one task.  Instead each row is placed in its calendar day, and the rows of
    the trailing ``halo`` before each day are copied into it as look-back
    rows (``_halo`` true).  A window partitioned by key and day then sees every
    row it needs; callers drop halo rows after computing.  The halo must not
    exceed one day.
    """
    if halo > dt.timedelta(days=1):
        raise ValueError("halo longer than a day")
    day = F.to_date(F.col(ts_col))
    own = df.withColumns({"_day": day, "_halo": F.lit(False)})
    next_day = F.date_add(day, 1)
    next_day_start = next_day.cast("timestamp_ntz")
    in_tail = F.col(ts_col) >= F.timestamp_add("SECOND", F.lit(-int(halo.total_seconds())), next_day_start)
    copied = df.where(in_tail).withColumns({"_day": next_day, "_halo": F.lit(True)})
    return own.unionByName(copied), list(keys) + ["_day"]


def minute_number(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 of a zone-free timestamp."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 1440
        + F.hour(ts).cast("long") * 60
        + F.minute(ts).cast("long")
    )


def rolling_minute_sums(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    width_minutes: int,
    include_current: bool = True,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Sum ``value_col`` over a trailing range of minutes per key.

    ``counts`` has one row per key and ``minute_ts``.  The range is
    ``[m - width + 1, m]`` with ``include_current``, else ``[m - width, m - 1]``.
    Computed with a window per key and day plus a look-back halo
    (``day_halo_window``), so one busy tenant is spread over one task per day.
    ``extra`` adds more aggregates over the same frame, as name to column
    expression over the frame (e.g. a sum of squares).
    """
    halo = dt.timedelta(minutes=width_minutes)
    framed, parts = day_halo_window(counts, keys, "minute_ts", halo)
    framed = framed.withColumn("_minute_no", minute_number(F.col("minute_ts")))
    if include_current:
        lo, hi = -(width_minutes - 1), 0
    else:
        lo, hi = -width_minutes, -1
    w = Window.partitionBy(*parts).orderBy("_minute_no").rangeBetween(lo, hi)
    cols = {f"{value_col}_rolling": F.sum(value_col).over(w)}
    for name, expr in (extra or {}).items():
        cols[name] = expr.over(w)
    out = framed.withColumns(cols).where(~F.col("_halo"))
    return out.drop("_day", "_halo", "_minute_no")

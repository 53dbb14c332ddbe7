"""Column functions: calendar buckets, time arithmetic and map conversion."""

from telemetry_engine.functions.calendar import (
    bucket_date,
    bucket_hour,
    bucket_minute,
    bucket_second,
    calendar_days_predicate,
    hour_parts,
    interval_seconds,
    minute_ts_literal,
    with_minute_ts,
    with_time_parts,
)
from telemetry_engine.functions.maps import stringify_map

__all__ = [
    "bucket_date",
    "bucket_hour",
    "bucket_minute",
    "bucket_second",
    "calendar_days_predicate",
    "hour_parts",
    "interval_seconds",
    "minute_ts_literal",
    "stringify_map",
    "with_minute_ts",
    "with_time_parts",
]

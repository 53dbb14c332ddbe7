"""Row counts by key.

Counts run as partial aggregation before the shuffle, so a hot key (one busy
device or tenant) is combined map-side and never lands in one task as raw
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine import schemas

PER_MINUTE_KEYS = schemas.CALENDAR_HOUR + schemas.CONTEXT + ["minutes"]


def count_per_minute(df: DataFrame, context_cols: Sequence[str] = schemas.CONTEXT, name: str = "txn_count") -> DataFrame:
    """Rows per clock hour, context and minute; empty minutes give no row."""
    keys = schemas.CALENDAR_HOUR + list(context_cols) + ["minutes"]
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_by_device(df: DataFrame, key: str = "device_id", name: str = "row_count") -> DataFrame:
    """Rows per device id; a null id is one group.  Rows are counted, no
    measure is summed."""
    return df.groupBy(key).agg(F.count("*").alias(name))


def count_devices(df: DataFrame, key: str = "device_id", name: str = "device_count") -> DataFrame:
    """Exact number of distinct device ids, null counted as one id."""
    return df.select(key).distinct().agg(F.count("*").alias(name))


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Exact row count; 0 for an empty table."""
    return df.agg(F.count("*").alias(name))

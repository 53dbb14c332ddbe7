"""Aggregate tables and their upkeep: build, upsert, histograms, size and
reconciliation reports.

The hourly and daily aggregate tables count transactions per receive hour
(or day), tenant context and device.  Jobs here build them from the raw
activity, refresh them by key, and cross-check them with each other and with
the raw table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_engine import schemas
from telemetry_engine.operators.counts import count_by_device, count_devices, count_rows
from telemetry_engine.session import new_work_path
from telemetry_engine.sources.tables import read_partitioned, scan_table, upsert_table, write_partitioned



# Row order inside stored aggregate files: hour, then tenant and device.
HOURLY_SORT = ["hour"] + schemas.CONTEXT + ["device_id"]


def hourly_counts(activity: DataFrame) -> DataFrame:
    """Rows per receive hour, tenant context and device (null device its own group)."""
    return activity.groupBy(*schemas.HOURLY_CELL).agg(F.count("*").alias("txn_count"))


def build_hourly_aggregates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Count current activity at the grain of the hourly aggregate table and
    write it partitioned by year, month, day; returns the stored table."""
    target = target or new_work_path(spark, "hourly_aggregator")
    write_partitioned(hourly_counts(scan_table(spark, root, "data_collector")), target, schemas.CALENDAR_DAY,
                      sort_by=HOURLY_SORT)
    return read_partitioned(spark, target, schemas.HOURLY)


BUILD_HOURLY_AGGREGATES_SQL = """
SELECT year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, device_id,
       count(*) AS txn_count
FROM data_collector GROUP BY ALL
"""


def build_daily_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Count current activity per receive day, tenant context and device.

    Computed as the hourly counts summed over hour: the partial aggregate is
    already at hourly grain, so the day roll-up shuffles little.
    """
    hourly = hourly_counts(scan_table(spark, root, "data_collector"))
    return hourly.groupBy(*schemas.DAILY_CELL).agg(F.sum("txn_count").cast("long").alias("txn_count"))


BUILD_DAILY_AGGREGATES_SQL = """
SELECT year, month, day, org_bucket, project_bucket, org_id, project_id, environment, device_id,
       count(*) AS txn_count
FROM data_collector GROUP BY ALL
"""


def upsert_hourly_aggregates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh the hourly aggregate table from current activity by cell key.

    Cells the raw table covers get the new count; other stored cells are kept.
    With no ``target`` the stored table under ``root`` is first staged into a
    new partitioned table (one row per cell: the largest non-null count when
    it repeats a cell) and the refresh is applied there.  Rerunning the
    refresh leaves the table unchanged.
    """
    if target is None:
        target = new_work_path(spark, "hourly_aggregator")
        stored = scan_table(spark, root, "hourly_aggregator")
        one_per_cell = stored.groupBy(*schemas.HOURLY_CELL).agg(F.max("txn_count").alias("txn_count"))
        write_partitioned(one_per_cell.select(*schemas.HOURLY.names), target, schemas.CALENDAR_DAY,
                          sort_by=HOURLY_SORT)
    activity = scan_table(spark, root, "data_collector").where(F.col("device_id").isNotNull())
    fresh = hourly_counts(activity)
    return upsert_table(fresh, target, schemas.HOURLY_CELL, schemas.CALENDAR_DAY, schemas.HOURLY, ts_col=None,
                        sort_by=HOURLY_SORT)


UPSERT_HOURLY_AGGREGATES_SQL = """
WITH fresh AS (
  SELECT year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, device_id,
         count(*) AS txn_count
  FROM data_collector WHERE device_id IS NOT NULL GROUP BY ALL
), old AS (
  SELECT year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, device_id,
         max(txn_count) AS txn_count
  FROM hourly_aggregator GROUP BY ALL
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM old
WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.year = old.year AND f.month = old.month AND f.day = old.day AND f.hour = old.hour
    AND f.org_bucket = old.org_bucket AND f.project_bucket = old.project_bucket AND f.org_id = old.org_id
    AND f.project_id = old.project_id AND f.environment = old.environment AND f.device_id = old.device_id)
"""


DAILY_SORT = schemas.CONTEXT + ["device_id"]


def upsert_daily_aggregates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh the daily aggregate table from current activity by cell key.

    Same rules as the hourly refresh at day grain: cells the raw table covers
    (null device ids skipped) get the new count, other stored cells keep
    theirs (the largest non-null count when the stored table repeats a cell).
    Stored cells without a device id are cells of their own and stay.
    Partitioned by year and month; a rerun leaves the table unchanged.
    """
    partition_by = ["year", "month"]
    if target is None:
        target = new_work_path(spark, "daily_aggregator")
        stored = scan_table(spark, root, "daily_aggregator")
        one_per_cell = stored.groupBy(*schemas.DAILY_CELL).agg(F.max("txn_count").alias("txn_count"))
        write_partitioned(one_per_cell.select(*schemas.DAILY.names), target, partition_by, sort_by=DAILY_SORT)
    activity = scan_table(spark, root, "data_collector").where(F.col("device_id").isNotNull())
    fresh = activity.groupBy(*schemas.DAILY_CELL).agg(F.count("*").alias("txn_count"))
    return upsert_table(fresh, target, schemas.DAILY_CELL, partition_by, schemas.DAILY, ts_col=None,
                        null_safe_key=True, sort_by=DAILY_SORT)


UPSERT_DAILY_AGGREGATES_SQL = """
WITH fresh AS (
  SELECT year, month, day, org_bucket, project_bucket, org_id, project_id, environment, device_id,
         count(*) AS txn_count
  FROM data_collector WHERE device_id IS NOT NULL GROUP BY ALL
), old AS (
  SELECT year, month, day, org_bucket, project_bucket, org_id, project_id, environment, device_id,
         max(txn_count) AS txn_count
  FROM daily_aggregator GROUP BY ALL
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM old
WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.year = old.year AND f.month = old.month AND f.day = old.day
    AND f.org_bucket = old.org_bucket AND f.project_bucket = old.project_bucket AND f.org_id = old.org_id
    AND f.project_id = old.project_id AND f.environment = old.environment AND f.device_id = old.device_id)
"""


def device_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily aggregate table per device id (rows, not summed counts)."""
    return count_by_device(scan_table(spark, root, "daily_aggregator"))


DEVICE_HISTOGRAM_SQL = "SELECT device_id, count(*) AS row_count FROM daily_aggregator GROUP BY device_id"


def device_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct device ids of the daily aggregate table, null counted as one."""
    return count_devices(scan_table(spark, root, "daily_aggregator"))


DEVICE_COUNT_SQL = "SELECT count(*) AS device_count FROM (SELECT DISTINCT device_id FROM daily_aggregator)"


def device_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw current table per device id (null is one group)."""
    return count_by_device(scan_table(spark, root, "data_collector"))


DEVICE_ROW_COUNTS_SQL = "SELECT device_id, count(*) AS row_count FROM data_collector GROUP BY device_id"


def hourly_device_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per device: rows of the hourly aggregate, transactions they carry, distinct hours."""
    hourly = scan_table(spark, root, "hourly_aggregator")
    hour_key = F.struct(*schemas.CALENDAR_HOUR)
    return hourly.groupBy("device_id").agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum("txn_count"), F.lit(0)).cast("long").alias("txn_sum"),
        F.count_distinct(hour_key).alias("hours"),
    )


HOURLY_DEVICE_HISTOGRAM_SQL = """
SELECT device_id, count(*) AS row_count, coalesce(sum(txn_count), 0) AS txn_sum,
       count(DISTINCT (year, month, day, hour)) AS hours
FROM hourly_aggregator GROUP BY device_id
"""

MAIN_TABLES = ("data_collector", "hourly_aggregator", "daily_aggregator")
SIZE_SCHEMA = "table_name string, row_count bigint"


def table_size_report(spark: SparkSession, root: str, tables=MAIN_TABLES) -> DataFrame:
    """Exact row count of each table, one row per table, in one job."""
    parts = [count_rows(scan_table(spark, root, t)).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SIZE_REPORT_SQL = """
SELECT 'data_collector' AS table_name, count(*) AS row_count FROM data_collector
UNION ALL SELECT 'hourly_aggregator', count(*) FROM hourly_aggregator
UNION ALL SELECT 'daily_aggregator', count(*) FROM daily_aggregator
"""


class TableCountError(RuntimeError):
    """A table could not be counted; ``counts`` holds the tables finished before it."""

    def __init__(self, table: str, counts: list[tuple[str, int, float]], cause: Exception):
        done = ", ".join(f"{t}={n}" for t, n, _ in counts) or "none"
        super().__init__(f"counting {table} failed after {done}: {cause}")
        self.table = table
        self.counts = counts


def table_size_report_timed(spark: SparkSession, root: str, tables=MAIN_TABLES) -> DataFrame:
    """Count tables one after another, each with its wall-clock seconds.

    One Spark action per table, in the given order.  If a table cannot be
    read, ``TableCountError`` is raised carrying the finished counts.
    """
    finished: list[tuple[str, int, float]] = []
    for t in tables:
        began = time.perf_counter()
        try:
            n = scan_table(spark, root, t).count()
        except Exception as exc:
            raise TableCountError(t, finished, exc) from exc
        finished.append((t, n, round(time.perf_counter() - began, 2)))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("elapsed_s", T.DoubleType()),
    ])
    return spark.createDataFrame(finished, schema)


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored receive hour in each activity table, with the hour's share."""
    parts = []
    for t in ("data_collector", "data_collector2"):
        parts.append(
            scan_table(spark, root, t).groupBy(*schemas.CALENDAR_HOUR).agg(F.count("*").alias("row_count"))
            .withColumn("table_name", F.lit(t))
        )
    hours = parts[0].unionByName(parts[1])
    # One row per stored hour: a table's window holds its hours, not its rows.
    total = F.sum("row_count").over(Window.partitionBy("table_name"))
    return hours.select(
        "table_name", *schemas.CALENDAR_HOUR, "row_count", (F.col("row_count") / total).alias("share"),
    )


PARTITION_ROW_COUNTS_SQL = """
WITH h AS (
  SELECT 'data_collector' AS table_name, year, month, day, hour, count(*) AS row_count FROM data_collector GROUP BY ALL
  UNION ALL
  SELECT 'data_collector2', year, month, day, hour, count(*) FROM data_collector2 GROUP BY ALL
)
SELECT table_name, year, month, day, hour, row_count,
       row_count / sum(row_count) OVER (PARTITION BY table_name) AS share
FROM h
"""


def _null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[c for c in left.columns if c not in keys])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    joined = l.join(r, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[c for c in joined.columns if not c.startswith("_l_") and not c.startswith("_r_")],
    )


def hourly_vs_daily_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Daily cells where the hourly table summed over hour disagrees with the daily table."""
    hourly = scan_table(spark, root, "hourly_aggregator")
    daily = scan_table(spark, root, "daily_aggregator")
    h = hourly.groupBy(*schemas.DAILY_CELL).agg(F.sum("txn_count").alias("hourly_sum"))
    d = daily.groupBy(*schemas.DAILY_CELL).agg(F.sum("txn_count").alias("daily_sum"))
    # Both sides are one row per cell, so the join has no hot key.
    j = _null_safe_full_join(h, d, list(schemas.DAILY_CELL))
    differs = F.col("hourly_sum").isNull() | F.col("daily_sum").isNull() | (F.col("hourly_sum") != F.col("daily_sum"))
    return j.where(differs).select(*schemas.DAILY_CELL, "hourly_sum", "daily_sum")


HOURLY_VS_DAILY_RECONCILE_SQL = """
WITH h AS (
  SELECT year, month, day, org_bucket, project_bucket, org_id, project_id, environment, device_id,
         sum(txn_count) AS hourly_sum
  FROM hourly_aggregator GROUP BY ALL
), d AS (
  SELECT year, month, day, org_bucket, project_bucket, org_id, project_id, environment, device_id,
         sum(txn_count) AS daily_sum
  FROM daily_aggregator GROUP BY ALL
), j AS (
  SELECT coalesce(h.year, d.year) AS year, coalesce(h.month, d.month) AS month, coalesce(h.day, d.day) AS day,
         coalesce(h.org_bucket, d.org_bucket) AS org_bucket, coalesce(h.project_bucket, d.project_bucket) AS project_bucket,
         coalesce(h.org_id, d.org_id) AS org_id, coalesce(h.project_id, d.project_id) AS project_id,
         coalesce(h.environment, d.environment) AS environment,
         CASE WHEN h.year IS NOT NULL THEN h.device_id ELSE d.device_id END AS device_id,
         h.hourly_sum, d.daily_sum
  FROM h FULL OUTER JOIN d
    ON h.year = d.year AND h.month = d.month AND h.day = d.day AND h.org_bucket = d.org_bucket
   AND h.project_bucket = d.project_bucket AND h.org_id = d.org_id AND h.project_id = d.project_id
   AND h.environment = d.environment AND h.device_id IS NOT DISTINCT FROM d.device_id
)
SELECT * FROM j WHERE hourly_sum IS NULL OR daily_sum IS NULL OR hourly_sum <> daily_sum
"""


def raw_vs_hourly_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per stored hour: raw transactions against the hourly aggregate's total."""
    raw = scan_table(spark, root, "data_collector").groupBy(*schemas.CALENDAR_HOUR).agg(F.count("*").alias("raw_count"))
    agg = scan_table(spark, root, "hourly_aggregator").groupBy(*schemas.CALENDAR_HOUR).agg(
        F.sum("txn_count").alias("agg_count")
    )
    j = raw.join(agg, schemas.CALENDAR_HOUR, "full_outer")
    raw_c = F.coalesce(F.col("raw_count"), F.lit(0)).cast("long")
    agg_c = F.coalesce(F.col("agg_count"), F.lit(0)).cast("long")
    return j.select(*schemas.CALENDAR_HOUR, raw_c.alias("raw_count"), agg_c.alias("agg_count"), (raw_c - agg_c).alias("diff"))


RAW_VS_HOURLY_RECONCILE_SQL = """
WITH r AS (SELECT year, month, day, hour, count(*) AS raw_count FROM data_collector GROUP BY ALL),
     a AS (SELECT year, month, day, hour, sum(txn_count) AS agg_count FROM hourly_aggregator GROUP BY ALL)
SELECT coalesce(r.year, a.year) AS year, coalesce(r.month, a.month) AS month, coalesce(r.day, a.day) AS day,
       coalesce(r.hour, a.hour) AS hour, coalesce(r.raw_count, 0) AS raw_count,
       CAST(coalesce(a.agg_count, 0) AS BIGINT) AS agg_count,
       coalesce(r.raw_count, 0) - CAST(coalesce(a.agg_count, 0) AS BIGINT) AS diff
FROM r FULL OUTER JOIN a USING (year, month, day, hour)
"""

HOUR_CONTEXT = schemas.CALENDAR_HOUR + schemas.CONTEXT


def unaggregated_hours(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-context hours with raw activity but no row in the hourly aggregate."""
    raw = scan_table(spark, root, "data_collector").groupBy(*HOUR_CONTEXT).agg(F.count("*").alias("raw_count"))
    covered = scan_table(spark, root, "hourly_aggregator").select(*HOUR_CONTEXT).distinct()
    return raw.join(covered, HOUR_CONTEXT, "left_anti")


UNAGGREGATED_HOURS_SQL = """
SELECT year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, count(*) AS raw_count
FROM data_collector d
WHERE NOT EXISTS (SELECT 1 FROM hourly_aggregator h
  WHERE h.year = d.year AND h.month = d.month AND h.day = d.day AND h.hour = d.hour
    AND h.org_bucket = d.org_bucket AND h.project_bucket = d.project_bucket AND h.org_id = d.org_id
    AND h.project_id = d.project_id AND h.environment = d.environment)
GROUP BY ALL
"""

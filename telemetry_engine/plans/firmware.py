"""Firmware reports: versions per organisation, changes per device, daily rollout.

Firmware text is normalised by removing surrounding white space and
lower-casing, because devices report the same version in varying case and
padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.functions.calendar import bucket_date, bucket_second
from telemetry_engine.operators.timelines import with_previous
from telemetry_engine.plans.calendar_sql import VALID_DATE, VALID_SECOND
from telemetry_engine.session import materialize
from telemetry_engine.sources.tables import scan_table


def normalise_firmware(col: str = "device_firmware") -> Column:
    """Firmware without surrounding white space, lower-cased; null stays null."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


_NORM_SQL = r"lower(regexp_replace(device_firmware, '^\s+|\s+$', '', 'g'))"


def firmware_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices and rows per organisation and normalised firmware."""
    df = scan_table(spark, root, "data_collector").withColumn("firmware", normalise_firmware())
    return df.groupBy("org_id", "firmware").agg(
        F.count_distinct("device_id").alias("device_count"), F.count("*").alias("row_count")
    )


FIRMWARE_DISTRIBUTION_SQL = f"""
SELECT org_id, {_NORM_SQL} AS firmware, count(DISTINCT device_id) AS device_count, count(*) AS row_count
FROM data_collector GROUP BY ALL
"""


def firmware_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of normalised firmware per device in receive order
    (bucket second, then device timestamp, then firmware).

    Identical (device, second, timestamp, firmware) events collapse first;
    the previous event of each device is found per device and minute with a
    carried-over last event of the previous active minute.
    """
    events = (
        scan_table(spark, root, "data_collector")
        .where(F.col("device_id").isNotNull() & F.col("device_firmware").isNotNull())
        .select("device_id", bucket_second().alias("_ts"), "timestamp", normalise_firmware().alias("firmware"))
        .where(F.col("_ts").isNotNull())
        .distinct()
    )
    events = materialize(events)
    # Device timestamps make raw events nearly unique, so a busy device's day
    # is too much for one task: order within minutes and carry across them.
    paired = with_previous(events, "device_id", "_ts", value="firmware",
                           tie=[F.col("timestamp"), F.col("firmware")], bucket="minute")
    changed = paired.where(F.col("_prev_value").isNotNull() & (F.col("_prev_value") != F.col("firmware")))
    return changed.select("device_id", F.col("_ts").alias("changed_at"),
                          F.col("_prev_value").alias("from_firmware"), F.col("firmware").alias("to_firmware"))


FIRMWARE_CHANGES_SQL = f"""
WITH e AS (
  SELECT DISTINCT device_id, make_timestamp(year, month, day, hour, minutes, seconds) AS ts, "timestamp",
         {_NORM_SQL} AS firmware
  FROM data_collector WHERE device_id IS NOT NULL AND device_firmware IS NOT NULL AND {VALID_SECOND}
), p AS (
  SELECT device_id, ts, firmware,
         lag(firmware) OVER (PARTITION BY device_id ORDER BY ts, "timestamp" NULLS FIRST, firmware) AS prev
  FROM e
)
SELECT device_id, ts AS changed_at, prev AS from_firmware, firmware AS to_firmware
FROM p WHERE prev IS NOT NULL AND prev <> firmware
"""


def firmware_rollout_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised firmware and day: devices reporting it and their share
    of all devices reporting any firmware that day."""
    rows = (
        scan_table(spark, root, "data_collector")
        .select("device_id", normalise_firmware().alias("firmware"), bucket_date().alias("day_date"))
        .where(F.col("device_id").isNotNull() & F.col("firmware").isNotNull() & F.col("day_date").isNotNull())
        .distinct()
    )
    rows = materialize(rows)
    per = rows.groupBy("firmware", "day_date").agg(F.count("*").alias("device_count"))
    day_total = rows.groupBy("day_date").agg(F.count_distinct("device_id").alias("_day_devices"))
    out = per.join(day_total, "day_date")
    return out.select("firmware", "day_date", "device_count",
                      (F.col("device_count") / F.col("_day_devices")).alias("share_of_devices"))


FIRMWARE_ROLLOUT_DAILY_SQL = f"""
WITH r AS (
  SELECT DISTINCT device_id, {_NORM_SQL} AS firmware, make_date(year, month, day) AS day_date
  FROM data_collector WHERE device_id IS NOT NULL AND device_firmware IS NOT NULL AND {VALID_DATE}
), t AS (SELECT day_date, count(DISTINCT device_id) AS n FROM r GROUP BY day_date)
SELECT firmware, day_date, count(*) AS device_count, count(*) / any_value(t.n) AS share_of_devices
FROM r JOIN t USING (day_date) GROUP BY firmware, day_date
"""


#: Hours looked at on each side of an adoption, and after which a silent device counts as lost.
IMPACT_HOURS, SILENT_AFTER_HOURS = 72, 24


def firmware_upgrade_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per firmware: devices that adopted it, their rows in the 72 hours before and
    after, and how many sent nothing from 24 to 72 hours after.

    A device adopts a firmware when it first reports it after having reported
    another.  Only adoptions with both windows inside the table's time count.
    Rows are counted by device and second before they meet the adoptions by
    device and day, so a device that sends most of the rows brings at most one
    row a second and is spread over its days.
    """
    rows = scan_table(spark, root, "data_collector").where("device_id != ''").select(
        "device_id", normalise_firmware().alias("firmware"), bucket_second().alias("ts")).where("ts is not null")
    hours = lambda n, ts: F.timestamp_add("HOUR", F.lit(n), ts)

    first = rows.groupBy("device_id", "firmware").agg(F.min("ts").alias("adopted_at"), F.max("ts").alias("last_at"))
    first = materialize(first)  # a row for each device and firmware
    ends = first.agg(F.min("adopted_at").alias("earliest"), F.max("last_at").alias("latest"))
    started = first.where("firmware is not null").groupBy("device_id").agg(F.min("adopted_at").alias("started_at"))
    adopted = (
        first.where("firmware is not null").join(started, "device_id").where("adopted_at > started_at").crossJoin(F.broadcast(ends))
        .where((hours(-IMPACT_HOURS, F.col("adopted_at")) >= F.col("earliest")) & (hours(IMPACT_HOURS, F.col("adopted_at")) <= F.col("latest")))
        .select("device_id", "firmware", "adopted_at"))

    days = F.sequence(F.to_date(hours(-IMPACT_HOURS, F.col("adopted_at"))), F.to_date(hours(IMPACT_HOURS, F.col("adopted_at"))))
    windows = adopted.withColumn("date", F.explode(days))
    seconds = rows.groupBy("device_id", "ts").agg(F.count("*").alias("txns")).withColumn("date", F.to_date("ts"))
    at, ts = F.col("adopted_at"), F.col("ts")
    before = (ts >= hours(-IMPACT_HOURS, at)) & (ts < at)
    after = (ts >= at) & (ts < hours(IMPACT_HOURS, at))
    heard = after & (ts >= hours(SILENT_AFTER_HOURS, at))
    total = lambda which: F.sum(F.when(which, F.col("txns")).otherwise(0))
    per_device = windows.join(seconds, ["device_id", "date"]).groupBy("device_id", "firmware").agg(
        total(before).alias("before"), total(after).alias("after"), total(heard).alias("heard"))
    return per_device.groupBy("firmware").agg(
        F.count("*").alias("device_count"), F.sum("before").alias("txns_before"), F.sum("after").alias("txns_after"),
        F.count_if(F.col("heard") == 0).alias("silent_devices"))


FIRMWARE_UPGRADE_IMPACT_SQL = f"""
WITH r AS (
  SELECT device_id, {_NORM_SQL} AS firmware, make_timestamp(year, month, day, hour, minutes, seconds::DOUBLE) AS ts
  FROM (SELECT * FROM data_collector WHERE device_id <> '' AND {VALID_SECOND})
), f AS (
  SELECT device_id, firmware, min(ts) AS since FROM r WHERE firmware IS NOT NULL GROUP BY ALL
), a AS (
  SELECT f.* FROM f WHERE EXISTS (SELECT 1 FROM f g WHERE g.device_id = f.device_id AND g.since < f.since)
    AND since - INTERVAL 72 HOUR >= (SELECT min(ts) FROM r) AND since + INTERVAL 72 HOUR <= (SELECT max(ts) FROM r)
), d AS (
  SELECT a.device_id, a.firmware,
         count(*) FILTER (ts < since) AS b, count(*) FILTER (ts >= since) AS c, count(*) FILTER (ts >= since + INTERVAL 24 HOUR) AS h
  FROM a JOIN r ON r.device_id = a.device_id AND ts >= since - INTERVAL 72 HOUR AND ts < since + INTERVAL 72 HOUR GROUP BY ALL
)
SELECT firmware, count(*) AS device_count, sum(b)::BIGINT AS txns_before, sum(c)::BIGINT AS txns_after,
       count(*) FILTER (h = 0) AS silent_devices
FROM d GROUP BY firmware
"""

"""Per-device reports: first and last seen, silence, gaps, sessions, cohorts,
daily and weekly actives, clock skew and late rows.

Times are receive-bucket seconds built from the calendar columns (rows
without a real time are left out), except where the device clock is the
subject (skew, late rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_engine import schemas
from telemetry_engine.functions.calendar import (
    bucket_date,
    bucket_second,
    calendar_days_predicate,
    interval_seconds,
    minute_ts_literal,
)
from telemetry_engine.operators.timelines import carry_forward, with_previous
from telemetry_engine.plans.calendar_sql import VALID_DATE, VALID_SECOND
from telemetry_engine.session import materialize
from telemetry_engine.sources.tables import scan_table



def _activity(spark, root):
    return scan_table(spark, root, "data_collector")


def _known_device():
    return F.col("device_id").isNotNull() & (F.col("device_id") != "")


def device_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per device over both activity tables: first and last receive second,
    rows, and distinct tenant contexts (legacy user ids read as org ids)."""
    cur = _activity(spark, root).select(*schemas.KEY)
    leg = scan_table(spark, root, "data_collector2").withColumnsRenamed(schemas.LEGACY_RENAMES).select(*schemas.KEY)
    both = cur.unionByName(leg).where(_known_device()).withColumn("_ts", bucket_second()).where(F.col("_ts").isNotNull())
    return both.groupBy("device_id").agg(
        F.min("_ts").alias("first_seen"),
        F.max("_ts").alias("last_seen"),
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*schemas.CONTEXT)).alias("context_count"),
    )


DEVICE_FIRST_LAST_SEEN_SQL = f"""
WITH both_tables AS (
  SELECT org_bucket, project_bucket, org_id, project_id, environment, year, month, day, hour, minutes, seconds, device_id
  FROM data_collector
  UNION ALL
  SELECT user_bucket, project_bucket, user_id, project_id, environment, year, month, day, hour, minutes, seconds, device_id
  FROM data_collector2
)
SELECT device_id, min(make_timestamp(year, month, day, hour, minutes, seconds)) AS first_seen,
       max(make_timestamp(year, month, day, hour, minutes, seconds)) AS last_seen, count(*) AS row_count,
       count(DISTINCT (org_bucket, project_bucket, org_id, project_id, environment)) AS context_count
FROM both_tables WHERE device_id IS NOT NULL AND device_id <> '' AND {VALID_SECOND}
GROUP BY device_id
"""

SILENCE_CUTOFF = dt.datetime(2026, 3, 10, 0, 0)


def silent_devices(spark: SparkSession, root: str, cutoff: dt.datetime = SILENCE_CUTOFF) -> DataFrame:
    """Devices with rows in the week before ``cutoff`` but none in its last 24 hours.

    A day-level predicate on the stored columns reaches the scan first; the
    exact second bounds are applied after.
    """
    week = cutoff - dt.timedelta(days=7)
    day = cutoff - dt.timedelta(hours=24)
    lo, mid, hi = minute_ts_literal(week), minute_ts_literal(day), minute_ts_literal(cutoff)
    rows = (
        _activity(spark, root).where(calendar_days_predicate(week, cutoff)).where(_known_device())
        .withColumn("_ts", bucket_second()).where((F.col("_ts") >= lo) & (F.col("_ts") < hi))
    )
    per = rows.groupBy("device_id").agg(
        F.max("_ts").alias("last_seen"),
        F.count("*").alias("rows_in_week"),
        F.count_if(F.col("_ts") >= mid).alias("_recent"),
    )
    return per.where(F.col("_recent") == 0).select("device_id", "last_seen", "rows_in_week")


SILENT_DEVICES_SQL = f"""
WITH r AS (
  SELECT device_id, make_timestamp(year, month, day, hour, minutes, seconds) AS ts
  FROM data_collector WHERE device_id IS NOT NULL AND device_id <> '' AND {VALID_SECOND}
)
SELECT device_id, max(ts) AS last_seen, count(*) AS rows_in_week
FROM r WHERE ts >= TIMESTAMP '2026-03-03 00:00:00' AND ts < TIMESTAMP '2026-03-10 00:00:00'
GROUP BY device_id
HAVING count(*) FILTER (WHERE ts >= TIMESTAMP '2026-03-09 00:00:00') = 0
"""


def device_activity_gaps(spark: SparkSession, root: str, min_hours: float = 6.0) -> DataFrame:
    """Silences longer than ``min_hours`` between consecutive receive seconds of a device."""
    secs = (
        _activity(spark, root).where(F.col("device_id").isNotNull())
        .select("device_id", bucket_second().alias("_ts")).where(F.col("_ts").isNotNull()).distinct()
    )
    paired = with_previous(materialize(secs), "device_id", "_ts")
    gap_h = interval_seconds(F.col("_ts") - F.col("_prev_ts")) / 3600.0
    return paired.where(F.col("_prev_ts").isNotNull()).select(
        "device_id", F.col("_prev_ts").alias("gap_start"), F.col("_ts").alias("gap_end"), gap_h.alias("gap_hours")
    ).where(F.col("gap_hours") > min_hours)


DEVICE_ACTIVITY_GAPS_SQL = f"""
WITH s AS (
  SELECT DISTINCT device_id, make_timestamp(year, month, day, hour, minutes, seconds) AS ts
  FROM data_collector WHERE device_id IS NOT NULL AND {VALID_SECOND}
), p AS (
  SELECT device_id, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS gap_start, ts AS gap_end FROM s
)
SELECT device_id, gap_start, gap_end, epoch(gap_end - gap_start) / 3600.0 AS gap_hours
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end - gap_start) > 6 * 3600
"""


def device_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each device: runs of rows with no silence over ``gap_minutes``.

    Rows are first reduced to (device, second, context) cells with counts;
    a session starts at a cell more than ``gap_minutes`` after the device's
    previous cell (day-partitioned, see ``operators.timelines``), and each
    cell takes the latest start at or before it.
    """
    cells = (
        _activity(spark, root).where(F.col("device_id").isNotNull())
        .withColumn("_ts", bucket_second()).where(F.col("_ts").isNotNull())
        .groupBy("device_id", "_ts", *schemas.CONTEXT).agg(F.count("*").alias("_n"))
        .withColumn("_ctx", F.struct(*schemas.CONTEXT))
    )
    cells = materialize(cells)
    # Cells of one second follow each other with no gap, so only the first
    # cell of a second can open a session.
    tie = [F.col("_ctx")]
    paired = with_previous(cells, "device_id", "_ts", tie=tie)
    gap_s = interval_seconds(F.col("_ts") - F.col("_prev_ts"))
    starts = materialize(paired.withColumn(
        "_start", F.when(F.col("_prev_ts").isNull() | (gap_s > gap_minutes * 60), F.col("_ts"))
    ))
    tagged = carry_forward(starts, "device_id", "_ts", "_start", "session_start", tie=tie)
    return tagged.groupBy("device_id", "session_start").agg(
        F.max("_ts").alias("session_end"),
        F.sum("_n").cast("long").alias("txn_count"),
        F.count_distinct("_ctx").alias("context_count"),
    )


DEVICE_SESSIONS_SQL = f"""
WITH r AS (
  SELECT device_id, make_timestamp(year, month, day, hour, minutes, seconds) AS ts,
         org_bucket, project_bucket, org_id, project_id, environment
  FROM data_collector WHERE device_id IS NOT NULL AND {VALID_SECOND}
), s AS (SELECT DISTINCT device_id, ts FROM r),
f AS (
  SELECT device_id, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY device_id ORDER BY ts) IS NULL
                OR epoch(ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts)) > 1800 THEN 1 ELSE 0 END AS new_s
  FROM s
), g AS (
  SELECT device_id, ts, sum(new_s) OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT r.device_id, min(r.ts) AS session_start, max(r.ts) AS session_end, count(*) AS txn_count,
       count(DISTINCT (r.org_bucket, r.project_bucket, r.org_id, r.project_id, r.environment)) AS context_count
FROM r JOIN g ON r.device_id = g.device_id AND r.ts = g.ts
GROUP BY r.device_id, g.sid
"""


def device_cohort_retention(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """Devices by first active day, and how many are active again k days later."""
    active = (
        _activity(spark, root).where(F.col("device_id").isNotNull())
        .select("device_id", bucket_date().alias("_d")).where(F.col("_d").isNotNull()).distinct()
    )
    active = materialize(active)
    # One row per device and active day, so even the busiest device adds at
    # most one row per day to the join with its first day.
    first = active.groupBy("device_id").agg(F.min("_d").alias("cohort_day"))
    active = active.join(first, "device_id")
    active = active.withColumn("day_offset", F.date_diff("_d", "cohort_day").cast("int"))
    hits = active.where(F.col("day_offset") < days).groupBy("cohort_day", "day_offset").agg(
        F.count("*").alias("active_devices")
    )
    sizes = hits.where(F.col("day_offset") == 0).select("cohort_day", F.col("active_devices").alias("cohort_size"))
    spine = sizes.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    out = spine.join(hits, ["cohort_day", "day_offset"], "left")
    return out.select("cohort_day", "day_offset", "cohort_size",
                      F.coalesce(F.col("active_devices"), F.lit(0)).cast("long").alias("active_devices"))


DEVICE_COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT device_id, make_date(year, month, day) AS d
  FROM data_collector WHERE device_id IS NOT NULL AND {VALID_DATE}
), c AS (SELECT device_id, min(d) AS cohort_day FROM a GROUP BY device_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day),
hits AS (
  SELECT c.cohort_day, CAST(a.d - c.cohort_day AS INTEGER) AS day_offset, count(*) AS active_devices
  FROM a JOIN c USING (device_id) WHERE a.d - c.cohort_day < 14 GROUP BY ALL
)
SELECT sizes.cohort_day, CAST(o AS INTEGER) AS day_offset, sizes.cohort_size,
       coalesce(hits.active_devices, 0) AS active_devices
FROM sizes CROSS JOIN range(14) t(o)
LEFT JOIN hits ON hits.cohort_day = sizes.cohort_day AND hits.day_offset = o
"""


def daily_active_devices_rolling(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Per organisation and day (first to last active day): devices active
    that day and in the trailing ``window_days``.

    The trailing distinct count avoids a distinct-in-window: each active
    (org, device, day) covers the days up to its next active day or the end
    of its window, whichever is first, so every device is counted once per
    day by a plain grouped count.
    """
    active = (
        _activity(spark, root).where(F.col("device_id").isNotNull())
        .select("org_id", "device_id", bucket_date().alias("day_date")).where(F.col("day_date").isNotNull())
        .distinct()
    )
    active = materialize(active)
    nxt = F.lead("day_date").over(Window.partitionBy("org_id", "device_id").orderBy("day_date"))
    covered_to = F.least(F.date_add("day_date", window_days - 1), F.date_sub(F.coalesce(nxt, F.date_add("day_date", window_days)), 1))
    wau = (
        active.withColumn("_to", covered_to)
        .select("org_id", F.explode(F.sequence("day_date", "_to")).alias("day_date"))
        .groupBy("org_id", "day_date").agg(F.count("*").alias("wau"))
    )
    dau = active.groupBy("org_id", "day_date").agg(F.count("*").alias("dau"))
    spans = dau.groupBy("org_id").agg(F.min("day_date").alias("_lo"), F.max("day_date").alias("_hi"))
    spine = spans.select("org_id", F.explode(F.sequence("_lo", "_hi")).alias("day_date"))
    out = spine.join(dau, ["org_id", "day_date"], "left").join(wau, ["org_id", "day_date"], "left")
    return out.select("org_id", "day_date",
                      F.coalesce(F.col("dau"), F.lit(0)).cast("long").alias("dau"),
                      F.coalesce(F.col("wau"), F.lit(0)).cast("long").alias("wau"))


DAILY_ACTIVE_DEVICES_ROLLING_SQL = f"""
WITH a AS (
  SELECT DISTINCT org_id, device_id, make_date(year, month, day) AS d
  FROM data_collector WHERE device_id IS NOT NULL AND {VALID_DATE}
), span AS (SELECT org_id, min(d) AS lo, max(d) AS hi FROM a GROUP BY org_id),
days AS (SELECT org_id, CAST(g AS DATE) AS day_date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(g))
SELECT days.org_id, days.day_date,
  (SELECT count(DISTINCT device_id) FROM a WHERE a.org_id = days.org_id AND a.d = days.day_date) AS dau,
  (SELECT count(DISTINCT device_id) FROM a WHERE a.org_id = days.org_id
      AND a.d BETWEEN days.day_date - INTERVAL 6 DAY AND days.day_date) AS wau
FROM days
"""


def _lag_seconds():
    return interval_seconds(bucket_second() - F.col("timestamp"))


def clock_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device: how far the device clock trails the receive bucket."""
    rows = (
        _activity(spark, root).where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
        .where(bucket_second().isNotNull()).withColumn("_lag", _lag_seconds())
    )
    return rows.groupBy("device_id").agg(
        F.count("*").alias("rows"),
        F.min("_lag").alias("min_lag_s"),
        F.max("_lag").alias("max_lag_s"),
        F.avg("_lag").alias("avg_lag_s"),
        F.count_if(F.col("_lag") > 3600).alias("late_rows"),
        F.count_if(F.col("_lag") < 0).alias("ahead_rows"),
    )


CLOCK_SKEW_REPORT_SQL = f"""
WITH r AS (
  SELECT device_id, epoch(make_timestamp(year, month, day, hour, minutes, seconds)) - epoch("timestamp") AS lag
  FROM data_collector WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND {VALID_SECOND}
)
SELECT device_id, count(*) AS rows, min(lag) AS min_lag_s, max(lag) AS max_lag_s, avg(lag) AS avg_lag_s,
       count(*) FILTER (WHERE lag > 3600) AS late_rows, count(*) FILTER (WHERE lag < 0) AS ahead_rows
FROM r GROUP BY device_id
"""


def late_rows(spark: SparkSession, root: str, late_s: float = 3600.0) -> DataFrame:
    """Rows whose device timestamp trails the receive bucket by more than ``late_s``."""
    rows = (
        _activity(spark, root).where(F.col("timestamp").isNotNull())
        .withColumn("bucket_ts", bucket_second()).where(F.col("bucket_ts").isNotNull())
        .withColumn("lag_s", _lag_seconds())
    )
    return rows.where(F.col("lag_s") > late_s).select(*schemas.CONTEXT, "device_id", "bucket_ts", "timestamp", "lag_s")


LATE_ROWS_SQL = f"""
WITH r AS (
  SELECT org_bucket, project_bucket, org_id, project_id, environment, device_id,
         make_timestamp(year, month, day, hour, minutes, seconds) AS bucket_ts, "timestamp"
  FROM data_collector WHERE "timestamp" IS NOT NULL AND {VALID_SECOND}
)
SELECT *, epoch(bucket_ts) - epoch("timestamp") AS lag_s FROM r WHERE epoch(bucket_ts) - epoch("timestamp") > 3600
"""


def cloned_device_ids(spark: SparkSession, root: str, within_s: int = 60) -> DataFrame:
    """Device ids that report into different organisations within ``within_s`` seconds.

    Such an id is probably used by two senders.  Repeated seconds are counted
    before anything is compared.  Each hour of a device is searched by itself,
    together with the edges of its neighbours, so no device is one task.
    """
    seconds = (
        _activity(spark, root).where(F.col("device_id") != "").withColumn("at", bucket_second()).where(F.col("at").isNotNull())
        .groupBy("device_id", "org_id", "at").agg(F.count("*").alias("rows"))
        .withColumn("second", F.unix_date(F.to_date("at")).cast("long") * 86400 + F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at"))
    )
    hour = lambda shift: F.floor((F.col("second") + shift) / 3600)
    near = seconds.withColumn("hour", F.explode(F.array_distinct(F.array(hour(-within_s), hour(0), hour(within_s)))))
    around = Window.partitionBy("device_id", "hour").orderBy("second").rangeBetween(-within_s, within_s)
    compared = near.withColumn("conflict", F.min("org_id").over(around) != F.max("org_id").over(around))
    return compared.where(F.col("conflict") & (F.col("hour") == hour(0))).groupBy("device_id").agg(
        F.sum("rows").alias("conflict_rows"),
        F.count_distinct("org_id").alias("org_count"),
        F.min("at").alias("first_conflict"),
        F.max("at").alias("last_conflict"),
    )


CLONED_DEVICE_IDS_SQL = f"""
WITH r AS (
  SELECT device_id, org_id, make_timestamp(year, month, day, hour, minutes, seconds) AS seen, count(*) AS n
  FROM data_collector WHERE device_id <> '' AND {VALID_SECOND} GROUP BY ALL
)
SELECT device_id, CAST(sum(n) AS BIGINT) AS conflict_rows, count(DISTINCT org_id) AS org_count,
       min(seen) AS first_conflict, max(seen) AS last_conflict
FROM r WHERE EXISTS (
  SELECT 1 FROM r o WHERE o.device_id = r.device_id AND o.org_id <> r.org_id
    AND o.seen BETWEEN r.seen - INTERVAL 60 SECOND AND r.seen + INTERVAL 60 SECOND)
GROUP BY device_id
"""

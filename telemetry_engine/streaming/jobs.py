"""Streaming jobs: ingest, per-minute counts, device state, hourly
aggregates, approximate active devices and trailing-hour alerts.

Each job reads its table as a stream of Parquet files under the declared
schema, keeps its state in a checkpoint folder (shared storage), and writes
to a table that a restart continues without loss or double counting.  Jobs
accept no watermark on purpose: rows count in their receive bucket however
late they arrive, so aggregation state is kept per key for the life of the
stream (the RocksDB state store provider suits that at scale).

Called with only ``(spark, root)``, a job processes every file available now
(``availableNow`` trigger) into fresh folders under the work root and returns
the resulting table; give ``target`` and ``checkpoint`` to run it against a
long-lived table, and ``once=False`` to keep it running (the started
streaming query is returned).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_engine import schemas
from telemetry_engine.functions.calendar import bucket_hour, bucket_minute
from telemetry_engine.operators.series import day_halo_window, minute_number
from telemetry_engine.plans.approximate import distinct_sketch
from telemetry_engine.plans.calendar_sql import VALID_HOUR, VALID_MINUTE, VALID_SECOND
from telemetry_engine.plans.migration import legacy_row_problems
from telemetry_engine.session import new_work_path
from telemetry_engine.sources.tables import (
    check_schema,
    read_partitioned,
    replace_cells,
    stored_schema,
    table_path,
    upsert_table,
)
from telemetry_engine.streaming.sinks import keyed_upsert


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a table as a stream, under the declared schema.

    A table stored as a folder streams every file that lands in it; a table
    stored as one file streams that file name from its folder.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1])
    if single:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _source(spark, root, table, source):
    path = source or table_path(root, table)
    check_schema(stored_schema(spark, path), schemas.TABLES[table], path)
    return path


def _run(query_builder, checkpoint: str, once: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# ----------------------------------------------------------------- ingest

def stream_ingest_legacy_activity(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    target: str | None = None,
    quarantine: str | None = None,
    checkpoint: str | None = None,
    once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest legacy activity files into a table partitioned by receive hour,
    quarantining bad rows (null key column, empty device id, impossible time).

    Both outputs use Spark's file sink, whose commit log makes every file
    count exactly once across restarts; repeats in the input are kept.
    """
    path = _source(spark, root, "data_collector2", source)
    target = target or new_work_path(spark, "legacy-ingest")
    quarantine = quarantine or new_work_path(spark, "legacy-ingest-quarantine")
    checkpoint = checkpoint or new_work_path(spark, "legacy-ingest-checkpoint")
    rows = legacy_row_problems(read_stream(spark, path, schemas.LEGACY, files_per_batch))
    good = rows.where(F.col("reason").isNull()).drop("reason")
    bad = rows.where(F.col("reason").isNotNull())
    q1 = _run(good.writeStream.format("parquet").partitionBy(*schemas.CALENDAR_HOUR).option("path", target),
              f"{checkpoint}/good", once)
    q2 = _run(bad.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/bad", once)
    if not once:
        return [q1, q2]
    return read_partitioned(spark, target, schemas.LEGACY)


STREAM_INGEST_LEGACY_ACTIVITY_SQL = f"""
SELECT * FROM data_collector2
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL AND user_bucket IS NOT NULL
  AND project_bucket IS NOT NULL AND user_id IS NOT NULL AND project_id IS NOT NULL AND environment IS NOT NULL
  AND minutes IS NOT NULL AND seconds IS NOT NULL AND device_id IS NOT NULL AND device_id <> ''
  AND {VALID_SECOND}
"""

# ------------------------------------------------------- per-minute counts

MINUTE_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.CONTEXT]
    + [T.StructField("minute_ts", T.TimestampNTZType()), T.StructField("txn_count", T.LongType()),
       T.StructField("minute_date", T.DateType())]
)


def _minute_counts_stream(spark, path, files_per_batch):
    rows = read_stream(spark, path, schemas.CURRENT, files_per_batch)
    rows = rows.select(*schemas.CONTEXT, bucket_minute().alias("minute_ts")).where(F.col("minute_ts").isNotNull())
    return rows.groupBy(*schemas.CONTEXT, "minute_ts").agg(F.count("*").alias("txn_count"))


def stream_txn_count_per_minute(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    target: str | None = None,
    checkpoint: str | None = None,
    once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per-minute transaction counts per context, kept current as activity
    arrives; the counts table is upserted by (context, minute)."""
    path = _source(spark, root, "data_collector", source)
    target = target or new_work_path(spark, "minute-counts")
    checkpoint = checkpoint or new_work_path(spark, "minute-counts-checkpoint")
    counts = _minute_counts_stream(spark, path, files_per_batch)
    sink = keyed_upsert(target, schemas.CONTEXT + ["minute_date", "minute_ts"], ["minute_date"], MINUTE_TABLE,
                        prepare=lambda b: b.withColumn("minute_date", F.to_date("minute_ts")))
    query = _run(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)
    if not once:
        return query
    return read_partitioned(spark, target, MINUTE_TABLE).drop("minute_date")


STREAM_TXN_COUNT_PER_MINUTE_SQL = f"""
SELECT org_bucket, project_bucket, org_id, project_id, environment,
       make_timestamp(year, month, day, hour, minutes, 0.0) AS minute_ts, count(*) AS txn_count
FROM data_collector WHERE {VALID_MINUTE} GROUP BY ALL
"""

# ------------------------------------------------------------ device state

DEVICE_STATE = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("device_slice", T.IntegerType()),
])
DEVICE_SLICES = 64


def stream_device_last_seen(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    target: str | None = None,
    checkpoint: str | None = None,
    once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Latest state per device: greatest device timestamp, the firmware and
    type of a row holding it (greatest by code point on ties), rows seen.

    The state is a grouped max of (timestamp, value) structs and a count, so
    it does not depend on arrival order.  The table is upserted by device,
    partitioned into hash slices of the device id.
    """
    path = _source(spark, root, "data_collector", source)
    target = target or new_work_path(spark, "device-state")
    checkpoint = checkpoint or new_work_path(spark, "device-state-checkpoint")
    rows = read_stream(spark, path, schemas.CURRENT, files_per_batch).where(F.col("device_id").isNotNull())
    state = rows.groupBy("device_id").agg(
        F.max(F.struct(F.col("timestamp"), F.col("device_firmware"))).alias("_fw"),
        F.max(F.struct(F.col("timestamp"), F.col("device_type"))).alias("_ty"),
        F.count("*").alias("row_count"),
    )
    state = state.select(
        "device_id", F.col("_fw.timestamp").alias("last_ts"), F.col("_fw.device_firmware").alias("firmware"),
        F.col("_ty.device_type").alias("device_type"), "row_count",
        F.pmod(F.xxhash64("device_id"), F.lit(DEVICE_SLICES)).cast("int").alias("device_slice"),
    )
    sink = keyed_upsert(target, ["device_slice", "device_id"], ["device_slice"], DEVICE_STATE)
    query = _run(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)
    if not once:
        return query
    return read_partitioned(spark, target, DEVICE_STATE).drop("device_slice")


STREAM_DEVICE_LAST_SEEN_SQL = """
WITH d AS (
  SELECT device_id, max("timestamp") AS last_ts, count(*) AS row_count FROM data_collector
  WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT d.device_id, d.last_ts,
  (SELECT max(c.device_firmware) FROM data_collector c WHERE c.device_id = d.device_id
     AND c."timestamp" IS NOT DISTINCT FROM d.last_ts) AS firmware,
  (SELECT max(c.device_type) FROM data_collector c WHERE c.device_id = d.device_id
     AND c."timestamp" IS NOT DISTINCT FROM d.last_ts) AS device_type,
  d.row_count
FROM d
"""

# -------------------------------------------------------- hourly aggregates


def stream_hourly_aggregates(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    target: str | None = None,
    checkpoint: str | None = None,
    once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Hourly per-device counts from the activity stream, upserted by cell
    into a table partitioned by year, month, day; a null device id is its own
    cell.  Late rows count in their hour however late they arrive."""
    path = _source(spark, root, "data_collector", source)
    target = target or new_work_path(spark, "hourly-stream")
    checkpoint = checkpoint or new_work_path(spark, "hourly-stream-checkpoint")
    rows = read_stream(spark, path, schemas.CURRENT, files_per_batch)
    counts = rows.groupBy(*schemas.HOURLY_CELL).agg(F.count("*").alias("txn_count"))
    sink = keyed_upsert(target, schemas.HOURLY_CELL, schemas.CALENDAR_DAY, schemas.HOURLY, null_safe_key=True)
    query = _run(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)
    if not once:
        return query
    return read_partitioned(spark, target, schemas.HOURLY)


STREAM_HOURLY_AGGREGATES_SQL = """
SELECT year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, device_id,
       count(*) AS txn_count
FROM data_collector GROUP BY ALL
"""

# ------------------------------------------------ approximate active devices

ACTIVE_DEVICES_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.CONTEXT]
    + [T.StructField("hour_ts", T.TimestampNTZType()), T.StructField("approx_devices", T.LongType()),
       T.StructField("hour_date", T.DateType())]
)


def stream_approx_active_devices_hourly(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    target: str | None = None,
    checkpoint: str | None = None,
    once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Approximate distinct devices per context and receive hour, from the
    stream.  The state per group is an HLL sketch; each micro-batch upserts
    the current estimate of every group it touched."""
    path = _source(spark, root, "data_collector", source)
    target = target or new_work_path(spark, "active-devices")
    checkpoint = checkpoint or new_work_path(spark, "active-devices-checkpoint")
    rows = read_stream(spark, path, schemas.CURRENT, files_per_batch)
    rows = rows.withColumn("hour_ts", bucket_hour()).where(F.col("hour_ts").isNotNull())
    sketches = rows.groupBy(*schemas.CONTEXT, "hour_ts").agg(distinct_sketch("device_id").alias("_sketch"))
    estimates = sketches.select(
        *schemas.CONTEXT, "hour_ts", F.hll_sketch_estimate("_sketch").alias("approx_devices"),
        F.to_date("hour_ts").alias("hour_date"),
    )
    sink = keyed_upsert(target, schemas.CONTEXT + ["hour_date", "hour_ts"], ["hour_date"], ACTIVE_DEVICES_TABLE)
    query = _run(estimates.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)
    if not once:
        return query
    return read_partitioned(spark, target, ACTIVE_DEVICES_TABLE).drop("hour_date")


# Exact counts: the estimate equals them for the small groups of the test tables.
STREAM_APPROX_ACTIVE_DEVICES_HOURLY_SQL = f"""
SELECT org_bucket, project_bucket, org_id, project_id, environment,
       make_timestamp(year, month, day, hour, 0, 0.0) AS hour_ts, count(DISTINCT device_id) AS approx_devices
FROM data_collector WHERE {VALID_HOUR} GROUP BY ALL
"""

# ------------------------------------------------------ trailing-hour alerts

ALERT_THRESHOLD = 60
ALERT_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.CONTEXT]
    + [T.StructField("minute_ts", T.TimestampNTZType()), T.StructField("trailing_count", T.LongType()),
       T.StructField("previous_count", T.LongType()), T.StructField("alert_date", T.DateType())]
)


def trailing_hour_crossings(counts: DataFrame, threshold: int) -> DataFrame:
    """Minutes where a context's trailing-hour count reaches ``threshold``
    from below.

    ``counts`` holds (context, minute_ts, txn_count) for minutes with rows.
    The trailing count only rises at such minutes, so the crossings are the
    active minutes m with count over ``[m-59, m]`` at or above the threshold
    and count over ``[m-60, m-1]`` below it.  Both frames share one shuffle and
    one sort.
    """
    framed, parts = day_halo_window(counts, schemas.CONTEXT, "minute_ts", dt.timedelta(minutes=60))
    by_minute = Window.partitionBy(*parts).orderBy("_minute_no")

    def total(first: int, last: int) -> Column:
        return F.coalesce(F.sum("txn_count").over(by_minute.rangeBetween(first, last)), F.lit(0)).cast("long")

    rolled = framed.withColumn("_minute_no", minute_number(F.col("minute_ts"))).withColumns(
        {"trailing_count": total(-59, 0), "previous_count": total(-60, -1)}
    )
    crossed = (F.col("trailing_count") >= threshold) & (F.col("previous_count") < threshold)
    return rolled.where(~F.col("_halo") & crossed).select(
        *schemas.CONTEXT, "minute_ts", "trailing_count", "previous_count", F.to_date("minute_ts").alias("alert_date"),
    )


def stream_per_minute_alerts(
    spark: SparkSession,
    root: str,
    threshold: int = ALERT_THRESHOLD,
    source: str | None = None,
    target: str | None = None,
    checkpoint: str | None = None,
    once: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert when a context's trailing-hour transaction count crosses
    ``threshold`` from below, kept current as activity arrives.

    Per micro-batch: the changed per-minute counts are upserted into a
    minute table; every (context, day) whose alerts could change (the day of
    a changed minute and of the hour after it) is recomputed from that table
    with a one-hour look-back, and its alerts replace the stored ones.  Late
    rows therefore move alerts to where the whole data puts them.
    """
    path = _source(spark, root, "data_collector", source)
    base = target or new_work_path(spark, "minute-alerts")
    alerts_path, minutes_path = f"{base}/alerts", f"{base}/minutes"
    checkpoint = checkpoint or new_work_path(spark, "minute-alerts-checkpoint")
    counts = _minute_counts_stream(spark, path, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("minute_date", F.to_date("minute_ts")).persist()
        upsert_table(changed, minutes_path, schemas.CONTEXT + ["minute_date", "minute_ts"], ["minute_date"],
                     MINUTE_TABLE, ts_col=None)
        touched = changed.select(*schemas.CONTEXT, F.explode(F.array(
            F.to_date("minute_ts"), F.to_date(F.timestamp_add("MINUTE", F.lit(60), F.col("minute_ts"))),
        )).alias("alert_date")).distinct()
        looked = touched.select(*schemas.CONTEXT, F.explode(F.array(
            F.col("alert_date"), F.date_sub("alert_date", 1))).alias("minute_date")).distinct()
        stored = read_partitioned(spark, minutes_path, MINUTE_TABLE)
        scope = stored.join(looked, schemas.CONTEXT + ["minute_date"], "left_semi")
        fresh = trailing_hour_crossings(scope.drop("minute_date"), threshold)
        fresh = fresh.join(touched, schemas.CONTEXT + ["alert_date"], "left_semi")
        # One marker row (null minute) per recomputed cell keeps its partition
        # in the rewrite even when the cell has no alerts left.
        markers = touched.select(*schemas.CONTEXT, F.lit(None).cast("timestamp_ntz").alias("minute_ts"),
                                 F.lit(None).cast("long").alias("trailing_count"),
                                 F.lit(None).cast("long").alias("previous_count"), "alert_date")
        replace_cells(fresh.unionByName(markers), touched, alerts_path, schemas.CONTEXT + ["alert_date"],
                      ["alert_date"], ALERT_TABLE)
        changed.unpersist()

    query = _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, once)
    if not once:
        return query
    alerts = read_partitioned(spark, alerts_path, ALERT_TABLE)
    return alerts.where(F.col("minute_ts").isNotNull()).drop("alert_date")


# The crossings over the whole table, at the default threshold.
STREAM_PER_MINUTE_ALERTS_SQL = f"""
WITH m AS (
  SELECT org_bucket, project_bucket, org_id, project_id, environment,
         make_timestamp(year, month, day, hour, minutes, 0.0) AS minute_ts, count(*) AS c
  FROM data_collector WHERE {VALID_MINUTE} GROUP BY ALL
), r AS (
  SELECT *,
    sum(c) OVER (PARTITION BY org_bucket, project_bucket, org_id, project_id, environment ORDER BY minute_ts
                 RANGE BETWEEN INTERVAL 59 MINUTE PRECEDING AND CURRENT ROW) AS cur,
    coalesce(sum(c) OVER (PARTITION BY org_bucket, project_bucket, org_id, project_id, environment ORDER BY minute_ts
                 RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0) AS prev
  FROM m
)
SELECT org_bucket, project_bucket, org_id, project_id, environment, minute_ts,
       CAST(cur AS BIGINT) AS trailing_count, CAST(prev AS BIGINT) AS previous_count
FROM r WHERE cur >= {ALERT_THRESHOLD} AND prev < {ALERT_THRESHOLD}
"""

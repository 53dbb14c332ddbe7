"""Schema migration and keyed maintenance of the current activity table.

``migrate_activity`` copies the legacy user-keyed table into the current
organisation-keyed table by key: rows with a null key column go to a
quarantine folder, the rest are converted and upserted into the current
table, partitioned by receive hour.  The legacy table is only read, and a
rerun (or a restart after a failure) gives the same target.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine import schemas
from telemetry_engine.functions.calendar import bucket_second
from telemetry_engine.operators.migration import legacy_to_current, null_key_predicate
from telemetry_engine.plans.calendar_sql import VALID_SECOND
from telemetry_engine.session import materialize, new_work_path
from telemetry_engine.sources.tables import (
    finish_pending_swap,
    latest_per_key,
    overwrite_partitions,
    read_partitioned,
    scan_table,
    upsert_table,
    within_values,
    write_partitioned,
)


def load_activity_partitioned(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the current activity under its declared schema into a table
    partitioned by receive hour; returns the stored table read back.

    A file whose columns or types differ from the declaration is refused.
    """
    target = target or new_work_path(spark, "data_collector")
    write_partitioned(scan_table(spark, root, "data_collector"), target, schemas.CALENDAR_HOUR,
                      sort_by=schemas.ACTIVITY_SORT)
    return read_partitioned(spark, target, schemas.CURRENT)


LOAD_ACTIVITY_PARTITIONED_SQL = "SELECT * FROM data_collector"


def _stage_current(spark: SparkSession, root: str, partition_by: Sequence[str] = schemas.CALENDAR_HOUR) -> str:
    """A partitioned copy of the current table, one row per key (latest
    timestamp), to migrate into.  A table has few days, so by day each task
    writes its own rows without a shuffle."""
    target = new_work_path(spark, "data_collector")
    current = latest_per_key(scan_table(spark, root, "data_collector"), schemas.KEY)
    write_partitioned(current, target, partition_by, sort_by=schemas.ACTIVITY_SORT,
                      in_place=list(partition_by) == schemas.CALENDAR_DAY)
    return target


def _quarantine_run(spark: SparkSession, quarantine: str | None, name: str) -> str:
    """A new folder for this run's quarantined rows: under ``quarantine`` when
    given (earlier runs' folders are left alone), else under the work root."""
    if quarantine is None:
        return new_work_path(spark, name)
    return f"{quarantine.rstrip('/')}/run={uuid.uuid4().hex[:12]}"


def migrate_legacy(
    spark: SparkSession,
    root: str,
    target: str,
    map_mode: str = "entry",
    quarantine: str | None = None,
    partition_by: Sequence[str] = schemas.CALENDAR_HOUR,
) -> DataFrame:
    """Upsert the legacy table under ``root`` into the current table at
    ``target``, which is partitioned by ``partition_by``; legacy rows with a null key column are written to
    a new run folder under ``quarantine`` instead.  Returns the target read
    back."""
    legacy = scan_table(spark, root, "data_collector2")
    bad = null_key_predicate(schemas.LEGACY_KEY)
    legacy.where(bad).write.parquet(_quarantine_run(spark, quarantine, "migration-quarantine"))
    rows = legacy_to_current(legacy.where(~bad), map_mode)
    return upsert_table(rows, target, schemas.KEY, partition_by, schemas.CURRENT, sort_by=schemas.ACTIVITY_SORT)


def _migrate(spark: SparkSession, root: str, target: str | None, map_mode: str) -> DataFrame:
    """Migrate into ``target``, or into a copy of the current table under ``root`` that is kept by day."""
    if target:
        return migrate_legacy(spark, root, target, map_mode)
    by_day = schemas.CALENDAR_DAY
    return migrate_legacy(spark, root, _stage_current(spark, root, by_day), map_mode, partition_by=by_day)


def migrate_activity(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy legacy activity into the current table by key, parameters as
    stringified ``k=v`` entries.  With no ``target``, the current table under
    ``root`` is first staged into a new table partitioned by day."""
    return _migrate(spark, root, target, "entry")


def migrate_activity_kv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The same migration with parameters copied key to value."""
    return _migrate(spark, root, target, "kv")


_KEY_SQL = ("year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, "
            "minutes, seconds, device_id")
_CURRENT_COLS = _KEY_SQL + ", data_points, device_firmware, device_type, transaction_id, volume_size, \"timestamp\", user_param"


def _migration_sql(map_expr: str) -> str:
    return f"""
WITH leg AS (
  SELECT year, month, day, hour, user_bucket AS org_bucket, project_bucket, user_id AS org_id, project_id,
         environment, minutes, seconds, device_id, 0 AS data_points, device_firmware, device_type,
         'txn_id' AS transaction_id, 0 AS volume_size, "timestamp", {map_expr} AS user_param
  FROM data_collector2
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL AND user_bucket IS NOT NULL
    AND project_bucket IS NOT NULL AND user_id IS NOT NULL AND project_id IS NOT NULL AND environment IS NOT NULL
    AND minutes IS NOT NULL AND seconds IS NOT NULL AND device_id IS NOT NULL
), legw AS (
  SELECT * FROM leg QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL}
      ORDER BY "timestamp" DESC NULLS LAST, device_firmware DESC NULLS LAST, device_type DESC NULLS LAST,
               list_sort(map_entries(user_param)) DESC NULLS LAST) = 1
), curw AS (
  SELECT {_CURRENT_COLS} FROM data_collector QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL}
      ORDER BY "timestamp" DESC NULLS LAST, data_points DESC NULLS LAST, device_firmware DESC NULLS LAST,
               device_type DESC NULLS LAST, transaction_id DESC NULLS LAST, volume_size DESC NULLS LAST,
               list_sort(map_entries(user_param)) DESC NULLS LAST) = 1
)
SELECT {_CURRENT_COLS} FROM legw
UNION ALL
SELECT {_CURRENT_COLS} FROM curw c WHERE NOT EXISTS (
  SELECT 1 FROM legw l WHERE l.year = c.year AND l.month = c.month AND l.day = c.day AND l.hour = c.hour
    AND l.org_bucket = c.org_bucket AND l.project_bucket = c.project_bucket AND l.org_id = c.org_id
    AND l.project_id = c.project_id AND l.environment = c.environment AND l.minutes = c.minutes
    AND l.seconds = c.seconds AND l.device_id = c.device_id)
"""


MIGRATE_ACTIVITY_SQL = _migration_sql(
    "coalesce(map_from_entries(list_transform(map_entries(user_param), lambda e: "
    "{'key': e.key || '=' || coalesce(e.value, 'null'), 'value': e.key || '=' || coalesce(e.value, 'null')})), MAP {})"
)
MIGRATE_ACTIVITY_KV_SQL = _migration_sql("coalesce(user_param, MAP {})")

VALIDATION_COLUMNS = schemas.LEGACY_KEY + ["timestamp"]


def legacy_row_problems(legacy: DataFrame) -> DataFrame:
    """Each legacy row with ``reason``: the first rule it fails (null if none).

    Rules in order: a null key column, an empty device id, calendar columns
    that are not a real second.
    """
    reason = (
        F.when(null_key_predicate(schemas.LEGACY_KEY), F.lit("null_key"))
        .when(F.col("device_id") == "", F.lit("empty_device"))
        .when(bucket_second().isNull(), F.lit("bad_time"))
    )
    return legacy.withColumn("reason", reason)


def validate_legacy_activity(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Legacy rows that cannot be stored under the key or carry an impossible
    time, each with its reason; written to a quarantine folder and read back."""
    legacy = scan_table(spark, root, "data_collector2")
    bad = legacy_row_problems(legacy).where(F.col("reason").isNotNull()).select(*VALIDATION_COLUMNS, "reason")
    folder = _quarantine_run(spark, quarantine, "legacy-quarantine")
    bad.write.parquet(folder)
    return spark.read.parquet(folder).select(*VALIDATION_COLUMNS, "reason")


VALIDATE_LEGACY_ACTIVITY_SQL = f"""
SELECT year, month, day, hour, user_bucket, project_bucket, user_id, project_id, environment, minutes, seconds,
       device_id, "timestamp",
  CASE WHEN year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL OR user_bucket IS NULL
         OR project_bucket IS NULL OR user_id IS NULL OR project_id IS NULL OR environment IS NULL
         OR minutes IS NULL OR seconds IS NULL OR device_id IS NULL THEN 'null_key'
       WHEN device_id = '' THEN 'empty_device'
       ELSE 'bad_time' END AS reason
FROM data_collector2
WHERE year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL OR user_bucket IS NULL
   OR project_bucket IS NULL OR user_id IS NULL OR project_id IS NULL OR environment IS NULL
   OR minutes IS NULL OR seconds IS NULL OR device_id IS NULL OR device_id = ''
   OR NOT ({VALID_SECOND})
"""


def dedupe_activity_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The current activity collapsed to one row per key, latest timestamp
    first, then the greatest row by the remaining columns."""
    df = scan_table(spark, root, "data_collector")
    return latest_per_key(df.where(~null_key_predicate(schemas.KEY)), schemas.KEY)


DEDUPE_ACTIVITY_BY_KEY_SQL = f"""
SELECT {_CURRENT_COLS} FROM data_collector
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL AND org_bucket IS NOT NULL
  AND project_bucket IS NOT NULL AND org_id IS NOT NULL AND project_id IS NOT NULL AND environment IS NOT NULL
  AND minutes IS NOT NULL AND seconds IS NOT NULL AND device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL}
  ORDER BY "timestamp" DESC NULLS LAST, data_points DESC NULLS LAST, device_firmware DESC NULLS LAST,
           device_type DESC NULLS LAST, transaction_id DESC NULLS LAST, volume_size DESC NULLS LAST,
           list_sort(map_entries(user_param)) DESC NULLS LAST) = 1
"""


def _legacy_keyed(spark, root):
    legacy = scan_table(spark, root, "data_collector2")
    return legacy.where(~null_key_predicate(schemas.LEGACY_KEY)).withColumnsRenamed(schemas.LEGACY_RENAMES)


def migration_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Legacy keys missing from the current table, or present there with
    none of the legacy contents (firmware, type, timestamp)."""
    content = ["device_firmware", "device_type", "timestamp"]
    legacy = materialize(_legacy_keyed(spark, root).select(*schemas.KEY, *content).distinct())
    current = materialize(scan_table(spark, root, "data_collector").select(*schemas.KEY, *content).distinct())
    keys = legacy.select(*schemas.KEY).distinct()
    present = current.select(*schemas.KEY).distinct().withColumn("_present", F.lit(True))
    cond = [legacy[k] == current[k] for k in schemas.KEY] + [legacy[c].eqNullSafe(current[c]) for c in content]
    same = legacy.join(current, cond, "left_semi").select(*schemas.KEY).distinct().withColumn("_same", F.lit(True))
    j = keys.join(present, schemas.KEY, "left").join(same, schemas.KEY, "left")
    status = F.when(F.col("_present").isNull(), F.lit("missing")).when(F.col("_same").isNull(), F.lit("differs"))
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(*schemas.KEY, "status")


MIGRATION_GAP_REPORT_SQL = f"""
WITH l AS (
  SELECT DISTINCT year, month, day, hour, user_bucket AS org_bucket, project_bucket, user_id AS org_id, project_id,
         environment, minutes, seconds, device_id, device_firmware, device_type, "timestamp"
  FROM data_collector2
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL AND user_bucket IS NOT NULL
    AND project_bucket IS NOT NULL AND user_id IS NOT NULL AND project_id IS NOT NULL AND environment IS NOT NULL
    AND minutes IS NOT NULL AND seconds IS NOT NULL AND device_id IS NOT NULL
), k AS (SELECT DISTINCT {_KEY_SQL} FROM l),
st AS (
  SELECT k.*,
    EXISTS (SELECT 1 FROM data_collector c WHERE c.year = k.year AND c.month = k.month AND c.day = k.day
      AND c.hour = k.hour AND c.org_bucket = k.org_bucket AND c.project_bucket = k.project_bucket
      AND c.org_id = k.org_id AND c.project_id = k.project_id AND c.environment = k.environment
      AND c.minutes = k.minutes AND c.seconds = k.seconds AND c.device_id = k.device_id) AS present,
    EXISTS (SELECT 1 FROM data_collector c JOIN l ON c.year = l.year AND c.month = l.month AND c.day = l.day
      AND c.hour = l.hour AND c.org_bucket = l.org_bucket AND c.project_bucket = l.project_bucket
      AND c.org_id = l.org_id AND c.project_id = l.project_id AND c.environment = l.environment
      AND c.minutes = l.minutes AND c.seconds = l.seconds AND c.device_id = l.device_id
      AND c.device_firmware IS NOT DISTINCT FROM l.device_firmware AND c.device_type IS NOT DISTINCT FROM l.device_type
      AND c."timestamp" IS NOT DISTINCT FROM l."timestamp"
      WHERE l.year = k.year AND l.month = k.month AND l.day = k.day AND l.hour = k.hour
        AND l.org_bucket = k.org_bucket AND l.project_bucket = k.project_bucket AND l.org_id = k.org_id
        AND l.project_id = k.project_id AND l.environment = k.environment AND l.minutes = k.minutes
        AND l.seconds = k.seconds AND l.device_id = k.device_id) AS same
  FROM k
)
SELECT {_KEY_SQL}, CASE WHEN NOT present THEN 'missing' ELSE 'differs' END AS status
FROM st WHERE NOT present OR NOT same
"""


def migration_hourly_check(spark: SparkSession, root: str) -> DataFrame:
    """Per receive hour: distinct legacy keys, how many exist in the current
    table, and how many are missing."""
    keys = _legacy_keyed(spark, root).select(*schemas.KEY).distinct()
    current = scan_table(spark, root, "data_collector").select(*schemas.KEY).distinct().withColumn("_in", F.lit(1))
    j = keys.join(current, schemas.KEY, "left")
    out = j.groupBy(*schemas.CALENDAR_HOUR).agg(
        F.count("*").alias("legacy_keys"), F.count("_in").alias("migrated_keys")
    )
    return out.withColumn("missing_keys", F.col("legacy_keys") - F.col("migrated_keys"))


MIGRATION_HOURLY_CHECK_SQL = f"""
WITH k AS (
  SELECT DISTINCT year, month, day, hour, user_bucket AS org_bucket, project_bucket, user_id AS org_id, project_id,
         environment, minutes, seconds, device_id
  FROM data_collector2
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL AND user_bucket IS NOT NULL
    AND project_bucket IS NOT NULL AND user_id IS NOT NULL AND project_id IS NOT NULL AND environment IS NOT NULL
    AND minutes IS NOT NULL AND seconds IS NOT NULL AND device_id IS NOT NULL
), c AS (SELECT DISTINCT {_KEY_SQL} FROM data_collector)
SELECT k.year, k.month, k.day, k.hour, count(*) AS legacy_keys, count(c.year) AS migrated_keys,
       count(*) - count(c.year) AS missing_keys
FROM k LEFT JOIN c USING ({_KEY_SQL})
GROUP BY k.year, k.month, k.day, k.hour
"""


#: Transaction id that the migration gives to the rows it copies.
MIGRATED_TRANSACTION = "txn_id"


def _repaired_params(params: Column) -> Column:
    """A parameter map whose entries stored whole (``k=v`` as key and as value) are split again.

    The map stays as it is if a key would then occur twice.
    """
    def repaired(entry: Column) -> Column:
        whole = (entry.key == entry.value) & F.contains(entry.key, F.lit("="))
        value = F.substring(entry.key, F.instr(entry.key, "=") + 1, F.length(entry.key))
        split = F.struct(F.substring_index(entry.key, "=", 1).alias("key"), F.nullif(value, F.lit("null")).alias("value"))
        return F.when(whole, split).otherwise(entry)

    entries = F.transform(F.map_entries(params), repaired)
    keys = F.transform(entries, lambda entry: entry.key)
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_entries(entries)).otherwise(params)


def repair_migrated_params(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split the free parameters that migrated rows hold as whole entries; returns the stored table.

    Only receive hours with such rows are rewritten.  They are staged and
    swapped in as by an upsert, so after a stop the next run completes the
    swap, and a run with nothing left to repair writes nothing.  Without a
    ``target`` the activity under ``root`` is stored first.
    """
    if target is None:
        target = new_work_path(spark, "data_collector")
        load_activity_partitioned(spark, root, target)
    hours = schemas.CALENDAR_HOUR
    finish_pending_swap(spark, target, hours, schemas.ACTIVITY_SORT)
    rows = read_partitioned(spark, target, schemas.CURRENT)
    migrated = F.col("transaction_id") == MIGRATED_TRANSACTION
    entries = lambda params: F.array_sort(F.map_entries(params))
    changed = migrated & (entries(_repaired_params(F.col("user_param"))) != entries(F.col("user_param")))
    touched = materialize(rows.where(changed).select(*hours).distinct())
    if touched.isEmpty():
        return rows
    affected = rows.where(within_values(touched, hours)).join(touched, list(hours), "left_semi")
    repaired = F.when(migrated, _repaired_params(F.col("user_param"))).otherwise(F.col("user_param"))
    overwrite_partitions(affected.withColumn("user_param", repaired), target, hours, schemas.ACTIVITY_SORT)
    return read_partitioned(spark, target, schemas.CURRENT)


REPAIR_MIGRATED_PARAMS_SQL = """
WITH r AS (
  SELECT *, list_transform(map_entries(user_param), lambda e: CASE
    WHEN e.key = e.value AND contains(e.key, '=') THEN {
      'key': split_part(e.key, '=', 1), 'value': nullif(substr(e.key, instr(e.key, '=') + 1), 'null')}
    ELSE e END) AS split
  FROM data_collector
)
SELECT * EXCLUDE (split) REPLACE (CASE
  WHEN transaction_id = 'txn_id' AND user_param IS NOT NULL
    AND len(list_distinct(list_transform(split, lambda e: e.key))) = len(split) THEN map_from_entries(split)
  ELSE user_param END AS user_param)
FROM r
"""

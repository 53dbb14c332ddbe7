"""Data-quality reports: repeated rows and keys, free-parameter usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_engine import schemas
from telemetry_engine.sources.tables import scan_table, split_by_shared_key


def _comparable(df: DataFrame) -> DataFrame:
    """Maps replaced by their key-sorted entries, so rows can be grouped and
    two maps with the same entries compare equal."""
    return df.select(*[
        F.array_sort(F.map_entries(F.col(f.name))).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
        for f in df.schema
    ])


def _duplicates(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    _, shared = split_by_shared_key(df, key)  # a row alone with its key repeats nothing
    distinct_rows = _comparable(shared).groupBy(*df.columns).agg(F.count("*").alias("_n"))
    per_key = distinct_rows.groupBy(*key).agg(F.count("*").alias("_variants"), F.sum("_n").alias("_rows"))
    repeats = per_key.agg(
        F.coalesce(F.sum(F.col("_rows") - F.col("_variants")), F.lit(0)).cast("long").alias("repeat_rows"),
        F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"),
    )
    total = df.agg(F.lit(table).alias("table_name"), F.count("*").alias("total_rows"))
    return total.crossJoin(repeats)  # one row each


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per activity table: rows, exact repeats, and keys held by differing rows.

    Rows that share a key are grouped on all columns (nulls equal, maps by
    their entries); the distinct rows are then grouped by key.
    """
    cur = _duplicates(scan_table(spark, root, "data_collector"), "data_collector", schemas.KEY)
    leg = _duplicates(scan_table(spark, root, "data_collector2"), "data_collector2", schemas.LEGACY_KEY)
    return cur.unionByName(leg)


def _dup_sql(table: str, cols: str, key: str) -> str:
    return f"""
  SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, CAST(sum(n) - sum(v) AS BIGINT) AS repeat_rows,
         count(*) FILTER (WHERE v >= 2) AS conflicting_keys
  FROM (SELECT {key}, count(*) AS v, sum(n) AS n
        FROM (SELECT {cols}, list_sort(map_entries(user_param)) AS up, count(*) AS n FROM {table} GROUP BY ALL)
        GROUP BY ALL)"""


_CUR_COLS = ("year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, minutes, seconds, "
             "device_id, data_points, device_firmware, device_type, transaction_id, volume_size, \"timestamp\"")
_LEG_COLS = ("year, month, day, hour, user_bucket, project_bucket, user_id, project_id, environment, minutes, seconds, "
             "device_id, device_firmware, device_type, \"timestamp\"")

DUPLICATE_ROWS_REPORT_SQL = (
    _dup_sql("data_collector", _CUR_COLS,
             "year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, minutes, seconds, device_id")
    + "\nUNION ALL"
    + _dup_sql("data_collector2", _LEG_COLS,
               "year, month, day, hour, user_bucket, project_bucket, user_id, project_id, environment, minutes, seconds, device_id")
)


def user_param_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of the legacy free-parameter maps, with its ``k=v`` text."""
    legacy = scan_table(spark, root, "data_collector2")
    entries = legacy.select("device_id", "timestamp", F.explode(F.map_entries("user_param")).alias("_e"))
    key, value = F.col("_e.key"), F.col("_e.value")
    return entries.select(
        "device_id", "timestamp", key.alias("param_key"), value.alias("param_value"),
        F.concat(key, F.lit("="), F.coalesce(value, F.lit("null"))).alias("entry"),
    )


USER_PARAM_ENTRIES_SQL = """
SELECT device_id, "timestamp", e.key AS param_key, e.value AS param_value,
       e.key || '=' || coalesce(e.value, 'null') AS entry
FROM (SELECT device_id, "timestamp", unnest(map_entries(user_param)) AS e FROM data_collector2)
"""

LONG_VALUE_CHARS = 256


def user_param_key_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per free-parameter key of the current activity: entries, distinct and
    null values, values over 256 characters, the longest value."""
    df = scan_table(spark, root, "data_collector")
    entries = df.select(F.explode(F.map_entries("user_param")).alias("_e")).select(
        F.col("_e.key").alias("param_key"), F.col("_e.value").alias("_v")
    )
    return entries.groupBy("param_key").agg(
        F.count("*").alias("rows"),
        F.count_distinct("_v").alias("distinct_values"),
        F.count_if(F.col("_v").isNull()).alias("null_values"),
        F.count_if(F.length("_v") > LONG_VALUE_CHARS).alias("long_values"),
        F.max(F.length("_v")).alias("max_len"),
    )


USER_PARAM_KEY_STATS_SQL = """
WITH e AS (SELECT unnest(map_entries(user_param)) AS e FROM data_collector)
SELECT e.key AS param_key, count(*) AS rows, count(DISTINCT e.value) AS distinct_values,
       count(*) FILTER (WHERE e.value IS NULL) AS null_values,
       count(*) FILTER (WHERE length(e.value) > 256) AS long_values,
       CAST(max(length(e.value)) AS INTEGER) AS max_len
FROM e GROUP BY e.key
"""

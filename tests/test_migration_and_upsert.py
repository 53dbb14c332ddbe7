"""Map conversion, keyed upserts, migration reruns, validation and size reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from telemetry_engine import schemas
from telemetry_engine.functions.maps import stringify_map
from telemetry_engine.plans import aggregates, migration
from telemetry_engine.session import new_work_path
from tests.helpers import current_row, legacy_row, write_tables

D = dt.datetime


def _maps(spark, value, mode):
    df = spark.createDataFrame([(value,)], "m map<string,string>")
    return df.select(stringify_map("m", mode).alias("m")).collect()[0].m


def test_map_modes(spark):
    assert _maps(spark, {"a": "1", "b": "2"}, "entry") == {"a=1": "a=1", "b=2": "b=2"}
    assert _maps(spark, {"a": "1", "b": "2"}, "kv") == {"a": "1", "b": "2"}
    assert _maps(spark, None, "entry") == {}
    assert _maps(spark, None, "kv") == {}
    assert _maps(spark, {"a": None}, "entry") == {"a=null": "a=null"}
    assert _maps(spark, {"a": None}, "kv") == {"a": None}
    # Entries that render to the same text are the same entry once written.
    assert _maps(spark, {"a": "b=c", "a=b": "c"}, "entry") == {"a=b=c": "a=b=c"}


def _table(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.CURRENT) for r in rows], schemas.CURRENT)


def _snapshot(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_migration_rerun_and_quarantine(spark):
    legacy = [
        legacy_row(D(2024, 1, 1, 1, 0, 0), "a"),
        legacy_row(D(2024, 1, 1, 1, 0, 0), "a"),  # exact repeat
        legacy_row(D(2024, 1, 1, 1, 0, 1), "b", device_firmware="old", timestamp=D(2024, 1, 1, 1, 0, 1)),
        legacy_row(D(2024, 1, 1, 1, 0, 1), "b", device_firmware="new", timestamp=D(2024, 1, 1, 1, 5, 0)),
        legacy_row(D(2024, 1, 1, 1, 0, 2), None),  # null key column: quarantined
        legacy_row(D(2024, 1, 1, 1, 0, 3), "c", user_param={"k": None}),
    ]
    current = [current_row(D(2024, 1, 1, 1, 0, 0), "a", device_firmware="cur"),
               current_row(D(2024, 1, 3, 4, 0, 0), "z")]
    root = write_tables(spark, {"data_collector2": legacy, "data_collector": current})
    target = new_work_path(spark, "migration-target")
    from telemetry_engine.plans.migration import _stage_current, migrate_legacy
    staged = _stage_current(spark, root)
    first = migrate_legacy(spark, root, staged, "entry", quarantine=target)
    rows = {r.device_id: r for r in first.collect()}
    assert set(rows) == {"a", "b", "c", "z"}
    assert rows["a"].transaction_id == "txn_id" and rows["a"].data_points == 0 and rows["a"].volume_size == 0
    assert rows["a"].device_firmware == "fw1"  # legacy side wins its key
    assert rows["b"].device_firmware == "new"  # latest timestamp wins
    assert rows["c"].user_param == {"k=null": "k=null"}
    assert rows["z"].device_firmware == "fw1"  # target row of another key kept
    assert spark.read.parquet(target).count() == 1
    snap = _snapshot(first)
    assert _snapshot(migrate_legacy(spark, root, staged, "entry")) == snap
    # The legacy table is unchanged.
    assert spark.read.parquet(f"{root}/data_collector2.parquet").count() == len(legacy)


def test_device_histogram_counts_null_once(spark):
    daily = [dict(zip(schemas.DAILY.names, (2024, 1, 1, "b", "pb", "o", "p", "prod", dev, n)))
             for dev, n in [("a", 5), ("a", None), ("b", 1), (None, 7), ("", 2)]]
    root = write_tables(spark, {"daily_aggregator": daily})
    hist = {r.device_id: r.row_count for r in aggregates.device_histogram(spark, root).collect()}
    assert hist == {"a": 2, "b": 1, None: 1, "": 1}
    assert aggregates.device_count(spark, root).collect()[0].device_count == 4


def test_size_report_empty_and_missing_tables(spark):
    root = write_tables(spark, {"data_collector": [], "hourly_aggregator": []})
    with pytest.raises(aggregates.TableCountError) as err:
        aggregates.table_size_report_timed(spark, root)
    assert err.value.counts[0][:2] == ("data_collector", 0) and err.value.counts[1][:2] == ("hourly_aggregator", 0)
    assert err.value.table == "daily_aggregator"


def test_timed_report_counts_match_the_single_job_report(spark, sf001):
    timed = aggregates.table_size_report_timed(spark, sf001).collect()
    assert [r.table_name for r in timed] == list(aggregates.MAIN_TABLES)
    assert all(r.elapsed_s >= 0 for r in timed)
    plain = {r.table_name: r.row_count for r in aggregates.table_size_report(spark, sf001).collect()}
    assert {r.table_name: r.row_count for r in timed} == plain


def test_hourly_refresh_rerun_changes_nothing(spark, odd):
    first = aggregates.upsert_hourly_aggregates(spark, odd)
    snap = _snapshot(first)
    target = first.inputFiles()[0].split("/year=")[0]
    assert _snapshot(aggregates.upsert_hourly_aggregates(spark, odd, target=target)) == snap

"""Streaming jobs: restarts over growing input give the batch result."""

import os
import tempfile

from telemetry_engine.session import new_work_path
from telemetry_engine.streaming import jobs
from tests.sqlcheck import assert_same


def _split(spark, root, table, parts):
    """Copy a table into ``parts`` files in a fresh folder; returns the folder and file paths."""
    folder = tempfile.mkdtemp(prefix=f"{table}-stream-")
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    staged = os.path.join(folder, "staged")
    df.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return folder, [os.path.join(staged, f) for f in files]


def _run_with_restart(spark, sf001, table, fn, **kw):
    folder, files = _split(spark, sf001, table, 4)
    src = os.path.join(folder, "incoming")
    os.makedirs(src)
    target, ckpt = new_work_path(spark, "stream-target"), new_work_path(spark, "stream-ckpt")
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    fn(spark, sf001, source=src, target=target, checkpoint=ckpt, files_per_batch=1, **kw)
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    # Restart on the same checkpoint: only the new files are processed.
    return fn(spark, sf001, source=src, target=target, checkpoint=ckpt, files_per_batch=1, **kw)


def test_hourly_aggregates_restart(spark, sf001):
    out = _run_with_restart(spark, sf001, "data_collector", jobs.stream_hourly_aggregates)
    assert_same(out, sf001, jobs.STREAM_HOURLY_AGGREGATES_SQL)


def test_minute_counts_restart(spark, sf001):
    out = _run_with_restart(spark, sf001, "data_collector", jobs.stream_txn_count_per_minute)
    assert_same(out, sf001, jobs.STREAM_TXN_COUNT_PER_MINUTE_SQL)


def test_device_state_restart(spark, sf001):
    out = _run_with_restart(spark, sf001, "data_collector", jobs.stream_device_last_seen)
    assert_same(out, sf001, jobs.STREAM_DEVICE_LAST_SEEN_SQL)


def test_ingest_restart_exactly_once(spark, sf001):
    out = _run_with_restart(spark, sf001, "data_collector2", jobs.stream_ingest_legacy_activity)
    assert_same(out, sf001, jobs.STREAM_INGEST_LEGACY_ACTIVITY_SQL)


def test_empty_source_gives_empty_tables(spark):
    from telemetry_engine import schemas

    root = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], schemas.CURRENT).write.parquet(os.path.join(root, "data_collector.parquet"))
    assert jobs.stream_hourly_aggregates(spark, root).count() == 0
    assert jobs.stream_per_minute_alerts(spark, root).count() == 0
    assert jobs.stream_device_last_seen(spark, root).count() == 0


def test_active_devices_restart(spark, sf001):
    out = _run_with_restart(spark, sf001, "data_collector", jobs.stream_approx_active_devices_hourly)
    assert_same(out, sf001, jobs.STREAM_APPROX_ACTIVE_DEVICES_HOURLY_SQL)

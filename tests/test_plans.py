"""Physical plans: filters reach the scan, columns are pruned, and no job
evaluates Python row by row."""

import contextlib
import io

import pytest

from telemetry_engine.plans import aggregates, devices, firmware, per_minute


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_flagship_pushes_context_and_hour_filters(spark, sf001):
    plan = _plan(per_minute.txn_count_per_minute(spark, sf001))
    assert "PushedFilters: [IsNotNull(org_bucket)" in plan
    for fragment in ["EqualTo(org_id,acct-northwind-ops)", "EqualTo(hour,23)", "LessThan(minutes,24)"]:
        assert fragment in plan
    # Only the ten grouping columns are read.
    assert "ReadSchema: struct<year:int,month:int,day:int,hour:int,org_bucket:string,project_bucket:string," \
           "org_id:string,project_id:string,environment:string,minutes:int>" in plan
    assert "BroadcastHashJoin" in plan


def test_hour_partitions_are_pruned_on_a_partitioned_table(spark, sf001):
    from telemetry_engine.plans.migration import load_activity_partitioned
    from telemetry_engine.plans.per_minute import DEFAULT_CONTEXT, DEFAULT_END, per_minute_series

    stored = load_activity_partitioned(spark, sf001)
    plan = _plan(per_minute_series(stored, DEFAULT_CONTEXT, DEFAULT_END))
    assert "PartitionFilters: [" in plan and "(hour#" in plan


def test_row_count_reads_no_columns(spark, sf001):
    plan = _plan(aggregates.table_size_report(spark, sf001))
    assert "ReadSchema: struct<>" in plan


@pytest.mark.parametrize("job", [
    per_minute.txn_count_per_minute_requests, aggregates.hourly_vs_daily_reconcile,
    devices.device_sessions, firmware.firmware_changes,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_requests_shuffle_activity_only_after_counting(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(per_minute.txn_count_per_minute_requests(spark, sf001), "simple").splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(plan) if "FileScan parquet" in line and "minutes#" in line)
    above = next(i for i in range(scan, 0, -1) if "Exchange" in plan[i])
    assert "partial_count" in plan[above + 1]


def test_requests_are_not_broadcast(spark, sf001):
    # their number grows with the tenants, and so would the driver's memory
    df = per_minute.txn_count_per_minute_requests(spark, sf001)
    df.collect()
    plan = _plan(df, "simple")
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


_WRITERS = ("migrate", "upsert", "load_activity", "stream_", "build_hourly", "validate_legacy", "timed",
            "clusters")


def _read_only_jobs():
    from telemetry_engine.jobs import all_jobs

    return sorted(n for n in all_jobs() if not any(w in n for w in _WRITERS))


@pytest.mark.parametrize("name", _read_only_jobs())
def test_every_read_only_job_stays_in_the_jvm(spark, sf001, name):
    from telemetry_engine.jobs import all_jobs

    plan = _plan(all_jobs()[name](spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "InPandas" not in plan

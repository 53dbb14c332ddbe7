"""The command line lists every job and runs one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetry_engine.__main__ import main
from telemetry_engine.jobs import all_jobs
from telemetry_engine.plans.per_minute import DEFAULT_CONTEXT


def test_job_list_covers_the_modules():
    names = set(all_jobs())
    assert {"txn_count_per_minute", "migrate_activity", "stream_hourly_aggregates", "linked_projects_by_device"} <= names
    assert len(names) >= 66


def test_runs_a_job(spark, sf001, capsys):
    assert main(["device_count", sf001]) == 0
    assert "device_count" in capsys.readouterr().out


def test_answers_the_given_tenant_and_time(spark, sf001, tmp_path):
    busiest = spark.read.parquet(f"{sf001}/data_collector.parquet").where(
        "org_id is not null and project_id is not null and environment is not null and timestamp is not null"
    ).groupBy(*DEFAULT_CONTEXT).agg(F.count("*").alias("n"), F.max("timestamp").alias("last")).orderBy(F.desc("n")).first()
    options = [f"--context={key}={busiest[key]}" for key in DEFAULT_CONTEXT]
    end = busiest["last"].replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    out = str(tmp_path / "series")
    assert main(["txn_count_per_minute", sf001, *options, f"--end={end.isoformat()}", f"--output={out}"]) == 0
    series = spark.read.parquet(out)
    assert series.count() == 60
    assert series.agg(F.max("minute_ts")).first()[0] == end - dt.timedelta(minutes=1)


def test_migration_writes_to_the_given_target(spark, sf001, tmp_path):
    target = str(tmp_path / "current")
    assert main(["migrate_legacy", sf001, f"--target={target}", "--show=1"]) == 0
    assert spark.read.parquet(target).count() > 0


@pytest.mark.parametrize("argv", [["migrate_legacy", "tables"], ["device_count", "tables", "--end=2026-02-03"], ["txn_count_per_minute", "tables", "--context=x"]])
def test_refuses_missing_and_unknown_options(argv):
    with pytest.raises(SystemExit):
        main(argv)

"""Taking data out of the stored tables: archiving old activity, erasing an organisation.

Both jobs change stored tables and may stop at any point: running them again
completes what is left and never loses or repeats a row.  Without a
``target`` they first store the tables found under ``root``, and change those
copies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine import schemas
from telemetry_engine.plans.migration import load_activity_partitioned
from telemetry_engine.session import new_work_path
from telemetry_engine.sources.tables import (
    finish_pending_swap,
    move_partition_files,
    overwrite_partitions,
    partition_folder,
    read_partitioned,
    scan_table,
    table_path,
    within_values,
    write_partitioned,
)

RETENTION_START = dt.date(2026, 3, 2)

#: An organisation that left the service.
LEAVING_ORGANISATION = "acct-o'rourke%labs"

#: Column that names the organisation in each table that holds tenants' data.
ORGANISATION_COLUMNS = {
    "data_collector": "org_id", "data_collector2": "user_id", "hourly_aggregator": "org_id", "daily_aggregator": "org_id",
    "minute_requests": "org_id",
}


def before_day(day: dt.date) -> Column:
    """Whether the stored year, month and day come before ``day``, impossible dates included."""
    year, month = F.col("year"), F.col("month")
    return (year < day.year) | ((year == day.year) & ((month < day.month) | ((month == day.month) & (F.col("day") < day.day))))


def archive_old_activity(
    spark: SparkSession, root: str, cutoff: dt.date = RETENTION_START, target: str | None = None, archive: str | None = None
) -> DataFrame:
    """Move activity from before ``cutoff`` out of the stored activity table; returns the archive.

    The table at ``target`` is partitioned by receive hour, so its old files
    hold nothing else and move as they are: the cost follows the number of old
    files, not the size of the table, and each row is in one of the two tables
    at any moment.  Rows already in the archive stay.
    """
    if target is None:
        target = new_work_path(spark, "data_collector")
        load_activity_partitioned(spark, root, target)
    archive = archive or new_work_path(spark, "data_collector-archive")
    move_partition_files(spark, target, archive, before_day(cutoff))
    return read_partitioned(spark, archive, schemas.CURRENT)


ARCHIVE_OLD_ACTIVITY_SQL = "SELECT * FROM data_collector WHERE (year, month, day) < (2026, 3, 2)"


def store_tenant_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store every table with tenants' data under ``target``, partitioned by day;
    returns the stored current activity.  A table has few days, so each task
    writes its own rows without a shuffle."""
    target = target or new_work_path(spark, "tenant-tables")
    for table in ORGANISATION_COLUMNS:
        write_partitioned(scan_table(spark, root, table), table_path(target, table), schemas.CALENDAR_DAY, in_place=True)
    return read_partitioned(spark, table_path(target, "data_collector"), schemas.CURRENT)


_ERASURE = "job long, organisation string, table_name string, removed_rows long, kept_rows long, finished boolean"


def _unfinished(spark: SparkSession, log: str, digest: str) -> list | None:
    """The counts of this organisation's last erasure, if that one stopped."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(log)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    rows = spark.read.schema(_ERASURE).parquet(log).where(F.col("organisation") == digest)
    last = rows.groupBy("job").agg(F.max("finished").alias("finished")).orderBy(F.desc("job")).first()
    if last is None or last["finished"]:
        return None
    return rows.where((F.col("job") == last["job"]) & ~F.col("finished")).collect()  # one row for each table


def erase_organisation(
    spark: SparkSession, root: str, organisation: str = LEAVING_ORGANISATION, target: str | None = None
) -> DataFrame:
    """Remove every row of ``organisation`` from the stored tables under ``target``.

    Returns ``table_name, removed_rows, kept_rows`` of each table, as counted
    before anything was changed.  These counts are recorded first, under the
    organisation's digest only, so a run that completes a stopped one reports
    the same.  Only days on which the organisation has rows are rewritten.
    """
    if target is None:
        target = new_work_path(spark, "tenant-tables")
        store_tenant_tables(spark, root, target)
    log, digest = f"{target.rstrip('/')}/erasures", hashlib.sha256(organisation.encode("utf-8")).hexdigest()
    day = schemas.CALENDAR_DAY
    stored, days = {}, {}
    for table, column in ORGANISATION_COLUMNS.items():
        path = table_path(target, table)
        finish_pending_swap(spark, path, day)
        stored[table] = read_partitioned(spark, path, schemas.TABLES[table])
        theirs = F.col(column).eqNullSafe(F.lit(organisation))
        # at most one row for each day of the calendar
        days[table] = stored[table].groupBy(*day).agg(F.count_if(theirs).alias("removed"), F.count_if(~theirs).alias("kept")).collect()

    counts = _unfinished(spark, log, digest)
    if counts is None:
        job = time.time_ns()
        counts = [(job, digest, table, sum(d.removed for d in found), sum(d.kept for d in found), False) for table, found in days.items()]
        spark.createDataFrame(counts, _ERASURE).coalesce(1).write.mode("append").parquet(log)
    for table, column in ORGANISATION_COLUMNS.items():
        hit = [d for d in days[table] if d.removed]
        if hit:
            touched = spark.createDataFrame([tuple(d[c] for c in day) for d in hit], "year int, month int, day int")
            others = stored[table].where(within_values(touched, day)).join(F.broadcast(touched), day, "left_semi").where(
                ~F.col(column).eqNullSafe(F.lit(organisation)))
            emptied = [partition_folder([(c, d[c]) for c in day]) for d in hit if not d.kept]
            overwrite_partitions(others.select(stored[table].columns), table_path(target, table), day, emptied=emptied, in_place=True)
    done = [(*tuple(c)[:5], True) for c in counts]
    spark.createDataFrame(done, _ERASURE).coalesce(1).write.mode("append").parquet(log)
    return spark.createDataFrame([tuple(c)[2:5] for c in counts], "table_name string, removed_rows long, kept_rows long")


_IN_ONE_TABLE = "SELECT '{0}' AS table_name, count(*) FILTER ({1} = 'acct-o''rourke%labs') AS removed_rows, " \
    "count(*) FILTER ({1} IS DISTINCT FROM 'acct-o''rourke%labs') AS kept_rows FROM {0}"
ERASE_ORGANISATION_SQL = "\nUNION ALL\n".join(_IN_ONE_TABLE.format(t, c) for t, c in ORGANISATION_COLUMNS.items())

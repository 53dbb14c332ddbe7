"""Per-minute transaction series of a tenant context over a trailing hour.

The flagship request: one tenant's transaction count for each of the 60
minutes before an end minute T, zero-filled, oldest first.  The window is
``[T - 60 min, T)`` on the stored calendar columns (the device ``timestamp``
and ``seconds`` play no part), written as two hour slices so the scan prunes
to two hour partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine import schemas
from telemetry_engine.functions.calendar import bucket_minute, minute_ts_literal
from telemetry_engine.operators.filters import filter_context, filter_trailing_hour
from telemetry_engine.operators.counts import count_per_minute as _count_per_minute
from telemetry_engine.operators.series import WINDOW_MINUTES, fill_minute_gaps, window_start
from telemetry_engine.session import materialize
from telemetry_engine.sources.tables import scan_table, within_values

# Default request of the per-minute dashboard: a busy production tenant and an
# end minute just after midnight, so the window crosses a day boundary.
DEFAULT_CONTEXT = {
    "org_bucket": "b3",
    "project_bucket": "pb1",
    "org_id": "acct-northwind-ops",
    "project_id": "prj-fleet-core",
    "environment": "prod",
}
DEFAULT_END = dt.datetime(2026, 3, 1, 0, 24)

# The same tenant on the legacy user-keyed table, at minute 0 of an hour.
DEFAULT_LEGACY_CONTEXT = {
    "user_bucket": "b3",
    "project_bucket": "pb1",
    "user_id": "acct-northwind-ops",
    "project_id": "prj-fleet-core",
    "environment": "prod",
}
DEFAULT_LEGACY_END = dt.datetime(2026, 2, 27, 12, 0)

# Default request of the raw-rows drill-down.
DEFAULT_DRILL_CONTEXT = {
    "org_bucket": "b5",
    "project_bucket": "pb0",
    "org_id": "acct-halcyon-grid",
    "project_id": "prj-meter-rollup",
    "environment": "prod",
}
DEFAULT_DRILL_END = dt.datetime(2026, 3, 8, 17, 41)


def per_minute_series(df: DataFrame, context: Mapping[str, str], end: dt.datetime) -> DataFrame:
    """``(slot, minute_ts, txn_count)``: 60 zero-filled minute counts before ``end``.

    Plan: pruned scan, pushed context and two-slice time filter, partial and
    final count of at most 60 groups, broadcast join to a 60-row spine, sort.
    """
    rows = filter_trailing_hour(filter_context(df, context), end)
    counts = rows.select(bucket_minute().alias("minute_ts")).groupBy("minute_ts").agg(
        F.count("*").alias("txn_count")
    )
    # At most 60 rows: one task sorts them, no range shuffle.
    return fill_minute_gaps(counts, end).coalesce(1).sortWithinPartitions("slot")


def txn_count_per_minute(
    spark: SparkSession,
    root: str,
    context: Mapping[str, str] = DEFAULT_CONTEXT,
    end: dt.datetime = DEFAULT_END,
) -> DataFrame:
    """One tenant context's 60 per-minute transaction counts before ``end``."""
    return per_minute_series(scan_table(spark, root, "data_collector"), context, end)


TXN_COUNT_PER_MINUTE_SQL = """
WITH spine AS (
  SELECT CAST(s AS INTEGER) AS slot, TIMESTAMP '2026-02-28 23:24:00' + s * INTERVAL 1 MINUTE AS minute_ts
  FROM range(60) t(s)
), hits AS (
  SELECT make_timestamp(year, month, day, hour, minutes, 0.0) AS minute_ts
  FROM data_collector
  WHERE org_bucket = 'b3' AND project_bucket = 'pb1' AND org_id = 'acct-northwind-ops'
    AND project_id = 'prj-fleet-core' AND environment = 'prod'
    AND ((year = 2026 AND month = 2 AND day = 28 AND hour = 23 AND minutes >= 24 AND minutes < 60)
      OR (year = 2026 AND month = 3 AND day = 1 AND hour = 0 AND minutes >= 0 AND minutes < 24))
)
SELECT spine.slot, spine.minute_ts, count(hits.minute_ts) AS txn_count
FROM spine LEFT JOIN hits ON hits.minute_ts = spine.minute_ts
GROUP BY spine.slot, spine.minute_ts
"""


def txn_count_per_minute_legacy(
    spark: SparkSession,
    root: str,
    context: Mapping[str, str] = DEFAULT_LEGACY_CONTEXT,
    end: dt.datetime = DEFAULT_LEGACY_END,
) -> DataFrame:
    """The per-minute series read from the legacy user-keyed table.

    The context names its own columns, so the same operator serves both
    schemas.  Rows with impossible calendar values never equal a window hour
    or minute and so never count.
    """
    return per_minute_series(scan_table(spark, root, "data_collector2"), context, end)


TXN_COUNT_PER_MINUTE_LEGACY_SQL = """
WITH spine AS (
  SELECT CAST(s AS INTEGER) AS slot, TIMESTAMP '2026-02-27 11:00:00' + s * INTERVAL 1 MINUTE AS minute_ts
  FROM range(60) t(s)
), hits AS (
  SELECT make_timestamp(year, month, day, hour, minutes, 0.0) AS minute_ts
  FROM data_collector2
  WHERE user_bucket = 'b3' AND project_bucket = 'pb1' AND user_id = 'acct-northwind-ops'
    AND project_id = 'prj-fleet-core' AND environment = 'prod'
    AND year = 2026 AND month = 2 AND day = 27 AND hour = 11 AND minutes >= 0 AND minutes < 60
)
SELECT spine.slot, spine.minute_ts, count(hits.minute_ts) AS txn_count
FROM spine LEFT JOIN hits ON hits.minute_ts = spine.minute_ts
GROUP BY spine.slot, spine.minute_ts
"""


def trailing_hour_rows(
    spark: SparkSession,
    root: str,
    context: Mapping[str, str] = DEFAULT_DRILL_CONTEXT,
    end: dt.datetime = DEFAULT_DRILL_END,
) -> DataFrame:
    """Every stored row (all columns, repeats kept) behind one per-minute series."""
    df = scan_table(spark, root, "data_collector")
    return filter_trailing_hour(filter_context(df, context), end)


TRAILING_HOUR_ROWS_SQL = """
SELECT * FROM data_collector
WHERE org_bucket = 'b5' AND project_bucket = 'pb0' AND org_id = 'acct-halcyon-grid'
  AND project_id = 'prj-meter-rollup' AND environment = 'prod'
  AND ((year = 2026 AND month = 3 AND day = 8 AND hour = 16 AND minutes >= 41 AND minutes < 60)
    OR (year = 2026 AND month = 3 AND day = 8 AND hour = 17 AND minutes >= 0 AND minutes < 41))
"""


def txn_count_per_minute_all_contexts(
    spark: SparkSession,
    root: str,
    end: dt.datetime = DEFAULT_END,
) -> DataFrame:
    """The zero-filled series before ``end`` for every context active in the window.

    The window's rows are counted per context and minute (at most 60 groups
    per context); each active context gets its 60-minute spine by a
    per-row ``explode``, not a cross join, then a left join fills the counts.
    """
    df = scan_table(spark, root, "data_collector")
    rows = filter_trailing_hour(df, end).withColumn("minute_ts", bucket_minute())
    counts = rows.groupBy(*schemas.CONTEXT, "minute_ts").agg(F.count("*").alias("txn_count"))
    start = minute_ts_literal(window_start(end))
    spine = (
        counts.select(*schemas.CONTEXT).distinct()
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_MINUTES - 1))))
        .withColumn("minute_ts", F.timestamp_add("MINUTE", F.col("slot"), start))
    )
    out = spine.join(counts, schemas.CONTEXT + ["minute_ts"], "left")
    return out.select(
        *schemas.CONTEXT, "slot", "minute_ts", F.coalesce(F.col("txn_count"), F.lit(0)).cast("long").alias("txn_count")
    )


TXN_COUNT_PER_MINUTE_ALL_CONTEXTS_SQL = """
WITH hits AS (
  SELECT org_bucket, project_bucket, org_id, project_id, environment,
         make_timestamp(year, month, day, hour, minutes, 0.0) AS minute_ts
  FROM data_collector
  WHERE (year = 2026 AND month = 2 AND day = 28 AND hour = 23 AND minutes >= 24 AND minutes < 60)
     OR (year = 2026 AND month = 3 AND day = 1 AND hour = 0 AND minutes >= 0 AND minutes < 24)
), ctx AS (
  SELECT DISTINCT org_bucket, project_bucket, org_id, project_id, environment FROM hits
), spine AS (
  SELECT ctx.*, CAST(s AS INTEGER) AS slot, TIMESTAMP '2026-02-28 23:24:00' + s * INTERVAL 1 MINUTE AS minute_ts
  FROM ctx, range(60) t(s)
), counts AS (
  SELECT org_bucket, project_bucket, org_id, project_id, environment, minute_ts, count(*) AS txn_count
  FROM hits GROUP BY ALL
)
SELECT spine.org_bucket, spine.project_bucket, spine.org_id, spine.project_id, spine.environment,
       spine.slot, spine.minute_ts, coalesce(counts.txn_count, 0) AS txn_count
FROM spine LEFT JOIN counts USING (org_bucket, project_bucket, org_id, project_id, environment, minute_ts)
"""


def count_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Rows per receive minute and context over the whole current table."""
    return _count_per_minute(scan_table(spark, root, "data_collector"))


COUNT_PER_MINUTE_SQL = """
SELECT year, month, day, hour, org_bucket, project_bucket, org_id, project_id, environment, minutes,
       count(*) AS txn_count
FROM data_collector GROUP BY ALL
"""

# ---------------------------------------------------------------- requests

REQUEST_FIELDS = schemas.CONTEXT + ["year", "month", "day", "hour", "minute"]


def _request_end_minute():
    ok = (F.col("hour").between(0, 23)) & (F.col("minute").between(0, 59))
    return F.when(
        ok, F.try_make_timestamp_ntz("year", "month", "day", "hour", "minute", F.lit(0))
    )


def request_problems(requests: DataFrame) -> DataFrame:
    """Each request with ``reason``: the first rule it fails, null if valid."""
    any_null = F.lit(False)
    for c in REQUEST_FIELDS:
        any_null = any_null | F.col(c).isNull()
    reason = F.when(any_null, F.lit("null_field")).when(_request_end_minute().isNull(), F.lit("bad_time"))
    return requests.withColumn("reason", reason)


def minute_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Invalid per-minute requests, each with the first rule it fails."""
    requests = scan_table(spark, root, "minute_requests")
    return request_problems(requests).where(F.col("reason").isNotNull()).select("request_id", "reason")


MINUTE_REQUEST_VALIDATION_SQL = """
SELECT request_id,
  CASE WHEN org_bucket IS NULL OR project_bucket IS NULL OR org_id IS NULL OR project_id IS NULL
            OR environment IS NULL OR year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL
            OR minute IS NULL THEN 'null_field'
       ELSE 'bad_time' END AS reason
FROM minute_requests
WHERE org_bucket IS NULL OR project_bucket IS NULL OR org_id IS NULL OR project_id IS NULL
   OR environment IS NULL OR year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL OR minute IS NULL
   OR NOT (month BETWEEN 1 AND 12 AND day >= 1 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
           AND try(make_date(year, month, day)) IS NOT NULL)
"""


def txn_count_per_minute_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every filed request: 60 zero-filled minute counts per valid request.

    Invalid requests are dropped first.  A request's window lies in two clock
    hours, so each request meets the minute counts of its context in these two
    hours, and only then expands to its 60 minutes.  The joins are merged, not
    broadcast: requests and contexts both grow with the number of tenants, and
    their size in memory is a multiple of what they take when compressed.
    """
    requests = request_problems(scan_table(spark, root, "minute_requests")).where(F.col("reason").isNull())
    asked = requests.select("request_id", *schemas.CONTEXT, _request_end_minute().alias("_end"))
    hours = asked.select(
        "request_id", *schemas.CONTEXT, "_end",
        F.explode(F.array(F.timestamp_add("HOUR", F.lit(-1), "_end"), F.col("_end"))).alias("_in"),
    ).select("*", F.year("_in").alias("year"), F.month("_in").alias("month"), F.dayofmonth("_in").alias("day"),
             F.hour("_in").alias("hour")).drop("_in")
    # The calendar values that requests ask for, bounded in number, prune the
    # scan.  Activity is counted per stored minute before anything is shuffled.
    activity = scan_table(spark, root, "data_collector").where(within_values(hours, schemas.CALENDAR_HOUR)).where("minutes is not null")
    per_hour = _count_per_minute(activity).groupBy(*schemas.CALENDAR_HOUR, *schemas.CONTEXT).agg(
        F.map_from_entries(F.collect_list(F.struct("minutes", "txn_count"))).alias("_counts")
    )
    found = hours.join(per_hour.hint("merge"), schemas.CALENDAR_HOUR + schemas.CONTEXT, "left")
    # minutes before the end's own belong to its hour, the others to the hour before
    slot = F.explode(F.sequence(F.lit(0), F.lit(WINDOW_MINUTES - 1))).alias("slot")
    minutes = found.select("request_id", "_end", "hour", "_counts", slot).withColumn(
        "minute_ts", F.timestamp_add("MINUTE", F.col("slot") - WINDOW_MINUTES, F.col("_end"))
    ).where(F.hour("minute_ts") == F.col("hour"))
    count = F.try_element_at("_counts", F.minute("minute_ts"))
    return minutes.select("request_id", "slot", "minute_ts", F.coalesce(count, F.lit(0)).cast("long").alias("txn_count"))


TXN_COUNT_PER_MINUTE_REQUESTS_SQL = """
WITH valid AS (
  SELECT * FROM minute_requests
  WHERE org_bucket IS NOT NULL AND project_bucket IS NOT NULL AND org_id IS NOT NULL AND project_id IS NOT NULL
    AND environment IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND hour IS NOT NULL AND minute IS NOT NULL
    AND month BETWEEN 1 AND 12 AND day >= 1 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
    AND try(make_date(year, month, day)) IS NOT NULL
), asked AS (
  SELECT request_id, org_bucket, project_bucket, org_id, project_id, environment, CAST(s AS INTEGER) AS slot,
         make_timestamp(year, month, day, hour, minute, 0.0) - INTERVAL 60 MINUTE + s * INTERVAL 1 MINUTE AS minute_ts
  FROM valid, range(60) t(s)
), counts AS (
  SELECT org_bucket, project_bucket, org_id, project_id, environment,
         make_timestamp(year, month, day, hour, minutes, 0.0) AS minute_ts, count(*) AS txn_count
  FROM data_collector
  WHERE month BETWEEN 1 AND 12 AND day >= 1 AND hour BETWEEN 0 AND 23 AND minutes BETWEEN 0 AND 59
    AND try(make_date(year, month, day)) IS NOT NULL
  GROUP BY ALL
)
SELECT asked.request_id, asked.slot, asked.minute_ts, coalesce(counts.txn_count, 0) AS txn_count
FROM asked LEFT JOIN counts USING (org_bucket, project_bucket, org_id, project_id, environment, minute_ts)
"""


def _loose(c):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def request_context_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per request: does its context exist exactly, loosely (trimmed and
    lower-cased), and how many rows match exactly.

    Activity is first reduced to one row per distinct context (a partial
    aggregate, tiny next to the table), then joined to the requests.
    """
    requests = scan_table(spark, root, "minute_requests")
    activity = scan_table(spark, root, "data_collector")
    exact = materialize(activity.groupBy(*schemas.CONTEXT).agg(F.count("*").alias("exact_rows")))
    loose_cols = [f"_l_{c}" for c in schemas.CONTEXT]
    # Normalised once per distinct context, after the aggregation: summing the
    # exact counts keeps Catalyst from folding the two aggregates into one
    # that would normalise every raw row.
    loose = exact.groupBy(*[_loose(c).alias(n) for c, n in zip(schemas.CONTEXT, loose_cols)]).agg(
        F.sum("exact_rows").alias("_loose_rows")
    )
    req = requests.select("request_id", *schemas.CONTEXT).withColumns(
        {n: _loose(c) for c, n in zip(schemas.CONTEXT, loose_cols)}
    )
    # Null-safe keys: an equi-join would infer not-null filters and push them,
    # regular expressions included, below the aggregate onto every raw row.
    # A request with a null field matches nothing.
    loose = loose.select(*[F.col(n).alias(f"_k{n}") for n in loose_cols], "_loose_rows")
    by_loose = [F.col(n).eqNullSafe(F.col(f"_k{n}")) for n in loose_cols]
    complete = F.lit(True)
    for c in schemas.CONTEXT:
        complete = complete & F.col(c).isNotNull()
    out = req.join(exact, schemas.CONTEXT, "left").join(loose, by_loose, "left")
    return out.select(
        "request_id",
        F.col("exact_rows").isNotNull().alias("exact_match"),
        (F.col("_loose_rows").isNotNull() & complete).alias("loose_match"),
        F.coalesce(F.col("exact_rows"), F.lit(0)).cast("long").alias("exact_rows"),
    )


REQUEST_CONTEXT_COVERAGE_SQL = r"""
WITH exact AS (
  SELECT org_bucket, project_bucket, org_id, project_id, environment, count(*) AS exact_rows
  FROM data_collector GROUP BY ALL
), loose AS (
  SELECT DISTINCT lower(regexp_replace(org_bucket, '^\s+|\s+$', '', 'g')) AS a,
         lower(regexp_replace(project_bucket, '^\s+|\s+$', '', 'g')) AS b,
         lower(regexp_replace(org_id, '^\s+|\s+$', '', 'g')) AS c,
         lower(regexp_replace(project_id, '^\s+|\s+$', '', 'g')) AS d,
         lower(regexp_replace(environment, '^\s+|\s+$', '', 'g')) AS e
  FROM exact
)
SELECT r.request_id,
       e.exact_rows IS NOT NULL AS exact_match,
       EXISTS (SELECT 1 FROM loose l
               WHERE l.a = lower(regexp_replace(r.org_bucket, '^\s+|\s+$', '', 'g'))
                 AND l.b = lower(regexp_replace(r.project_bucket, '^\s+|\s+$', '', 'g'))
                 AND l.c = lower(regexp_replace(r.org_id, '^\s+|\s+$', '', 'g'))
                 AND l.d = lower(regexp_replace(r.project_id, '^\s+|\s+$', '', 'g'))
                 AND l.e = lower(regexp_replace(r.environment, '^\s+|\s+$', '', 'g'))) AS loose_match,
       coalesce(e.exact_rows, 0) AS exact_rows
FROM minute_requests r
LEFT JOIN exact e ON e.org_bucket = r.org_bucket AND e.project_bucket = r.project_bucket
  AND e.org_id = r.org_id AND e.project_id = r.project_id AND e.environment = r.environment
"""

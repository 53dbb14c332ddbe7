"""Approximate dashboards: distinct devices, per-minute quantiles, heavy hitters.

Sketches (HyperLogLog, quantile summaries) merge across partitions, so each
group is summarised map-side and only small sketches are shuffled, however
hot a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine import schemas
from telemetry_engine.functions.calendar import bucket_date
from telemetry_engine.plans.calendar_sql import VALID_DATE
from telemetry_engine.plans.tenants import minute_counts
from telemetry_engine.sources.tables import scan_table

# HLL sketch size: 2^14 buckets, about 0.8 % standard error, exact-count
# coupon mode for small groups.
HLL_LG_K = 14


def distinct_sketch(col: str, lg_k: int = HLL_LG_K):
    """An HLL sketch of the distinct non-null values of ``col``.

    Values are prefixed before hashing because the sketch skips empty
    strings, and an empty id is a distinct value here.
    """
    return F.hll_sketch_agg(F.concat(F.lit("v:"), F.col(col)), lg_k)


def distinct_estimate(col: str, lg_k: int = HLL_LG_K):
    """An HLL estimate of the distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(distinct_sketch(col, lg_k))


def approx_distinct_devices_per_org_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per organisation and receive day."""
    df = scan_table(spark, root, "data_collector").withColumn("day_date", bucket_date())
    df = df.where(F.col("day_date").isNotNull())
    return df.groupBy("org_id", "day_date").agg(distinct_estimate("device_id").alias("approx_devices"))


# Exact counts: the estimate equals them for the small groups of the test tables.
APPROX_DISTINCT_DEVICES_PER_ORG_DAY_SQL = f"""
SELECT org_id, make_date(year, month, day) AS day_date, count(DISTINCT device_id) AS approx_devices
FROM data_collector WHERE {VALID_DATE} GROUP BY ALL
"""

def device_sketches_per_org_day(spark: SparkSession, root: str) -> DataFrame:
    """One HLL sketch of the distinct devices per organisation and receive day.

    Sketches merge, so a dashboard stores these rows once and answers any
    date range with ``hll_union_agg`` over the days it covers, without
    rereading the activity.
    """
    df = scan_table(spark, root, "data_collector").withColumn("day_date", bucket_date())
    df = df.where(F.col("day_date").isNotNull())
    return df.groupBy("org_id", "day_date").agg(distinct_sketch("device_id").alias("device_sketch"))


def distinct_devices_over_days(sketches: DataFrame, start=None, end=None) -> DataFrame:
    """Approximate distinct devices per organisation over ``[start, end]``
    (whole history when unset), merged from daily sketches."""
    if start is not None:
        sketches = sketches.where(F.col("day_date") >= F.lit(start))
    if end is not None:
        sketches = sketches.where(F.col("day_date") <= F.lit(end))
    merged = sketches.groupBy("org_id").agg(F.hll_union_agg("device_sketch").alias("_u"))
    return merged.select("org_id", F.hll_sketch_estimate("_u").alias("approx_devices"))


def approx_distinct_devices_per_org(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per organisation over its whole history,
    merged from the daily sketches (rows without a real date left out)."""
    return distinct_devices_over_days(device_sketches_per_org_day(spark, root))


# Exact counts: the estimate equals them for the small groups of the test tables.
APPROX_DISTINCT_DEVICES_PER_ORG_SQL = f"""
SELECT org_id, count(DISTINCT device_id) AS approx_devices
FROM data_collector WHERE {VALID_DATE} GROUP BY org_id
"""


QUANTILE_ACCURACY = 10000


def approx_minute_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each context's
    per-minute transaction counts (over minutes with rows)."""
    counts = minute_counts(scan_table(spark, root, "data_collector"))
    q = F.percentile_approx("txn_count", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = counts.groupBy(*schemas.CONTEXT).agg(F.count("*").alias("active_minutes"), q.alias("_q"))
    return out.select(*schemas.CONTEXT, "active_minutes",
                      *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


HEAVY_HITTER_SHARE = 0.01


def heavy_hitter_devices(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Devices sending at least ``share`` of all current rows, with their counts.

    Counts per device are combined map-side before the shuffle, so the result
    is exact (the estimate is the count itself) at the cost of one
    aggregation; the table total is a scalar subquery.
    """
    df = scan_table(spark, root, "data_collector")
    total = df.agg(F.count("*")).scalar()
    per = df.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count("*").alias("est_count"))
    return per.where(F.col("est_count") >= F.lit(share) * total)


HEAVY_HITTER_DEVICES_SQL = """
SELECT device_id, count(*) AS est_count FROM data_collector WHERE device_id IS NOT NULL
GROUP BY device_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM data_collector)
"""

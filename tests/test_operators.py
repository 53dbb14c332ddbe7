"""Unit and property tests of the operators on small built tables,
including null keys, repeated rows and impossible calendar values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetry_engine import schemas
from telemetry_engine.functions.calendar import bucket_date, bucket_minute, bucket_second, with_time_parts
from telemetry_engine.operators.counts import count_by_device, count_devices, count_per_minute, count_rows
from telemetry_engine.operators.filters import filter_trailing_hour
from telemetry_engine.operators.migration import add_default_columns, project_typed, rename_user_to_org
from telemetry_engine.operators.ranking import top_k_per_group
from telemetry_engine.operators.series import order_series
from telemetry_engine.plans.per_minute import per_minute_series
from tests.helpers import CTX, current_row

D = dt.datetime


def _df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.CURRENT) for r in rows], schemas.CURRENT)


def test_bucket_times_reject_impossible_values(spark):
    rows = [(2026, 2, 28, 23, 59, 59), (2026, 2, 30, 1, 0, 0), (2026, 1, 1, 24, 0, 0),
            (2026, 1, 1, 0, 60, 0), (2026, 1, 1, 0, 0, 60), (2024, 2, 29, 0, 0, 0), (None, 1, 1, 0, 0, 0)]
    df = spark.createDataFrame(rows, "year int, month int, day int, hour int, minutes int, seconds int")
    got = df.select(bucket_second().alias("s"), bucket_minute().alias("m"), bucket_date().alias("d")).collect()
    assert got[0].s == D(2026, 2, 28, 23, 59, 59)
    assert [r.s for r in got[1:5]] == [None] * 4
    assert got[4].m == D(2026, 1, 1, 0, 0)  # a bad second keeps a real minute
    assert got[5].d == dt.date(2024, 2, 29) and got[6].s is None


def test_time_parts_roll_over(spark):
    df = spark.createDataFrame([(D(2018, 1, 1, 0, 10),)], "ts timestamp_ntz")
    r = with_time_parts(df, "ts", shift_hours=-1).collect()[0]
    assert (r.year, r.month, r.day, r.hour, r.minutes) == (2017, 12, 31, 23, 10)


def test_counts_with_null_devices_and_repeats(spark):
    rows = [current_row(D(2024, 1, 1, 0, 0), d) for d in ["a", "a", "b", None]]
    df = _df(spark, rows)
    assert {r.device_id: r.row_count for r in count_by_device(df).collect()} == {"a": 2, "b": 1, None: 1}
    assert count_devices(df).collect()[0].device_count == 3
    assert count_rows(df).collect()[0].row_count == 4
    assert count_rows(df.limit(0)).collect()[0].row_count == 0
    assert [r.txn_count for r in count_per_minute(df).collect()] == [4]


def test_conversion_operators(spark):
    df = spark.createDataFrame([("1", "x", 5)], "user_bucket string, user_id string, extra int")
    typed = project_typed(df, schemas.LEGACY.__class__([f for f in schemas.LEGACY if f.name in ("user_bucket", "user_id")]))
    assert typed.columns == ["user_bucket", "user_id"]
    renamed = rename_user_to_org(typed)
    assert renamed.columns == ["org_bucket", "org_id"]
    r = add_default_columns(renamed).collect()[0]
    assert (r.data_points, r.transaction_id, r.volume_size) == (0, "txn_id", 0)


def test_order_series_slots(spark):
    df = spark.createDataFrame([(D(2018, 1, 27, 12, 1),), (D(2018, 1, 27, 11, 59),)], "minute_ts timestamp_ntz")
    got = order_series(df, D(2018, 1, 27, 11, 35)).collect()
    assert [(r.minute_ts.minute, r.slot) for r in got] == [(59, 24), (1, 26)]


def test_top_k_split_is_exact(spark):
    data = [("g", f"d{i:03d}", (i * 37) % 11) for i in range(300)] + [("h", "x", 1)]
    df = spark.createDataFrame(data, "g string, d string, n long")
    order = [F.col("n").desc(), F.col("d").asc()]
    split = top_k_per_group(df, ["g"], order, 10, split_by="d", splits=7).orderBy("g", "rank").collect()
    plain = top_k_per_group(df, ["g"], order, 10).orderBy("g", "rank").collect()
    assert split == plain and len(split) == 11


minute = st.integers(min_value=0, max_value=59)
hour = st.integers(min_value=10, max_value=13)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(hour, minute, st.sampled_from(["a", "b", None])), max_size=40),
       st.integers(min_value=11, max_value=13), minute)
def test_series_sums_to_filtered_rows(spark, events, end_hour, end_minute):
    rows = [current_row(D(2018, 1, 27, h, m), d) for h, m, d in events]
    df = _df(spark, rows) if rows else _df(spark, [current_row(D(2018, 1, 27, 0, 0))]).limit(0)
    end = D(2018, 1, 27, end_hour, end_minute)
    out = per_minute_series(df, CTX, end).collect()
    assert len(out) == 60
    steps = {(b.minute_ts - a.minute_ts) for a, b in zip(out, out[1:])}
    assert steps <= {dt.timedelta(minutes=1)}
    assert sum(r.txn_count for r in out) == filter_trailing_hour(df, end).count()
    start = end - dt.timedelta(minutes=60)
    assert sum(r.txn_count for r in out) == sum(1 for h, m, _ in events if start <= D(2018, 1, 27, h, m) < end)


event = st.tuples(
    st.sampled_from(["a", "b"]),
    st.integers(min_value=0, max_value=3),  # day offset
    st.integers(min_value=0, max_value=2),  # minute
    st.integers(min_value=0, max_value=2),  # second
    st.sampled_from(["x", "y", "z"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=30), st.sampled_from(["day", "minute"]))
def test_previous_event_matches_a_sorted_walk(spark, events, bucket):
    from telemetry_engine.operators.timelines import with_previous

    rows = [(dev, D(2024, 1, 1 + d, 23, m, s), v) for dev, d, m, s, v in set(events)]
    df = spark.createDataFrame(rows, "device string, ts timestamp_ntz, v string")
    got = {(r.device, r.ts, r.v): (r._prev_ts, r._prev_value)
           for r in with_previous(df, "device", "ts", value="v", tie=[F.col("v")], bucket=bucket).collect()}
    want = {}
    for dev in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2]))
        prev = (None, None)
        for r in ordered:
            want[r] = prev
            prev = (r[1], r[2])
    assert got == want

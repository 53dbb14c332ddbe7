"""Window boundaries and request edge cases of the per-minute series."""

import datetime as dt

from telemetry_engine.plans import per_minute
from tests.helpers import CTX, current_row, legacy_row, write_tables

D = dt.datetime


def series(spark, rows, end, context=CTX, legacy=False):
    table = "data_collector2" if legacy else "data_collector"
    root = write_tables(spark, {table: rows})
    fn = per_minute.txn_count_per_minute_legacy if legacy else per_minute.txn_count_per_minute
    out = fn(spark, root, context=context, end=end).collect()
    assert [r.slot for r in out] == list(range(60))
    return {r.minute_ts: r.txn_count for r in out if r.txn_count}, out


def test_window_boundaries(spark):
    rows = [
        current_row(D(2018, 1, 27, 11, 34, 59), "d1"),
        current_row(D(2018, 1, 27, 11, 35, 0), "d1"),
        current_row(D(2018, 1, 27, 11, 59, 59), "d1"),
        current_row(D(2018, 1, 27, 12, 0, 0), "d1"),
        current_row(D(2018, 1, 27, 12, 0, 0), "d2"),
        current_row(D(2018, 1, 27, 12, 34, 59), "d2"),
        current_row(D(2018, 1, 27, 12, 35, 0), "d2"),
        current_row(D(2018, 1, 26, 12, 10, 0), "d1"),
    ]
    for field in CTX:
        rows.append(current_row(D(2018, 1, 27, 12, 10), "d3", context={**CTX, field: "other"}))
    hits, out = series(spark, rows, D(2018, 1, 27, 12, 35))
    assert hits == {D(2018, 1, 27, 11, 35): 1, D(2018, 1, 27, 11, 59): 1, D(2018, 1, 27, 12, 0): 2,
                    D(2018, 1, 27, 12, 34): 1}
    assert out[0].minute_ts == D(2018, 1, 27, 11, 35) and out[59].minute_ts == D(2018, 1, 27, 12, 34)


def test_minute_zero_is_previous_hour(spark):
    rows = [current_row(D(2018, 1, 27, 11, 0)), current_row(D(2018, 1, 27, 11, 59)), current_row(D(2018, 1, 27, 12, 0))]
    hits, out = series(spark, rows, D(2018, 1, 27, 12, 0))
    assert out[0].minute_ts == D(2018, 1, 27, 11, 0)
    assert hits == {D(2018, 1, 27, 11, 0): 1, D(2018, 1, 27, 11, 59): 1}


def test_seconds_of_end_ignored_and_year_rollover(spark):
    rows = [current_row(D(2017, 12, 31, 23, 10)), current_row(D(2018, 1, 1, 0, 9, 59))]
    hits, out = series(spark, rows, D(2018, 1, 1, 0, 10, 42))
    assert out[0].minute_ts == D(2017, 12, 31, 23, 10)
    assert sum(hits.values()) == 2


def test_leap_day(spark):
    rows = [current_row(D(2020, 2, 29, 23, 30))]
    hits, out = series(spark, rows, D(2020, 3, 1, 0, 10))
    assert out[0].minute_ts == D(2020, 2, 29, 23, 10)
    assert hits == {D(2020, 2, 29, 23, 30): 1}


def test_session_time_zone_does_not_matter(spark):
    rows = [current_row(D(2018, 3, 11, 2, 30))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hits, out = series(spark, rows, D(2018, 3, 11, 3, 10))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out[0].minute_ts == D(2018, 3, 11, 2, 10)
    assert hits == {D(2018, 3, 11, 2, 30): 1}


def test_no_matching_rows_gives_zeros(spark):
    hits, out = series(spark, [current_row(D(2018, 1, 27, 12, 0))], D(2018, 1, 27, 12, 35),
                       context={**CTX, "org_id": "nobody"})
    assert hits == {} and len(out) == 60


def test_device_clock_and_seconds_ignored(spark):
    # Calendar columns inside the window, device timestamp far outside: counted.
    rows = [current_row(D(2018, 1, 27, 12, 5), timestamp=D(2017, 1, 1))]
    hits, _ = series(spark, rows, D(2018, 1, 27, 12, 35))
    assert hits == {D(2018, 1, 27, 12, 5): 1}


def test_special_characters_match_literally(spark):
    odd = {**CTX, "org_id": "o'neil%d"}
    rows = [current_row(D(2018, 1, 27, 12, 5), context=odd), current_row(D(2018, 1, 27, 12, 6))]
    hits, _ = series(spark, rows, D(2018, 1, 27, 12, 35), context=odd)
    assert hits == {D(2018, 1, 27, 12, 5): 1}


def test_legacy_schema_and_impossible_values(spark):
    ctx = {"user_bucket": "ub0", "project_bucket": "pb0", "user_id": "u0", "project_id": "p0", "environment": "prod"}
    rows = [legacy_row(D(2018, 1, 27, 11, 30)), legacy_row(D(2018, 1, 27, 11, 30)),
            {**legacy_row(D(2018, 1, 27, 11, 30)), "minutes": 60}, {**legacy_row(D(2018, 1, 27, 11, 30)), "hour": 24}]
    hits, _ = series(spark, rows, D(2018, 1, 27, 12, 0), context=ctx, legacy=True)
    assert hits == {D(2018, 1, 27, 11, 30): 2}


def test_requests_validation_and_answers(spark):
    reqs = [
        (1, "ub0", "pb0", "u0", "p0", "prod", 2018, 1, 27, 12, 35, D(2018, 1, 27, 13)),
        (2, "ub0", "pb0", "u0", "p0", "prod", 2018, 1, 27, 12, 35, D(2018, 1, 27, 13)),  # same content
        (3, "ub0", "pb0", "u0", "p0", None, 2018, 1, 27, 12, 35, D(2018, 1, 27, 13)),
        (4, "ub0", "pb0", "u0", "p0", "prod", 2018, 2, 30, 12, 35, D(2018, 1, 27, 13)),
        (5, "ub0", "pb0", "u0", "p0", "prod", 2018, 1, 27, 24, 0, D(2018, 1, 27, 13)),
        (6, "ub0", "pb0", "u0", "p0", "prod", 2018, 1, 27, 12, -5, D(2018, 1, 27, 13)),
        (7, "UB0 ", "pb0", "u0", "p0", "prod", 2018, 1, 27, 12, 35, D(2018, 1, 27, 13)),
    ]
    root = write_tables(spark, {"data_collector": [current_row(D(2018, 1, 27, 12, 0))] * 3})
    from telemetry_engine import schemas
    spark.createDataFrame(reqs, schemas.MINUTE_REQUESTS).write.parquet(f"{root}/minute_requests.parquet")
    bad = {r.request_id: r.reason for r in per_minute.minute_request_validation(spark, root).collect()}
    assert bad == {3: "null_field", 4: "bad_time", 5: "bad_time", 6: "bad_time"}
    ans = per_minute.txn_count_per_minute_requests(spark, root).collect()
    by_req = {}
    for r in ans:
        by_req.setdefault(r.request_id, {})[r.slot] = r.txn_count
    assert sorted(by_req) == [1, 2, 7]
    assert by_req[1][25] == 3 and sum(by_req[1].values()) == 3 and by_req[2] == by_req[1]
    assert sum(by_req[7].values()) == 0 and len(by_req[7]) == 60
    cov = {r.request_id: (r.exact_match, r.loose_match, r.exact_rows)
           for r in per_minute.request_context_coverage(spark, root).collect()}
    assert cov[1] == (True, True, 3) and cov[7] == (False, True, 0) and cov[3] == (False, False, 0)

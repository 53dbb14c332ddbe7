"""Repair of migrated parameters and the search for cloned device ids, on values worked out by hand."""

import datetime as dt
from telemetry_engine.plans import devices
from tests.helpers import CTX, current_row, write_tables

D = dt.datetime


def test_clones_report_into_two_organisations_within_a_minute(spark):
    other, project = {**CTX, "org_id": "u1"}, {**CTX, "project_id": "p1"}
    at = D(2026, 2, 28, 23, 59, 30)
    rows = [
        current_row(at, "a"), current_row(at, "a"), current_row(at + dt.timedelta(seconds=60), "a", other), current_row(at - dt.timedelta(hours=2), "a"),
        current_row(at, "b"), current_row(at + dt.timedelta(seconds=61), "b", other), current_row(at, "c"), current_row(at, "c", project),
        current_row(at, ""), current_row(at, "", other), current_row(at, None), current_row(at, None, other),
        current_row(at, "A"), {**current_row(at, "A", other), "day": 31},
    ]
    found = devices.cloned_device_ids(spark, write_tables(spark, {"data_collector": rows})).collect()
    assert [tuple(r) for r in found] == [("a", 3, 2, at, at + dt.timedelta(seconds=60))]

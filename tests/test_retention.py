"""Archiving and erasing in stored tables, also after a stop, and reports worked out by hand."""

import datetime as dt
import os

import pytest
from telemetry_engine.plans import firmware, retention
from tests.helpers import CTX, current_row, legacy_row, write_tables

D = dt.datetime
GONE = "gone'org%"


def seen(df):
    return sorted((r.year, r.month, r.day, r.hour, r.device_id) for r in df.collect())


def tenant_tables(spark, target):
    ctx = {**CTX, "org_id": GONE}
    near = {**CTX, "org_id": GONE.upper()}
    rows = [current_row(D(2026, 3, 1), "a", ctx), current_row(D(2026, 3, 1), "a", ctx), current_row(D(2026, 3, 1), "a"),
            current_row(D(2026, 3, 2), "b", ctx), current_row(D(2026, 3, 3), "c", near), current_row(D(2026, 3, 3), "c", near)]
    cells = [{**r, "txn_count": 1} for r in rows]
    root = write_tables(spark, {
        "data_collector": rows, "hourly_aggregator": cells, "daily_aggregator": cells[4:], "minute_requests": [],
        "data_collector2": [legacy_row(D(2026, 3, 1), user_id=GONE), legacy_row(D(2026, 3, 1))]})
    retention.store_tenant_tables(spark, root, target)


def test_upgrade_impact_by_hand(spark):
    start = D(2026, 3, 1)
    at = lambda hours, device, version: current_row(start + dt.timedelta(hours=hours), device, device_firmware=version)
    rows = [at(0, "edge", "1"), at(240, "edge", "1"),
            at(90, "a", "1"), at(99, "a", None), at(100, "a", " V2"), at(100, "a", " V2"), at(101, "a", "1"), at(130, "a", "v2"),
            at(30, "b", "1"), at(110, "b", "v2 "), at(133, "b", "v2"),
            at(50, "late", "1"), at(200, "late", "v2"), at(100, "only", "v2"), at(90, "", "1"), at(100, "", "v2")]
    found = firmware.firmware_upgrade_impact(spark, write_tables(spark, {"data_collector": rows})).collect()
    # a: 2 rows before, 4 after, heard after a day; b: none in the 72 hours before, 2 after, then silent
    assert [tuple(r) for r in found] == [("v2", 2, 2, 6, 1)]

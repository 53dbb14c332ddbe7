"""Small hand-built activity tables for edge-case tests.

All tenants, devices and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from telemetry_engine import schemas

CTX = {"org_bucket": "ub0", "project_bucket": "pb0", "org_id": "u0", "project_id": "p0", "environment": "prod"}


def current_row(when: dt.datetime, device="d1", context=None, **extra):
    ctx = dict(CTX if context is None else context)
    row = {
        "year": when.year, "month": when.month, "day": when.day, "hour": when.hour,
        **ctx, "minutes": when.minute, "seconds": when.second, "device_id": device,
        "data_points": 1, "device_firmware": "fw1", "device_type": "t1", "transaction_id": "x",
        "volume_size": 10, "timestamp": when, "user_param": {"a": "1"},
    }
    row.update(extra)
    return row


def legacy_row(when: dt.datetime, device="d1", **extra):
    row = current_row(when, device)
    for gone in schemas.CURRENT_DEFAULTS:
        row.pop(gone)
    row["user_bucket"] = row.pop("org_bucket")
    row["user_id"] = row.pop("org_id")
    row.update(extra)
    return {f.name: row.get(f.name) for f in schemas.LEGACY}


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows as ``<root>/<name>.parquet``; returns the root."""
    root = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        schema = schemas.TABLES[name]
        data = [tuple(r.get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root

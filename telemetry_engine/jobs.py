"""Every end-to-end job by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from telemetry_engine.plans import (
    aggregates,
    anomalies,
    approximate,
    devices,
    firmware,
    graphs,
    migration,
    per_minute,
    quality,
    retention,
    tenants,
)
from telemetry_engine.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (per_minute, aggregates, tenants, devices, firmware, migration, retention, quality, approximate, graphs, anomalies,
            streaming)


def all_jobs() -> dict[str, Job]:
    """Public functions of the job modules whose first two parameters are
    ``(spark, root)``."""
    import inspect

    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found

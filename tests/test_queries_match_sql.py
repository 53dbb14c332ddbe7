"""Every job that has SQL stated beside it returns what DuckDB returns for
that SQL over the same tables, on the regular and the odd data set."""

import importlib
import inspect

import pytest

from tests.sqlcheck import assert_same

MODULES = [
    "telemetry_engine.plans.per_minute",
    "telemetry_engine.plans.aggregates",
    "telemetry_engine.plans.tenants",
    "telemetry_engine.plans.devices",
    "telemetry_engine.plans.firmware",
    "telemetry_engine.plans.migration",
    "telemetry_engine.plans.retention",
    "telemetry_engine.plans.quality",
    "telemetry_engine.plans.approximate",
    "telemetry_engine.plans.graphs",
    "telemetry_engine.plans.anomalies",
    "telemetry_engine.streaming.jobs",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    out.append(pytest.param(fn, value, id=fn.__name__))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_sql(spark, request, dataset, fn, sql):
    root = request.getfixturevalue(dataset)
    assert_same(fn(spark, root), root, sql)

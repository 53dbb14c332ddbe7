"""Row conversion from the legacy user-keyed schema to the current
organisation-keyed schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_engine import schemas
from telemetry_engine.functions.maps import stringify_map


def project_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types; other
    columns are dropped."""
    missing = [f.name for f in schema if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def rename_user_to_org(df: DataFrame, renames: Mapping[str, str] = schemas.LEGACY_RENAMES) -> DataFrame:
    """Rename the legacy tenant columns to their organisation names; values
    are unchanged."""
    missing = [c for c in renames if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns to rename: {missing}")
    return df.withColumnsRenamed(dict(renames))


def add_default_columns(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Backfill the columns the legacy schema lacks with constant defaults."""
    defaults = schemas.CURRENT_DEFAULTS if defaults is None else defaults
    return df.withColumns({name: F.lit(value) for name, value in defaults.items()})


def null_key_predicate(key) -> Column:
    pred = F.lit(False)
    for k in key:
        pred = pred | F.col(k).isNull()
    return pred


def legacy_to_current(legacy: DataFrame, map_mode: str = "entry", defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Map legacy rows to the 19 current columns in table order: renamed
    tenant columns, defaulted new columns and converted ``user_param``."""
    rows = rename_user_to_org(project_typed(legacy, schemas.LEGACY))
    rows = add_default_columns(rows, defaults).withColumn("user_param", stringify_map("user_param", map_mode))
    return project_typed(rows, schemas.CURRENT)

"""Micro-batch sinks that keep a keyed Parquet table current.

Streaming aggregations run in update mode: each micro-batch carries the new
absolute value of every key it changed (the running state lives in Spark's
checkpointed state store).  Writing those rows by key is idempotent, so a
micro-batch replayed after a failure writes the same table again: together
with the checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from telemetry_engine.sources.tables import upsert_table


def keyed_upsert(
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str],
    schema: T.StructType,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    null_safe_key: bool = False,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        upsert_table(rows, path, key, partition_by, schema, ts_col=None, null_safe_key=null_safe_key)

    return write

"""Shared handling of document columns and of text batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.session import stored as stored
from telemetry_engine.sources.tables import table_path

#: Bytes of text that a task turns into Python strings at a time.
SLICE_BYTES = 8 << 20


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, a null text as the empty one.

    Further columns are left behind here, so none of them can clash with the
    names an operator uses.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches so that about ``SLICE_BYTES`` of text are Python strings at once."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            held += size or 0
            if held >= SLICE_BYTES or i == len(sizes) - 1:
                part = batch.slice(start, i + 1 - start)
                yield part, part.column(column).to_pylist()
                start, held = i + 1, 0

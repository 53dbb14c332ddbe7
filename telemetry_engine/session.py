"""Where jobs keep the tables they write for themselves.

Intermediate and staged tables go to a fresh folder under the shared
``spark.checkpoint.dir`` that the cluster configures, so that they survive the
loss of an executor.  Only a local session without that setting gets a
private temporary folder, as in tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables of this session."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="telemetry-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def new_work_path(spark: SparkSession, name: str) -> str:
    """A folder path no other run uses, under the session's work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for an aggregated intermediate that a job reads in several branches:
    without it every branch would scan and aggregate the base table again.
    The checkpoint also cuts lineage, so a lost executor recomputes from the
    checkpoint, not from the raw table.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it from there.

    Used where a result is read several times or ends a round of an iteration:
    it is computed once, and a lost executor takes nothing of it away.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

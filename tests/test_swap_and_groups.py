"""Upserts that stop during their swap, and groups of linked projects."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_engine import schemas
from telemetry_engine.operators.graph import connected_components
from telemetry_engine.plans import graphs

SCHEMA = T.StructType([T.StructField("day", T.IntegerType()), T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_long_chain_is_one_group(spark):
    nodes = spark.range(303).select(F.col("id").alias("node"))
    links = spark.range(299).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = {r.node: r.label for r in connected_components(nodes, links).collect()}
    assert found == {i: 0 if i < 300 else i for i in range(303)}


def test_projects_with_slashes_stay_apart(spark, tmp_path):
    rows = [("a/b", "c", "d1"), ("a", "b/c", "d2"), ("x", "1", "d3"), ("x", "2", "d3")]
    columns = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("org_id", "project_id", "device_id") else F.col(f.name)
               for f in schemas.TABLES["data_collector"]]
    spark.createDataFrame(rows, "org_id string, project_id string, device_id string").select(*columns).write.parquet(
        str(tmp_path / "data_collector.parquet"))
    found = {(r.org_id, r.project_id): r.group_size for r in graphs.linked_projects_by_device(spark, str(tmp_path)).collect()}
    assert found == {("a/b", "c"): 1, ("a", "b/c"): 1, ("x", "1"): 2, ("x", "2"): 2}

"""Projects linked by shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.operators.graph import connected_components
from telemetry_engine.session import materialize
from telemetry_engine.sources.tables import scan_table


def linked_projects_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Groups of (org_id, project_id) linked, directly or through chains, by
    devices that reported into more than one of them.

    ``group_id`` is the least member as ``org_id/project_id`` (org first, then
    project, by code point); ``group_size`` counts the members.
    """
    df = scan_table(spark, root, "data_collector")
    seen = materialize(df.select(F.struct("org_id", "project_id").alias("node"), "device_id").distinct())
    # a device links each of its projects to the least of them; one seen in a single project links nothing
    known = seen.where("device_id != ''")
    shared = known.groupBy("device_id").agg(F.min("node").alias("least"), F.max("node").alias("greatest")).where("least != greatest")
    links = known.join(shared, "device_id").select(F.col("node").alias("a"), F.col("least").alias("b"))
    labels = connected_components(seen, links)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        "node.org_id", "node.project_id",
        F.concat(F.col("label.org_id"), F.lit("/"), F.col("label.project_id")).alias("group_id"), "group_size")


LINKED_PROJECTS_BY_DEVICE_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT org_id, project_id FROM data_collector),
e AS (SELECT DISTINCT device_id, org_id, project_id FROM data_collector WHERE device_id IS NOT NULL AND device_id <> ''),
pairs AS (
  SELECT DISTINCT a.org_id AS ao, a.project_id AS ap, b.org_id AS bo, b.project_id AS bp
  FROM e a JOIN e b ON a.device_id = b.device_id
),
reach(ao, ap, bo, bp) AS (
  SELECT org_id, project_id, org_id, project_id FROM nodes
  UNION
  SELECT r.ao, r.ap, p.bo, p.bp FROM reach r JOIN pairs p ON r.bo = p.ao AND r.bp = p.ap
)
SELECT ao AS org_id, ap AS project_id, arg_min(bo || '/' || bp, (bo, bp)) AS group_id, count(*) AS group_size
FROM reach GROUP BY ao, ap
"""

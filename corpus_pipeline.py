"""Turns raw documents into encoded training text, stage by stage.

Every stage takes ``(spark, docs, root)``, works on all documents its
predecessor kept, and returns documents with their own columns; the last one
returns the encoded texts.  ``run`` writes each stage's result as a table in
the shared checkpoint folder and hands that to the next, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.llm import byte_bpe, decontamination, minhash, personal_data, quality
from telemetry_engine.llm.queries import GOOD_SCORE, tokenizer_file
from telemetry_engine.llm.texts import read_documents, stored
from telemetry_engine.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, spark.read.parquet(table_path(root, "labels")))
    return quality.keep_scored(docs, model, GOOD_SCORE)


#: Name of the key that stages give to rows.
ROW_KEY = "pipeline_row_key"


def _with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, as ids can be missing or repeated.

    They are stored, because the keys would differ if rows were read in other parts.
    """
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-documents")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, one without id only if none has one."""
    rows = _with_row_key(docs)
    groups = minhash.near_duplicate_groups(rows, id_col=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY))
    kept = groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW_KEY}")
    return rows.join(kept, ROW_KEY, "left_semi").drop(ROW_KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _with_row_key(docs)
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    leaks = decontamination.find_contamination(rows, benchmark, id_col=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return rows.join(leaks, ROW_KEY, "left_anti").drop(ROW_KEY)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, each span of personal data replaced by its kind."""
    masked = personal_data.mask_text(F.col("text"), personal_data.learn_span_classifier(docs))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep_ids=True).drop("decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

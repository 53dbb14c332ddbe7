"""The stages of the corpus pipeline on the regular and the odd tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from telemetry_engine.llm.texts import read_documents
from tests.llm.conftest import prose


def test_each_stage_keeps_the_columns_of_documents(spark, odd):
    docs = read_documents(spark, odd)
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns, name
        assert 0 < out.count() <= left, name


def test_clean_documents_stay_and_leaks_go(spark, sf001):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").collect()}
    docs = {r.doc_id: r.text for r in read_documents(spark, sf001).collect()}
    items = [r.text for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    assert kept < set(docs) and len(kept) > 0.6 * len(docs)
    assert not any(item in docs[i] for i in kept for item in items)


def test_rows_with_repeated_or_missing_ids_are_judged_by_their_text(spark, sf001):
    item = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).first().text
    texts = [(1, prose(1, 80)), (1, prose(3, 80)), (2, prose(1, 80)), (None, prose(5, 80)), (None, prose(5, 80)), (None, prose(3, 80)),
             (4, prose(8, 80)), (4, item), (None, item + " " + prose(9, 20))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf001)
    left = {(r.doc_id, r.text) for r in single.collect()}
    assert single.count() == len(left) and left == set(texts) - {texts[2], texts[5]}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, sf001)
    assert {(r.doc_id, r.text) for r in clean.collect()} == {texts[0], texts[1], texts[3], texts[6]}


def test_stages_take_no_documents_and_keep_other_columns(spark, odd):
    docs = read_documents(spark, odd).withColumn("row_key", F.lit("mine"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd).collect() == [], name
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        assert {r.row_key for r in stage(spark, docs, odd).collect()} == {"mine"}

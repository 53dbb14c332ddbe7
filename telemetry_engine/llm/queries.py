"""The corpus operators applied to whole tables with production parameters.

Each function takes ``(spark, root)``, where ``root`` holds the tables, and
returns one row for each document or page.  Where an operator returns texts or
spans, the digest columns derived here make large results easy to compare.
Tokenizer files are read from ``tokenizer_dir``, by default the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.llm import (
    byte_bpe,
    decontamination,
    html_text,
    minhash,
    personal_data,
    quality,
    resampling,
    set_join,
    suffix_dedup,
    token_counts,
    word_windows,
)
from telemetry_engine.llm.texts import read_documents

#: A document is good from this probability on.
GOOD_SCORE = 0.7


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def remove_earlier_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left of each document once 50-byte strings of earlier ones are gone."""
    return suffix_dedup.remove_earlier_strings(read_documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in each document, counted by kind."""
    docs = read_documents(spark, root)
    found = personal_data.find_personal_data(docs, personal_data.learn_span_classifier(docs))
    base = list(personal_data.BASE_PATTERNS)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = {f"n_{kind}": F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long") for kind in base}
    return found.select(
        "doc_id",
        *[counts[f"n_{kind}"].alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < len(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over a context of ``limit`` tokens."""
    counted = token_counts.count_tokens(read_documents(spark, root), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def remove_repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """Words left of each document once every repeated run of 35 words is gone."""
    return word_windows.remove_repeated_windows(read_documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 85 % alike."""
    found = minhash.near_duplicate_groups(read_documents(spark, root), shingle_words=3, percent=85, bands=24, rows=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return byte_bpe.encode_documents(read_documents(spark, root), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def alike_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles are at least 80 % alike, no link missed."""
    return set_join.join_alike(read_documents(spark, root))

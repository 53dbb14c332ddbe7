"""Draws the documents that read most like a target collection.

Word runs are hashed into buckets, and a bucket's gain tells how much more
often it occurs in the target than in the corpus.  A document's weight is the
mean gain of its features.  With Gumbel noise added, the highest scores are a
sample without replacement in proportion to the weights' exponentials.

The hash is the CRC-32 of the features' bytes.  Each text is scanned once for
the running CRC before and after every word; the CRC of any run of words then
follows from the two values around it, because appending bytes is a linear
map over GF(2) that can be cancelled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_engine.llm.texts import id_and_text, stored, text_slices

#: Bytes of words as they are, lower-cased; every other ASCII byte separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_POLYNOMIAL = 0xEDB88320


@cache
def _shift_tables(power: int) -> np.ndarray:
    """The change of a CRC when ``2 ** power`` zero bytes follow, by value of each of its four bytes."""
    bits = np.arange(32, dtype=np.uint32)
    if power == 0:
        images = np.uint32(1) << bits
        for _ in range(8):
            images = np.where(images & 1, (images >> 1) ^ np.uint32(_POLYNOMIAL), images >> 1).astype(np.uint32)
    else:
        half = _shift_tables(power - 1)
        images = _through(half, _through(half, np.uint32(1) << bits))
    values = np.arange(256, dtype=np.uint32)
    tables = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        tables[bit // 8] ^= np.where(values >> (bit % 8) & 1, images[bit], 0).astype(np.uint32)
    return tables


def _through(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def _shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as it becomes when as many zero bytes follow as ``lengths`` says."""
    crcs, power = crcs.copy(), 0
    while (left := lengths >> power).any():
        some = (left & 1).astype(bool)
        crcs[some] = _through(_shift_tables(power), crcs[some])
        power += 1
    return crcs


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_WORD_BYTES).split()


def run_crcs(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` words, joined by one space."""
    if not words:
        return np.empty(0, np.uint32)
    pieces = b" ".join(words).replace(b" ", b"\n ").split(b"\n")
    after = np.fromiter(accumulate(pieces, lambda crc, piece: zlib.crc32(piece, crc), initial=0), np.uint32, len(words) + 1)[1:]
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(words)))
    space = np.uint32(zlib.crc32(b" "))
    before = np.r_[np.uint32(0), _through(_shift_tables(0), after[:-1]) ^ space]
    begins = np.r_[0, ends[:-1] + 1]
    runs = []
    for size in range(1, min(longest, len(words)) + 1):
        count = len(words) - size + 1
        runs.append(after[size - 1:] ^ _shifted(before[:count], ends[size - 1:] - begins[:count]))
    return np.concatenate(runs)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, sources in text_slices(batches):
            for text in sources:
                total += np.bincount(run_crcs(split_words(text), longest) % np.uint32(buckets), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], names=["bucket", "features"])

    counts = np.zeros(buckets, np.int64)
    summed = texts.mapInArrow(count, "bucket int, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    for row in summed.collect():  # at most one row for each bucket
        counts[row.bucket] = row.features
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, floored."""
    corpus, wanted = (bucket_counts(texts, longest, buckets) for texts in (docs, target))
    all_corpus, all_wanted = float(corpus.sum() + buckets), float(wanted.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_wanted)))
                     for s, t in zip(corpus.tolist(), wanted.tolist())], np.int64)


def weigh(texts: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each text's features."""

    def mean_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches):
            rows = []
            for text in sources:
                words = split_words(text)
                features = run_crcs(words, longest)
                total = int(gains[features % np.uint32(len(gains))].sum())
                rows.append((len(words), len(features), total // max(1, len(features))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return texts.mapInArrow(mean_gain, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 25,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``; ``rank`` is null for documents not drawn.

    Drawn are ``percent`` hundredths of the documents with at least
    ``least_words`` words, by score, the smaller id first on ties.  Features
    are all runs of 1 to ``longest`` words in lower case.  A null text has no
    features and weight 0.  The noise depends only on the id and ``seed``, so
    a rerun draws the same documents.  A row without an id has no score and
    is not drawn.  ``target`` needs a column ``text``.
    """
    texts = id_and_text(docs, id_col, text_col)
    gains = bucket_gains(texts, target, longest, buckets)
    drawn_hash = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_hash.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(weigh(texts, gains, longest).withColumn("score", F.col("weight") + noise), "scores")

    # Scores are whole numbers of a bounded range, and the noise spreads even equal
    # texts over thousands of them: this table stays small, and no score is hot.
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    by_score = scored.where(able).groupBy("score").agg(F.count("*").alias("rows"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    taken = by_score.select(
        F.col("score").alias("of_score"), F.coalesce(F.sum("rows").over(higher), F.lit(0)).alias("ahead"),
        F.floor(F.sum("rows").over(everything) * percent / 100).alias("wanted")).where("ahead < wanted")

    placed = scored.join(taken, able & (F.col("score") == F.col("of_score")), "left")
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = placed.where("ahead is not null").withColumn("place", place).select(
        *columns, F.when(F.col("place") <= F.col("wanted"), F.col("place")).cast("long").alias("rank"))
    return ranked.unionByName(placed.where("ahead is null").select(*columns, F.lit(None).cast("long").alias("rank")))

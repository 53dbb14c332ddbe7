"""Removes passages of many words that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemetry_engine.llm.minhash import WordHashes
from telemetry_engine.llm.repeats import (
    default_buckets,
    hash_blocks,
    keyed_texts,
    known_mask,
    repeated_grams,
    repeated_hashes,
    rolling_hashes,
    smallest_grams,
)
from telemetry_engine.llm.texts import text_slices


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a window of ``length`` that begins where ``starts`` is true."""
    change = np.zeros(total + 1, np.int64)
    change[:len(starts)] += starts
    change[length:length + len(starts)] -= starts
    return np.cumsum(change)[:total] > 0


def remove_repeated_windows(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    gram: int = 8,
    buckets: int | None = None,
    keep_text: bool = False,
) -> DataFrame:
    """Remove each word covered by a window of words that starts anywhere else too.

    Every window has a 64-bit Rabin-Karp hash.  Windows whose smallest gram
    occurs once can't repeat; the hashes of all others are counted over the
    corpus, and repeated windows merge into maximal intervals.  Returns
    ``doc_id, n_words, n_removed, kept_sha256`` and with ``keep_text`` the kept
    words joined by single spaces.  Words are runs without ASCII white space;
    null and empty texts have none.  Repeated rows repeat each other's words.
    """
    texts = keyed_texts(docs, id_col, text_col)
    buckets = buckets or default_buckets(docs)
    words_of = WordHashes()

    def to_units(text: str) -> np.ndarray:
        words = text.encode("utf-8").split()
        return np.fromiter(map(words_of.__getitem__, words), np.uint64, len(words))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches):
            rows = []
            for key, known, text in zip(part.column("key").to_pylist(), part.column("known").to_pylist(), sources):
                units = to_units(text)
                maybe = known_mask(smallest_grams(units, window, gram), known)
                if maybe.any():
                    rows.append((key, rolling_hashes(units, window)[maybe]))
            yield hash_blocks(rows, buckets)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches):
            totals, removed, digests, kept_texts = [], [], [], []
            for known, text in zip(part.column("known").to_pylist(), sources):
                words = text.encode("utf-8").split()
                gone = np.zeros(len(words), bool)
                if known:
                    gone = covered(known_mask(rolling_hashes(to_units(text), window), known), window, len(words))
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words)
                totals.append(len(words))
                removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
                if keep_text:
                    kept_texts.append(kept.decode("utf-8"))
            arrays = [part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            if keep_text:
                arrays.append(pa.array(kept_texts, pa.string()))
                names.append("text")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    grams = repeated_grams(texts, to_units, window, gram, buckets, within=True)
    counted = texts.join(grams, "key").mapInArrow(windows, "bucket int, hashes binary, keys binary, counts binary")
    result = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text
    return texts.join(repeated_hashes(counted), "key", "left").mapInArrow(clean, result)

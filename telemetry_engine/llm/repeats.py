"""Finds what repeats across documents without moving what doesn't.

A window of ``length`` units (bytes or words) is represented by the smallest
hash among its short grams.  Equal windows have equal smallest grams, so only
windows whose gram turns up in another document, or again, can repeat.  One
gram stands for many neighbouring windows, which makes this first exchange a
small part of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.texts import id_and_text, text_slices

_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` units, modulo 2**64.

    Runs of doubled length are put together from two halves, and ``length``
    from the powers of two in it.
    """
    result, taken, power = None, 0, 1
    block, factor = units.astype(np.uint64), _BASE
    n = len(units) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    while True:
        if length & power:
            part = block[taken:taken + n]
            result = part.copy() if result is None else result * factor + part
            taken += power
        power *= 2
        if power > length:
            return mixed(result)
        block = block[:-(power // 2)] * factor + block[power // 2:]
        factor = factor * factor


def smallest_grams(units: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For every window of ``length`` units the smallest hash of its grams."""
    return _sliding_minimum(rolling_hashes(units, gram), length - gram + 1)


def _sliding_minimum(low: np.ndarray, span: int) -> np.ndarray:
    have = 1
    if len(low) < span:
        return np.empty(0, np.uint64)
    while have < span:
        step = min(have, span - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return low


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key, doc_id, text``; rows equal in id and text share a key, and no other rows do."""
    return id_and_text(docs, id_col, text_col).select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def hash_blocks(rows: list[tuple[int, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """Hashes of several documents, dealt over buckets: one row for each bucket."""
    keys = np.array([k for k, _ in rows], np.int64)
    hashes = np.concatenate([h for _, h in rows]) if rows else np.empty(0, np.uint64)
    owners = np.repeat(np.arange(len(rows)), [len(h) for _, h in rows])
    bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    out: list[list] = [[], [], [], []]
    for b in range(buckets):
        part = order[cuts[b]:cuts[b + 1]]
        if len(part):
            docs, counts = np.unique(owners[part], return_counts=True)
            for column, value in zip(out, (b, hashes[part].tobytes(), keys[docs].tobytes(), counts.astype(np.uint32).tobytes())):
                column.append(value)
    return pa.RecordBatch.from_arrays(
        [pa.array(out[0], pa.int32()), *(pa.array(c, pa.binary()) for c in out[1:])], names=["bucket", "hashes", "keys", "counts"])


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def repeated_hashes(blocks: DataFrame) -> DataFrame:
    """``key, known``: for each document those of its hashes that occur at least twice.

    ``blocks`` has the rows of ``hash_blocks``; a document may list a hash
    more than once, and then it repeats already.
    """

    def repeated(table: pa.Table) -> pa.Table:
        hashes = joined(table.column("hashes"), np.uint64)
        keys = np.repeat(joined(table.column("keys"), np.int64), joined(table.column("counts"), np.uint32))
        order = np.argsort(hashes)
        hashes, keys = hashes[order], keys[order]
        same = np.r_[False, hashes[1:] == hashes[:-1], False]
        some = same[1:] | same[:-1]
        hashes, keys = hashes[some], keys[some]
        order = np.argsort(keys, kind="stable")
        hashes, keys = hashes[order], keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
        known = [np.unique(h).tobytes() for h in np.split(hashes, starts[1:])] if len(keys) else []
        return pa.table({"key": pa.array(keys[starts]), "known": pa.array(known, pa.binary())})

    found = blocks.groupBy("bucket").applyInArrow(repeated, "key long, known binary")
    return found.groupBy("key").agg(F.collect_list("known").alias("known"))


def repeated_grams(
    texts: DataFrame, to_units: Callable[[str], np.ndarray], length: int, gram: int, buckets: int, within: bool
) -> DataFrame:
    """``key, known``: the smallest grams of each document that other documents
    have too or, with ``within``, that return in the document itself."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches):
            rows = []
            for key, text in zip(part.column("key").to_pylist(), sources):
                hashes = rolling_hashes(to_units(text), gram)
                low = _sliding_minimum(hashes, length - gram + 1)
                if not len(low):
                    continue
                chosen = np.unique(low[np.r_[True, low[1:] != low[:-1]]])
                if within:
                    at = np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)
                    times = np.bincount(at[chosen[at] == hashes], minlength=len(chosen))
                    chosen = np.repeat(chosen, np.minimum(times, 2))
                rows.append((key, chosen))
            yield hash_blocks(rows, buckets)

    return repeated_hashes(texts.mapInArrow(grams, "bucket int, hashes binary, keys binary, counts binary"))


def known_mask(values: np.ndarray, known: list[bytes] | None) -> np.ndarray:
    """Which of ``values`` are among the packed hashes of ``known``."""
    if not known or not len(values):
        return np.zeros(len(values), bool)
    table = np.sort(np.frombuffer(b"".join(known), np.uint64))
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def default_buckets(df: DataFrame) -> int:
    """As many buckets as the session has shuffle partitions, which follow the
    input's size, and at least 64."""
    return max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))

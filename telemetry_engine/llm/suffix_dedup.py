"""Removes byte strings that an earlier document already has, by sorting suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.repeats import default_buckets, joined, keyed_texts, known_mask, repeated_grams, smallest_grams
from telemetry_engine.llm.texts import stored, text_slices

#: Bytes of text that are sorted together, on average.
GROUP_BYTES = 16 << 20

_LAST = np.iinfo(np.int64).max


def sort_suffixes(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings ``data[s:s + length]`` and tell which are equal.

    Returns the starts in the order of their strings, and for each whether its
    string differs from the one before it.  Multikey sorting takes eight bytes
    at a time; only groups that are equal so far and differ in the next eight
    are sorted further.
    """
    starts = starts.copy()
    fresh = np.zeros(len(starts), bool)
    if not len(starts):
        return starts, fresh
    fresh[0] = True
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    for at in [*range(0, length - 8, 8), length - 8]:
        word = words[starts + at].astype(np.uint64)
        group = np.cumsum(fresh, dtype=np.int32) - 1
        differs = np.r_[False, word[1:] != word[:-1]] & ~fresh
        some = np.flatnonzero(np.logical_or.reduceat(differs, np.flatnonzero(fresh))[group])
        order = some[np.lexsort((word[some], group[some]))]
        starts[some], word[some] = starts[order], word[order]
        fresh[1:] |= word[1:] != word[:-1]
    return starts, fresh


def _earliest_owner(segments: list[bytes], owners: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every segment the smallest owner of an equal window.

    Returns these for all windows in a row, and where each segment's begin.
    """
    data = b"".join(segments)
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    counts = sizes - length + 1
    offsets = np.cumsum(sizes) - sizes
    begins = np.cumsum(counts) - counts
    segment = np.repeat(np.arange(len(segments)), counts)
    starts = offsets[segment] + np.arange(counts.sum()) - begins[segment]
    earliest = owners[segment]
    if len(segments):
        # equal windows have equal smallest grams: a segment alone with its gram has no window in common
        grams = smallest_grams(np.frombuffer(data, np.uint8), length, gram)[offsets]
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        shared = np.flatnonzero((times[which] > 1)[segment])
        if len(shared):
            order, fresh = sort_suffixes(data, starts[shared], length)
            places = np.empty(len(data), np.int32)
            places[starts[shared]] = shared
            position = places[order]
            least = np.minimum.reduceat(earliest[position], np.flatnonzero(fresh))
            earliest[position] = least[np.cumsum(fresh) - 1]
    return earliest, begins


def remove_earlier_strings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    gram: int = 16,
    buckets: int | None = None,
    keep_bytes: bool = False,
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts
    in a document with a smaller id.

    Texts are UTF-8 bytes, a null text is empty, and matches never cross
    documents.  Strings are judged on the input.  Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256``, and with ``keep_bytes`` the bytes left.
    Rows that share an id take nothing from each other; a null id counts as
    the largest.

    Suffixes are sorted where they can match: stretches whose smallest gram
    occurs in several places are dealt out by that gram, so equal strings
    always meet, and every task sorts its own part.
    """
    texts = keyed_texts(docs, id_col, text_col)
    buckets = buckets or default_buckets(docs)
    to_units = lambda text: np.frombuffer(text.encode("utf-8"), np.uint8)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches):
            dealt: list[list[tuple]] = [[] for _ in range(buckets)]
            for key, doc_id, known, text in zip(*(part.column(c).to_pylist() for c in ("key", "doc_id", "known")), sources):
                data = text.encode("utf-8")
                low = smallest_grams(np.frombuffer(data, np.uint8), length, gram)
                maybe = known_mask(low, known)
                edges = np.flatnonzero(np.r_[True, low[1:] != low[:-1], True]) if len(low) else np.zeros(1, int)
                begins, ends = edges[:-1], edges[1:]
                some = maybe[begins]
                begins, ends = begins[some], ends[some]
                places = ((low[begins] >> np.uint64(40)) % np.uint64(buckets)).tolist()
                owner = _LAST if doc_id is None else doc_id
                for bucket, begin, end in zip(places, begins.tolist(), ends.tolist()):
                    dealt[bucket].append((key, owner, begin, data[begin:end + length - 1]))
            rows = [(b, *zip(*found)) for b, found in enumerate(dealt) if found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32())]
                + [pa.array([np.array(r[i], np.int64).tobytes() for r in rows], pa.binary()) for i in (1, 2, 3)]
                + [pa.array([np.fromiter(map(len, r[4]), np.int32, len(r[4])).tobytes() for r in rows], pa.binary()),
                   pa.array([b"".join(r[4]) for r in rows], pa.binary())],
                names=["bucket", "keys", "owners", "begins", "sizes", "data"])

    def match(table: pa.Table) -> pa.Table:
        keys, owners, begins = (joined(table.column(c), np.int64) for c in ("keys", "owners", "begins"))
        numbers: dict[bytes, int] = {}
        which = []
        for data, sizes in zip(table.column("data"), table.column("sizes")):
            data, at = data.as_py(), 0
            for size in np.frombuffer(sizes.as_py(), np.int32).tolist():
                which.append(numbers.setdefault(data[at:at + size], len(numbers)))
                at += size
        which = np.array(which, np.int64)
        least = np.full(len(numbers), _LAST, np.int64)
        np.minimum.at(least, which, owners)
        distinct = list(numbers)
        earliest, window_begins = _earliest_owner(distinct, least, length, gram)
        counts = np.fromiter(map(len, distinct), np.int64, len(distinct)) - length + 1
        out_keys, out_spans = [], []
        for start in range(0, len(which), 50_000):
            part = which[start:start + 50_000]
            n = counts[part]
            row = np.repeat(np.arange(len(part)), n)
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            gone = earliest[window_begins[part][row] + offset] < owners[start:start + 50_000][row]
            row, at = row[gone], (begins[start:start + 50_000][row] + offset)[gone]
            if not len(row):
                continue
            edge = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)])
            last = np.r_[edge[1:], len(row)] - 1
            out_keys.append(keys[start:start + 50_000][row[edge]])
            out_spans.append(np.c_[at[edge], at[last] + length])
        if not out_keys:
            return pa.table({"key": pa.array([], pa.int64()), "spans": pa.array([], pa.binary())})
        found, spans = np.concatenate(out_keys), np.concatenate(out_spans)
        order = np.argsort(found, kind="stable")
        found, spans = found[order], spans[order]
        firsts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        return pa.table({"key": found[firsts], "spans": pa.array([s.tobytes() for s in np.split(spans, firsts[1:])], pa.binary())})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * keep_bytes
        for part, sources in text_slices(batches):
            columns: list[list] = [[] for _ in names[1:]]
            for packed, copied, text in zip(part.column("spans").to_pylist(), part.column("copied").to_pylist(), sources):
                data = text.encode("utf-8")
                if copied and len(data) >= length:
                    spans = np.array([[0, len(data)]])
                else:
                    spans = merged_spans(np.frombuffer(b"".join(packed or []), np.int64).reshape(-1, 2))
                edges = [0, *spans.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                row = (len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept)
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    # a later copy of a whole text goes as a whole, and needs no sorting
    digests = texts.select("key", F.coalesce("doc_id", F.lit(_LAST)).alias("owner"), F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("owner").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copies = digests.join(firsts, "digest").where("owner > first").select("key", F.lit(True).alias("copied")).distinct()
    copies = stored(copies, "copies")
    once = texts.join(copies, "key", "left_anti")
    grams = stored(repeated_grams(once.select("key", "text"), to_units, length, gram, buckets, within=False), "repeated-grams")
    # groups of bounded size: a repeated gram stands for a stretch of about this many bytes
    held = grams.agg(F.sum(F.aggregate("known", F.lit(0).cast("long"), lambda n, k: n + F.length(k)))).first()[0] or 0
    buckets = max(buckets, -(-held // 8 * (length + (length - gram) // 2) // GROUP_BYTES))
    dealt = texts.join(grams, "key").mapInArrow(
        stretches, "bucket int, keys binary, owners binary, begins binary, sizes binary, data binary")
    spans = dealt.groupBy("bucket").applyInArrow(match, "key long, spans binary").groupBy("key").agg(F.collect_list("spans").alias("spans"))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes
    known = spans.join(copies, "key", "full")
    return texts.join(known, "key", "left").mapInArrow(clean, result)


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans as maximal ones, in order."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.r_[True, spans[1:, 0] > reach[:-1]]
    last = np.r_[np.flatnonzero(first)[1:], len(spans)] - 1
    return np.c_[spans[first, 0], reach[last]]

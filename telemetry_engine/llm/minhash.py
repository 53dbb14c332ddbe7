"""Near-duplicate documents by MinHash, with every link confirmed on full sets.

Each document is the set of its distinct word shingles.  Universal hash minima
in bands bring similar sets into common buckets; signatures are compared
inside a bucket, and the pairs left are confirmed on the sets themselves.
Linked documents become groups by alternating large-star and small-star.

Equal sets count as one throughout, so copies cost nothing.  In a bucket the
sets are first compared with one centre, the set with most copies, and only
sets that are not in one group by then are compared with each other: a large
group of near copies needs about one pair for each member, not all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.texts import id_and_text, stored, text_slices

#: Sets of one bucket that are compared in one task.
BLOCK_SETS = 1_500

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of each word, made on first use and kept for a while."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_set(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words; a shorter
    text is one shingle, a text without words has none."""
    words = text.encode("utf-8").lower().split()  # on bytes, both know ASCII only
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mixed(out * _MIX + h[i:len(h) - size + 1 + i])
    out.sort()
    return out[np.r_[True, out[1:] != out[:-1]]]


def _coefficients(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    return rng.integers(0, 1 << 32, count, np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, count, np.uint32)


def signature(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash ``a * x + b`` over the upper halves of the set's values."""
    low = np.full(len(a), np.iinfo(np.uint32).max, np.uint32)
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(halves), 1024):
        hashed = a[:, None] * halves[None, start:start + 1024]
        hashed += b[:, None]
        np.minimum(low, hashed.min(1), out=low)
    return low


def _describe(texts: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Set size, a digest of the set and the signature of every document."""
    a, b = _coefficients(bands * rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, sources in text_slices(batches):
            counts, digests, signatures = [], [], []
            for text in sources:
                shingles = shingle_set(text, size, hashes)
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles, a, b).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "signature"])

    return texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, signature binary")


def _bucketed(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """One row for each set and band: ``set_id, copies, band, bucket``."""
    width = 4 * rows
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * width + 1, F.lit(width))))
    return sets.select("set_id", "copies", F.posexplode(keys).alias("band", "bucket"))


def _members(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``set_id, members``: the shingle sets of the documents listed in ``ids``, packed."""

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, sources in text_slices(batches):
            packed = pa.array([shingle_set(t, size, hashes).tobytes() for t in sources], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], names=["set_id", "members"])

    needed = ids.select(F.col("set_id").alias("doc_id")).distinct()
    return texts.join(needed, "doc_id", "left_semi").mapInArrow(to_sets, "set_id long, members binary").distinct()


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate((x, y)), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids whose sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_alike(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = members.select(F.col("set_id").alias("a"), F.col("members").alias("x"))
    right = members.select(F.col("set_id").alias("b"), F.col("members").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct()


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``set_id, group``: the smallest id that each node reaches over ``links`` (``a, b``).

    Large-star connects the larger neighbours of a node to its smallest one,
    small-star the smaller ones and the node itself.  They alternate until no
    link changes, which takes about the logarithm of the longest chain.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    state_of = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    before = state_of(links)
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).where("hi != lo")
        small = large.groupBy("hi").agg(F.min("lo").alias("m"))
        joined = large.join(small, "hi")
        links = stored(
            joined.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(small.select("hi", F.col("m").alias("lo"))).distinct(), "links")
        state = state_of(links)
        if state == before:
            break
        before = state
    return nodes.select("set_id").join(links.select(F.col("hi").alias("set_id"), F.col("lo").alias("group")), "set_id", "left").select(
        "set_id", F.coalesce("group", "set_id").alias("group"))


def _whole_meets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``bucket, i, j`` in tables that cut none of these groups,
    with the places where groups start and the end."""

    def starts(table: pa.Table) -> np.ndarray:
        keys = [table.column(c).to_numpy() for c in ("bucket", "i", "j")]
        return np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)])

    held: pa.Table | None = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        at = starts(held)
        if len(at) > 1:
            yield held.slice(0, at[-1]), at
            held = held.slice(at[-1])
    if held is not None:
        yield held, np.r_[starts(held), len(held)]


class _Meet:
    """The sets that meet in one task for one bucket, and which of them may be alike."""

    def __init__(self, columns: dict[str, np.ndarray], signs: np.ndarray, start: int, stop: int, rows: int, least: float) -> None:
        self.group, self.own = (columns[c][start:stop].copy() for c in ("group", "own"))
        self.within = columns["i"][start] == columns["j"][start]
        self.band, self.signs, self.rows, self.least = int(columns["band"][start]), signs[start:stop], rows, least

    def partners(self, k: int) -> np.ndarray:
        """Later sets of other groups with a near signature that share no earlier band with set ``k``."""
        apart = self.group[k + 1:] != self.group[k]
        if not self.within:
            apart &= self.own[k + 1:] != self.own[k]
        rest = np.flatnonzero(apart) + k + 1
        if not len(rest):
            return rest
        same = self.signs[rest] == self.signs[k]
        near = same.mean(1) >= self.least
        rest, same = rest[near], same[near]
        earlier = same[:, :self.band * self.rows].reshape(len(rest), self.band, self.rows).all(2).any(1)
        return rest[~earlier]


def _meets(table: pa.Table, starts: np.ndarray, width: int, rows: int, least: float) -> Iterator[tuple[int, int, _Meet]]:
    columns = {c: table.column(c).to_numpy() for c in ("group", "own", "band", "i", "j")}
    signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(len(table), width)
    for start, stop in zip(starts.tolist(), starts[1:].tolist()):
        if stop - start > 1:
            yield start, stop, _Meet(columns, signs, start, stop, rows, least)


def _links_between_groups(
    sets: DataFrame, buckets: DataFrame, groups: DataFrame, members: DataFrame, percent: int, bands: int, rows: int
) -> DataFrame:
    """Links ``a, b`` that connect different groups which share a bucket.

    A large bucket is cut into blocks of about ``BLOCK_SETS`` sets, and every
    two blocks meet on their own.  There a pair counts only in the first band
    it shares and only if its signatures leave the similarity possible.
    Signatures alone first tell which sets have such a partner; only these
    bring their shingles.  They are then compared as long as nothing found so
    far connects them, so a meeting returns fewer links than it has sets.
    """
    placed = buckets.join(groups, "set_id")
    open_buckets = (
        placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("members"))
        .where("low != high").select("bucket", F.ceil(F.col("members") / BLOCK_SETS).cast("int").alias("blocks")))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("own"), other).alias("i"), F.greatest(F.col("own"), other).alias("j")))
    rows_in = (
        placed.join(open_buckets, "bucket").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .select("set_id", "group", "bucket", "band", "own", F.explode(meets).alias("meet"))
        .join(sets.select("set_id", "signature"), "set_id")
        .select("set_id", "group", "own", "band", "signature", "bucket", F.col("meet.i").alias("i"), F.col("meet.j").alias("j")))
    share = percent / 100
    width = bands * rows
    least = share - 4.5 * (share * (1 - share) / width) ** 0.5

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_meets(batches):
            keep = np.zeros(len(table), bool)
            for start, _, meet in _meets(table, starts, width, rows, least):
                for k in range(len(meet.group) - 1):
                    partners = meet.partners(k)
                    if len(partners):
                        keep[start + k] = True
                        keep[start + partners] = True
            yield from table.filter(pa.array(keep)).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_meets(batches):
            ids = table.column("set_id").to_numpy()
            packed = [np.frombuffer(m, np.uint64) for m in table.column("members").to_pylist()]
            found: list[tuple[int, int]] = []
            for start, _, meet in _meets(table, starts, width, rows, least):
                group = meet.group
                for k in range(len(group) - 1):
                    for other in meet.partners(k).tolist():
                        if group[other] != group[k] and _alike(packed[start + k], packed[start + other], percent):
                            found.append((ids[start + k], ids[start + other]))
                            group[group == group[other]] = group[k]
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    def met(df: DataFrame) -> DataFrame:
        return df.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")

    likely = stored(met(rows_in).mapInArrow(with_partner, rows_in.schema), "likely")
    return met(likely.join(members, "set_id")).mapInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    rows: int = 4,
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked where their shingle sets have a Jaccard similarity of
    at least ``percent`` hundredths, and a component is everything reachable
    over links, named by its smallest id.  A text without words is linked with
    nothing.  An id that repeats with other texts is one document with all of
    them; a null id gets a null component.  With the default bands a pair at the threshold is missed
    with a probability below one in ten million.
    """
    texts = id_and_text(docs, id_col, text_col)
    described = stored(_describe(texts, shingle_words, bands, rows), "signatures")
    sets = stored(
        described.where("doc_id is not null and digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.first("signature").alias("signature")), "sets")
    of_set = described.where("digest is not null").select("doc_id", "digest").join(sets.select("digest", "set_id"), "digest")
    same_id = of_set.where("doc_id != set_id").select(F.col("doc_id").alias("a"), F.col("set_id").alias("b"))
    nodes = of_set.select(F.col("doc_id").alias("set_id")).distinct()

    buckets = _bucketed(sets, bands, rows)
    # the centre of a bucket: the set with most copies, of these the smallest id
    centre = F.max(F.struct("copies", (-F.col("set_id")).alias("minus_id"))).getField("minus_id")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members"), (-centre).alias("centre")).where("members > 1")
    buckets = stored(buckets.join(shared.select("bucket", "centre"), "bucket"), "buckets")
    first = buckets.where("set_id != centre").select(
        F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b")).distinct()
    members = stored(_members(texts, buckets, shingle_words), "shingle-sets")
    links = stored(same_id.unionByName(_confirmed(first, members, percent)), "confirmed")
    groups = stored(connected_groups(nodes, links), "groups")
    more = _links_between_groups(sets, buckets.select("set_id", "band", "bucket"), groups, members, percent, bands, rows)
    # the groups so far are stars already, so only what joins them is left to settle
    groups = connected_groups(nodes, groups.select(F.col("set_id").alias("a"), F.col("group").alias("b")).unionByName(more))
    component = groups.select(F.col("set_id").alias("doc_id"), F.col("group").alias("component_id"))
    return described.select("doc_id", "n_shingles").join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

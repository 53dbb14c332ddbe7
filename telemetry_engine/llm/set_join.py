"""Joins documents whose sets of word shingles are alike, exactly, through a token-group matrix.

Similar sets are put into groups, and for every group the union of its tokens
is kept.  A set can only be alike to a member if it has enough tokens in
common with the union, so most groups are turned away by that one count and
only the others are opened and compared member by member.

Which groups a set is held against at all follows from its rarest tokens: two
sets that reach the similarity share several of them.  How common a token is comes
from counts in a fixed number of cells.  They only order tokens, so a count
that is too high costs time, never a link.  Equal sets count as one throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_engine.llm.minhash import WordHashes, connected_groups, shingle_set
from telemetry_engine.llm.texts import id_and_text, stored, text_slices

#: Cells in which tokens are counted, as a power of two; their counts fit any task.
CELL_BITS = 22

#: Tokens that the members of one group may have together.
GROUP_TOKENS = 50_000

#: Sets held against one group in one task.
GROUP_QUERIES = 4_000

#: Cells in which wanted documents are marked, one bit each.
MARK_CELLS = 1 << 26

#: Sets with a rare token in common from which they are first held against one of them.
CROWD = 16

#: Two sets must have one rare token in common, and one more for each so many tokens.
TOKENS_PER_SHARED = 50


def _described(texts: DataFrame, size: int) -> DataFrame:
    """Set size and digests of every document, and for every task one more row
    with the cells it counted often: ``doc_id, n_shingles, digest, lead, cells, counts``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, times = WordHashes(), np.zeros(1 << CELL_BITS, np.int64)
        cells = lambda values: pa.array(values, pa.list_(pa.int64()))
        kinds = [pa.int64(), pa.binary(), pa.int64()]
        names = ["doc_id", "n_shingles", "digest", "lead", "cells", "counts"]
        for part, sources in text_slices(batches):
            sets = [shingle_set(text, size, hashes) for text in sources]
            times += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(times))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            leads = [d and int.from_bytes(d[:8], "little", signed=True) for d in digests]
            columns = [pa.array(c, k) for c, k in zip((list(map(len, sets)), digests, leads), kinds)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, cells([None] * len(sets)), cells([None] * len(sets))], names=names)
        often = np.flatnonzero(times > 2 * times.mean() + 8)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), *(pa.array([None], k) for k in kinds), cells([often]), cells([times[often]])], names=names)

    return texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, lead long, cells array<long>, counts array<long>")


class RareFirst:
    """Orders tokens from rare to common, by the logarithm of their cell's count, then by value."""

    def __init__(self, described: DataFrame) -> None:
        often = described.where("cells is not null").select(F.explode(F.arrays_zip("cells", "counts")).alias("c"))
        totals = often.groupBy("c.cells").agg(F.sum("c.counts").alias("counts")).toArrow()  # at most one row for each cell
        self.cells = np.sort(totals.column("cells").to_numpy())
        counts = totals.column("counts").to_numpy()[np.argsort(totals.column("cells").to_numpy())]
        self.steps = np.log2(counts).astype(np.int8) if len(counts) else np.zeros(0, np.int8)

    def rarest(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """So many of the rarest tokens that any set alike has as many as needed of them among its own rarest."""
        count = len(tokens) - -(-percent * len(tokens) // 100) + 1 + len(tokens) // TOKENS_PER_SHARED
        if not len(self.cells) or not len(tokens):
            return tokens[:count]
        cell = (tokens >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.cells, cell), len(self.cells) - 1)
        step = np.where(self.cells[at] == cell, self.steps[at], 0)
        return tokens[np.lexsort((tokens, step))[:count]]


def _rare_entries(texts: DataFrame, size: int, percent: int, order: RareFirst) -> DataFrame:
    """``token, lead, size, rest``: the rarest tokens of all sets, where another set shares
    the token and may be alike.

    ``rest`` counts the set's tokens from this one on, and those that may be
    common before it.  Two sets have no more than the lesser rest in common,
    which rules out most sets that only share a passage.
    """

    def rare_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for _, sources in text_slices(batches):
            rows = [np.empty((0, 4), np.int64)]
            for text in sources:
                members = shingle_set(text, size, hashes)
                lead = int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=16).digest()[:8], "little", signed=True)
                if len(members) and lead not in seen:  # copies add nothing
                    if len(seen) > 500_000:
                        seen.clear()
                    seen.add(lead)
                    rarest = order.rarest(members, percent).view(np.int64)
                    rest = len(members) - np.arange(len(rarest)) + len(members) // TOKENS_PER_SHARED
                    rows.append(np.c_[rarest, np.full(len(rest), lead), np.full(len(rest), len(members)), rest])
            columns = np.concatenate(rows).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "lead", "size", "rest"])

    found = texts.mapInArrow(rare_tokens, "token long, lead long, size long, rest long").repartition("token").dropDuplicates(["token", "lead"])
    # a set can offer common tokens to sets up to a size; all but the best offer look at that one, and it at the next
    found = found.withColumn("offer", (100 + percent) * F.col("rest") - percent * F.col("size"))
    best = Window.partitionBy("token").orderBy(F.desc("offer"), "lead")
    others = F.when(F.row_number().over(best) == 1, F.lead("offer").over(best)).otherwise(F.first("offer").over(best))
    return found.withColumn("others", others).where(F.col("others") >= percent * F.col("size")).select("token", "lead", "size", "rest")


def _likely_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``set_id, text`` of all documents listed in ``ids``, and of few others.

    The ids are marked in a bitmap of fixed size that every task can hold, so
    the texts nobody asks for are left out before any text is shuffled.
    """
    cell_of = lambda name: F.pmod(F.xxhash64(name), F.lit(MARK_CELLS))
    marks = ids.groupBy(F.bitmap_bucket_number(cell_of("set_id")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell_of("set_id"))).alias("bits"))
    bit = F.bitmap_bit_position(cell_of("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    placed = texts.withColumn("bucket", F.bitmap_bucket_number(cell_of("doc_id")))
    return placed.join(F.broadcast(marks), "bucket").where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(
        F.col("doc_id").alias("set_id"), "text")


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent`` hundredths."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _opened(groups: DataFrame, asked: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between sets and members of the groups they are held against.

    ``groups`` lists ``head, part, set_id``, and ``asked`` has ``head, part,
    set_id, own``.  The members of a group are known to be linked with each
    other, and so are sets with the same ``own``, so one link between the two
    is enough.  A group that many sets ask for is handled in several tasks.
    """
    shares = asked.groupBy("head", "part").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("shares"))
    holders = groups.join(shares, ["head", "part"]).select(
        "head", "part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(False).alias("asks"), "set_id",
        F.lit(0).cast("long").alias("own"))
    askers = asked.join(shares, ["head", "part"]).select(
        "head", "part", F.pmod(F.xxhash64("set_id"), F.col("shares")).cast("int").alias("share"), F.lit(True).alias("asks"), "set_id", "own")
    key = ["head", "part", "share"]
    # stored, so that its true size decides how the texts are joined
    meetings = stored(holders.unionByName(askers), "meetings")
    # texts travel, as they take less room than their sets
    rows = meetings.join(_likely_texts(texts, meetings), "set_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        current, held, union, linked = None, [], None, set()
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in (*key, "asks", "set_id", "own")]
            for head, part, share, asks, set_id, own, text in zip(*columns, batch.column("text")):
                if (head, part, share) != current:
                    current, held, union, linked = (head, part, share), [], None, set()
                if asks and own in linked:
                    continue
                tokens = shingle_set(text.as_py(), size, hashes)
                if not len(tokens):
                    continue  # another text of an id that repeats
                if not asks:
                    held.append((set_id, tokens))
                    continue
                if union is None:
                    union = np.unique(np.concatenate([t for _, t in held]))
                at = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
                if 100 * int((union[at] == tokens).sum()) < percent * len(tokens):
                    continue  # no member can be alike
                for other, others_tokens in held:
                    if alike(tokens, others_tokens, percent):
                        found.append((set_id, other))
                        linked.add(own)
                        break
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return rows.repartition(*key).sortWithinPartitions(*key, "asks").mapInArrow(compare, "a long, b long")


def _reachable(size: str, rest: str, other_low: str, other_high: str, other_rest: str, percent: int):
    """Whether sets that share a token can be alike, given their sizes and how many
    tokens each can have in common with another set."""
    least = F.least(F.col(rest), F.col(other_rest))
    return ((100 * F.col(other_high) >= percent * F.col(size)) & (100 * F.col(size) >= percent * F.col(other_low))
            & ((100 + percent) * least >= percent * (F.col(size) + F.col(other_low))))


def _crowd_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """``head, part, set_id, own``: sets of a large family, each to be held against a few of them.

    A set is held against those that several of its common tokens name, which
    joins most of a family of near copies with a few comparisons for each.  The
    first choice is the set with the fewest tokens of its own, which is the
    least edited one and so the nearest to all others; two more are drawn.
    """
    pairs = None
    draws = [F.xxhash64(F.lit(seed), "set_id").cast("double") for seed in (1, 2)]
    for draw in ((F.col("size") - F.col("rest")) / F.col("size"), *draws):
        first = F.min(F.struct(draw.alias("draw"), "set_id", "size", "rest"))
        centre = entries.groupBy("token").agg(first.alias("c"), F.count("*").alias("sets")).where(F.col("sets") > CROWD).select(
            "token", F.col("c.set_id").alias("head"), F.col("c.size").alias("head_size"), F.col("c.rest").alias("head_rest"))
        near = entries.join(centre, "token").where("set_id != head").where(
            _reachable("size", "rest", "head_size", "head_size", "head_rest", percent)).select("head", "set_id")
        pairs = near if pairs is None else pairs.unionByName(near)
    pairs = pairs.groupBy("head", "set_id").agg(F.count("*").alias("times")).where("times >= 2")
    return pairs.select("head", F.lit(0).alias("part"), "set_id", F.col("set_id").alias("own"))


def _grouped(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """``set_id, head, part``: linked sets as one group, in parts of a bounded number of tokens."""
    sized = entries.select("set_id", "size").distinct().join(labels.withColumnRenamed("group", "head"), "set_id")
    parts = sized.groupBy("head").agg(F.ceil(F.sum("size") / GROUP_TOKENS).alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    return sized.join(parts, "head").select("set_id", "head", part.alias("part")).distinct()


def _group_queries(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``head, part, set_id, own``: which sets to hold against which groups, by the rows
    of the token-group matrix that belong to rare tokens.  Linked sets don't ask for each other."""
    entries = entries.join(groups, "set_id")
    divided = entries.groupBy("token").agg(F.min("head").alias("low"), F.max("head").alias("high")).where("low != high").select("token")
    entries = stored(entries.join(divided, "token", "left_semi"), "divided-entries")
    matrix = entries.groupBy("token", F.col("head").alias("to_head"), F.col("part").alias("to_part")).agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max("rest").alias("to_rest"))
    asked = entries.join(matrix, "token").where("head > to_head").where(_reachable("size", "rest", "low", "high", "to_rest", percent))
    shared = asked.groupBy(F.col("to_head").alias("head"), F.col("to_part").alias("part"), "set_id", F.col("head").alias("own")).agg(
        F.count("*").alias("shared"), F.min("size").alias("size"))
    # the other set may be smaller, down to the similarity
    needed = 1 + F.floor(percent * F.col("size") / (100 * TOKENS_PER_SHARED))
    return shared.where(F.col("shared") >= needed).drop("shared", "size")


def join_alike(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked where their sets of distinct shingles have a
    Jaccard similarity of at least ``percent`` hundredths; no link is missed.
    ``component_id`` is the smallest id reachable over links.  Words end at
    ASCII white space and A-Z count as a-z.  A text with fewer words than a
    shingle is one shingle; one without words is linked with nothing.  An id
    that repeats with other texts is one document with all of them; a null id
    gets a null component.
    """
    texts = id_and_text(docs, id_col, text_col)
    described = stored(_described(texts, shingle_words), "shingle-digests")
    rows = described.where("n_shingles is not null").select("doc_id", "n_shingles", "digest", "lead")
    filled = rows.where("doc_id is not null and digest is not null")
    sets = stored(filled.groupBy("digest", "lead").agg(F.min("doc_id").alias("set_id")), "sets")
    order = RareFirst(described)
    entries = stored(_rare_entries(texts, shingle_words, percent, order), "rare-entries")
    entries = entries.join(sets.select("lead", "set_id"), "lead").drop("lead")

    of_set = filled.select("doc_id", "digest").join(sets.select("digest", "set_id"), "digest").select("doc_id", "set_id")
    repeated = of_set.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a != b").select("doc_id", "a")
    same_id = of_set.join(repeated, "doc_id").select("a", F.col("set_id").alias("b")).where("a != b").distinct()
    nodes = entries.select("set_id").unionByName(same_id.select(F.col("a").alias("set_id"))).unionByName(
        same_id.select(F.col("b").alias("set_id"))).distinct()

    crowds = stored(_crowd_pairs(entries, percent), "crowd-pairs")
    heads = crowds.select("head", "part", F.col("head").alias("set_id")).distinct()
    links = _opened(heads, crowds, texts, shingle_words, percent).unionByName(same_id)
    labels = stored(connected_groups(nodes, links), "crowds")

    groups = stored(_grouped(entries, labels), "set-groups")
    asked = stored(_group_queries(entries, groups, percent), "group-queries")
    more = _opened(groups, asked, texts, shingle_words, percent)
    joined = connected_groups(nodes, labels.select(F.col("set_id").alias("a"), F.col("group").alias("b")).unionByName(more))
    components = sets.join(joined, "set_id", "left").select("digest", F.coalesce("group", "set_id").alias("component_id"))
    return rows.join(components, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))

"""Finds benchmark items inside training documents, edited copies included.

Rare word triples of the items are looked up in the corpus.  Only the passages
around them leave their documents; Spark joins them to the items that hold the
same triples, and an alignment scores each pair.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_engine.llm.texts import id_and_text, stored, text_slices

#: Letters and vowel signs of scripts that put no spaces between words: Thai,
#: Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u109a-\u109d\u1780-\u17d3\u17dd"
    "\u3005-\u3007\u3041-\u309a\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\uff66-\uff9f\U00020000-\U0003ffff"
)
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")

#: Splits plain ASCII text at the same places, several times faster.
_ASCII_GAPS = {code: " " for code in range(128) if not chr(code).isalnum()}

#: Words in a seed; items with fewer words are one seed.
SEED_WORDS = 3

#: A reach table has twice 2**REACH_BITS places, whatever the size of the benchmark.
REACH_BITS = 21
_LOW = (1 << REACH_BITS) - 1

#: Passages longer than this, and than four times what their items reach, are cut into overlapping ones.
PASSAGE_WORDS = 512

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, remembering a bounded number of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        found = self[word] = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return found


def _words(text: str) -> list[str]:
    text = text.lower()
    return text.translate(_ASCII_GAPS).split() if text.isascii() else _WORD.findall(text)


def _seeds(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, from the words' hashes."""
    mixed = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size if len(mixed) else 0):
        mixed = (mixed ^ hashes[i:len(mixed) + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        found, known = [_words(text) for text in texts], _WordHashes()
        hashes = [np.array([known[word] for word in words], np.uint64) for words in found]
        seeds = [_seeds(h, min(SEED_WORDS, len(h))).view(np.int64) if len(h) else [] for h in hashes]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(map(" ".join, found), pa.string()), pa.array(map(len, found), pa.int32()),
             pa.array(seeds, pa.list_(pa.int64()))],
            names=["item_id", "item_words", "n_words", "seeds"])


def item_seeds(items: DataFrame) -> DataFrame:
    """Each seed of each item, and how many words an edited copy may reach before and after it."""
    slack = F.floor(F.col("n_words") / 2) + 5
    return (
        items.select("item", "n_words", F.posexplode("seeds").alias("at", "seed"))
        .groupBy("item", "n_words", "seed").agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .select("item", "n_words", "seed", (F.col("last") + slack).cast("int").alias("before"),
                (F.col("n_words") - F.col("first") + slack).cast("int").alias("after"))
    )


def _reach_table(seeds: DataFrame) -> np.ndarray:
    """How far items reach around a seed, at two places that its hash names; 0 where no item has one.

    Its size is fixed, so it can go to every task.  Seeds that share a place
    leave the farthest reach there: that costs time, never a match.
    """
    places = F.array(F.shiftrightunsigned("seed", 64 - REACH_BITS), F.col("seed").bitwiseAND(_LOW) + (1 << REACH_BITS))
    placed = seeds.select(F.explode(places.cast("array<int>")).alias("place"), "before", "after")
    found = placed.groupBy("place").agg(F.max("before").alias("before"), F.max("after").alias("after")).toArrow()
    table = np.zeros((2, 2 << REACH_BITS), np.int32)
    for row, name in enumerate(("before", "after")):
        table[row, found["place"].to_numpy()] = found[name].to_numpy()
    return table


@dataclass
class Hits:
    """Seeds found in a slice of texts, by text and place."""

    rows: np.ndarray
    at: np.ndarray
    seeds: np.ndarray
    reach: np.ndarray  # words before and after


def _find_seeds(found: list[list[str]], hashes: _WordHashes, table: np.ndarray) -> Hits:
    """The word runs in a slice of texts for which the reach table has entries."""
    ends = np.cumsum([len(words) for words in found])
    numbers = np.fromiter(map(hashes.__getitem__, chain.from_iterable(found)), np.uint64, int(ends[-1]) if len(ends) else 0)
    places, seeds = [], []
    for size in range(1, SEED_WORDS + 1):
        runs = _seeds(numbers, size)
        hit = np.flatnonzero(table[1][runs >> np.uint64(64 - REACH_BITS)])
        hit = hit[table[1][(runs[hit] & np.uint64(_LOW)) + np.uint64(1 << REACH_BITS)] > 0]
        hit = hit[hit + size <= ends[np.searchsorted(ends, hit, "right")]]  # not across two texts
        places.append(hit)
        seeds.append(runs[hit])
    places, seeds = np.concatenate(places), np.concatenate(seeds)
    order = np.argsort(places, kind="stable")
    places, seeds = places[order], seeds[order]
    rows = np.searchsorted(ends, places, "right")
    reach = np.minimum(table[:, seeds >> np.uint64(64 - REACH_BITS)], table[:, (seeds & np.uint64(_LOW)) + np.uint64(1 << REACH_BITS)])
    return Hits(rows, places - np.append(0, ends)[rows], seeds.view(np.int64), reach)


def seed_counts(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """``seed, found``: how often each seed occurs in the corpus, some that no item has included."""
    shared = texts.sparkSession.sparkContext.broadcast(_reach_table(seeds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for _, sources in text_slices(batches):
            hits = _find_seeds([_words(text) for text in sources], hashes, shared.value)
            found, times = np.unique(hits.seeds, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(times, pa.int64())], names=["seed", "found"])

    return texts.mapInArrow(count, "seed long, found long").groupBy("seed").agg(F.sum("found").alias("found"))


def rare_seeds(seeds: DataFrame, counts: DataFrame, least_words: int) -> DataFrame:
    """The seeds that each item searches with.

    A seed costs its occurrences in the corpus times the items that have it.
    Each item leaves out the third of its seeds that costs most, but none that
    costs about as much as one it keeps.  So a copy that still has more than a
    third of the item's triples is always found, whichever triples the edits
    broke.  Items under ``least_words`` words must occur whole: one seed will do.
    """
    holders = seeds.groupBy("seed").agg(F.count("*").alias("holders"))
    cost = F.greatest(F.coalesce("found", F.lit(1)), F.lit(1)) * F.col("holders")
    costed = seeds.join(holders, "seed").join(counts, "seed", "left").withColumn("cost", cost)
    item = Window.partitionBy("item")
    ranked = costed.select(
        "*",
        F.rank().over(item.orderBy(F.floor(F.log10("cost")))).alias("rank"),
        F.row_number().over(item.orderBy("cost", "seed")).alias("row"),
        F.count("*").over(item).alias("seeds"),
    )
    kept = F.when(F.col("n_words") < least_words, F.col("row") == 1).otherwise(F.col("rank") <= F.col("seeds") - F.floor(F.col("seeds") / 3))
    return ranked.where(kept).select("item", "n_words", "seed", "before", "after")


def _passages(at: np.ndarray, reach: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Bounds of the passages around seeds at ``at``, where ``reach`` says how far each one's items go."""
    starts = np.maximum(at - reach[0], 0)
    ends = np.minimum(at + reach[1], length)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    widest = int((reach[0] + reach[1]).max())
    size = max(PASSAGE_WORDS, 4 * widest)
    for start, end in zip(starts[first].tolist(), ends[np.append(first[1:], len(ends)) - 1].tolist()):
        while end - start > size:
            yield start, start + size
            start += size - widest
        yield start, end


def seeded_passages(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """``doc_id, passage_words, seeds``: the parts of the documents that items may match."""
    shared = texts.sparkSession.sparkContext.broadcast(_reach_table(seeds))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for part, sources in text_slices(batches):
            words = [_words(text) for text in sources]
            hits = _find_seeds(words, hashes, shared.value)
            rows, passages, held = [], [], []
            for row in np.unique(hits.rows).tolist():
                own = slice(*np.searchsorted(hits.rows, [row, row + 1]))
                at, seeds_there = hits.at[own], hits.seeds[own]
                for start, end in _passages(at, hits.reach[:, own], len(words[row])):
                    rows.append(row)
                    passages.append(" ".join(words[row][start:end]))
                    held.append(np.unique(seeds_there[np.searchsorted(at, start):np.searchsorted(at, end)]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(passages, pa.string()), pa.array(held, pa.list_(pa.int64()))],
                names=["doc_id", "passage_words", "seeds"])

    return texts.mapInArrow(cut, "doc_id long, passage_words string, seeds array<long>")


def local_alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences: 1 for equal words, -0.5 for
    a changed, added or missing one."""
    gap = 0.5
    slope = gap * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    best = 0.0
    for word in item:
        fresh = np.zeros(len(passage) + 1)
        fresh[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, -gap), row[1:] - gap)
        np.maximum(fresh, 0, out=fresh)
        row = np.maximum.accumulate(fresh + slope) - slope  # gaps in the item, all at once
        best = max(best, float(row.max()))
    return best


def passage_score(item: str, passage: str, least_score: float, least_words: int) -> float:
    """Alignment score over the item's words, 0 where it can't reach ``least_score``."""
    if f" {item} " in f" {passage} ":
        return 1.0
    words = item.split(" ")
    if len(words) < least_words:
        return 0.0
    numbers: dict[str, int] = {}
    wanted = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    there = passage.split(" ")
    given = np.fromiter(map(numbers.get, there, repeat(-1)), np.int64, len(there))
    # an alignment can't have more equal words than item and passage have in common
    common = np.minimum(np.bincount(wanted), np.bincount(given[given >= 0], minlength=len(numbers))).sum()
    return local_alignment(wanted, given) / len(words) if common >= least_score * len(words) else 0.0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_score: float = 0.5,
    least_words: int = 8,
) -> DataFrame:
    """``doc_id, item_id, score`` of every document and the benchmark items it holds.

    Each item searches with its rarest word triples (``rare_seeds``).  Passages
    that hold one are aligned with the item; ``score`` is the best alignment
    score over the item's words, 1 for a plain copy, and pairs from
    ``least_score`` on are returned, one row for each pair of ids.  Items under
    ``least_words`` words are too short to tell an edited copy from chance: a
    document holds one if it has its whole word sequence, with score 1.  In
    scripts without spaces each character counts as a word.  Items without any
    word are left out, as are null ids and texts of the benchmark.
    """
    texts = id_and_text(docs, id_col, text_col)
    given = id_and_text(benchmark.where(F.col(item_id_col).isNotNull() & F.col(item_text_col).isNotNull()), item_id_col, item_text_col)
    read = given.distinct().mapInArrow(_read_items, "item_id long, item_words string, n_words int, seeds array<long>")
    items = stored(read.where("n_words > 0").withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    seeds = item_seeds(items)
    chosen = stored(rare_seeds(seeds, seed_counts(texts, seeds), least_words), "rare-seeds")
    passages = stored(seeded_passages(texts, chosen).withColumn("passage", F.monotonically_increasing_id()), "seeded-passages")

    pairs = passages.select("passage", F.explode("seeds").alias("seed")).join(chosen.select("seed", "item"), "seed").select("passage", "item").distinct()
    facing = pairs.join(items.select("item", "item_id", "item_words"), "item").join(passages.drop("seeds"), "passage")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches, "passage_words"):
            scores = [passage_score(item, passage, least_score, least_words) for item, passage in zip(part.column("item_words").to_pylist(), sources)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("item_id"), pa.array(scores, pa.float64())], names=["doc_id", "item_id", "score"])

    scored = facing.select("doc_id", "item_id", "item_words", "passage_words").mapInArrow(align, "doc_id long, item_id long, score double")
    return scored.where(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))

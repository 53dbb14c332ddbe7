"""Finds text that repeats in place, like a line printed forty times, and keeps it once.

A *run* is a stretch of consecutive words in which every word equals the one a
fixed number of words earlier, its period.  Runs are found with string
synchronising sets: at every scale, positions are selected by a hash of the
words after them, so equal stretches select equal positions.  Two selected
positions with equal context are one period apart, which proposes the period.
Texts that already repeat with a far smaller period would select too many
positions; such regions are known from the smaller scales and left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemetry_engine.llm.repeats import mixed
from telemetry_engine.llm.texts import id_and_text, text_slices

#: Repetitions from which a stretch counts as a run, and its least length in words.
LEAST_EXPONENT, LEAST_LENGTH = 4, 6

#: Periods below this are found by comparing each word with the one so far before it.
SMALL_PERIODS = 4

_OMITTED = np.iinfo(np.uint64).max
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _equal_ahead(words: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal the word one period later."""
    total, step = 0, 64
    while at + period < len(words):
        same = words[at:at + step][:len(words) - at - period] == words[at + period:at + period + step]
        if not same.all():
            return total + int(same.argmin())
        total, at, step = total + len(same), at + len(same), 2 * step
    return total


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, same, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def _small_period_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    runs: list[tuple[int, int, int]] = []
    constant = words[1:] == words[:-1]
    for period in range(1, min(SMALL_PERIODS, len(words))):
        begins, ends = _stretches(words[period:] == words[:-period])
        for begin, end in zip(begins.tolist(), ends.tolist()):
            # in a stretch of one repeated word every period fits, but only 1 is its own
            if end - begin >= (LEAST_EXPONENT - 1) * period and (period == 1 or not constant[begin:begin + period].all()):
                runs.append((begin, end + period - begin, period))
    return runs


def _least_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values."""
    have = 1
    while have < span:
        step = min(have, span - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _synchronising(names: np.ndarray, scale: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Positions selected at ``scale``, where ``names`` hashes the ``scale`` words from each position on.

    A position is selected if its own name or the one ``scale`` words later is
    the least of all names up to there.  This depends only on the ``2 * scale``
    words after it, and every ``scale`` positions hold a selected one unless
    they lie in a region whose period is at most a quarter of the scale.
    """
    names = names.copy()
    for start, length, period in runs:
        if period * LEAST_EXPONENT <= scale:
            names[start:max(start, start + length - scale + 1)] = _OMITTED
    if len(names) <= scale:
        return np.empty(0, np.int64)
    least = _least_ahead(names, scale + 1)
    own, later = names[:len(least)], names[scale:]
    return np.flatnonzero((least != _OMITTED) & ((own == least) | (later == least)))


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` in a row of word numbers, by start, then period.

    A run has its smallest period, repeats it at least ``LEAST_EXPONENT``
    times, and no word beside it continues it.
    """
    runs = _small_period_runs(words)
    names, scale = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while len(words) >= LEAST_EXPONENT * max(scale, SMALL_PERIODS):
        longer = mixed(names[:-scale] * _FACTOR + names[scale:])  # names of twice as many words
        if scale >= SMALL_PERIODS:
            chosen = _synchronising(names, scale, runs)
            context = longer[chosen]
            order = np.argsort(context, kind="stable")
            place, context = chosen[order], context[order]
            apart = np.diff(place)
            near = np.flatnonzero((context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale))
            reach: dict[int, int] = {}  # by period: the end of the last stretch looked at
            for at, period in sorted(zip(place[near].tolist(), apart[near].tolist())):
                if at < reach.get(period, 0):
                    continue
                before = _equal_ahead(words[:at + period][::-1], 0, period)
                start, same = at - before, before + _equal_ahead(words, at, period)
                reach[period] = start + max(same, 1)
                if same >= (LEAST_EXPONENT - 1) * period:
                    runs.append((start, same + period, period))
        names, scale = longer, 2 * scale
    return sorted((r for r in runs if r[1] >= LEAST_LENGTH), key=lambda r: (r[0], r[2]))


def _numbered(words: list[bytes]) -> np.ndarray:
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, strongest, collapsed``: the runs of each text, and the text with each kept once.

    ``runs`` lists ``start, length, period`` in words by start, then period.
    ``strongest`` is the run repeated most often, the first on ties, and null
    without a run.  ``collapsed`` joins by one space the words that no run
    holds after its first period.  Words end at ASCII white space.  A null
    text has no words; every row gives one row, also where ids are null or
    repeat, and further columns are left behind.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        named = lambda r: dict(zip(("start", "length", "period"), r))
        for part, sources in text_slices(batches):
            found, strongest, collapsed = [], [], []
            for text in sources:
                words = text.encode("utf-8").split()  # on bytes: white space is ASCII only
                runs = find_runs(_numbered(words)) if len(words) >= LEAST_LENGTH else []
                gone = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    gone[start + period] += 1
                    gone[start + length] -= 1
                if runs:
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()]
                found.append([named(r) for r in runs])
                strongest.append(named(max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))) if runs else None)
                collapsed.append(b" ".join(words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found, pa.list_(run)), pa.array(strongest, run), pa.array(collapsed, pa.string())],
                names=["doc_id", "runs", "strongest", "collapsed"])

    run = "struct<start: long, length: long, period: long>"
    return id_and_text(docs, id_col, text_col).mapInArrow(
        collapse, f"doc_id long, runs array<{run}>, strongest {run}, collapsed string")

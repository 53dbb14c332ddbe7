"""Quality scores learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.texts import id_and_text, text_slices

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Names of the values that describe a text, in the order of ``text_features``.
FEATURES = (
    ["log_bytes", "log_words", "word_length", "upper", "digit", "line_breaks", "other_bytes", "distinct_words",
     "repeated_next", "distinct_pairs", "distinct_lines", "marked_ends"]
    + [f"char_{c:02x}" for c in _PUNCTUATION]
)


def text_features(text: str) -> list[float]:
    """What a text looks like, whatever its language: sizes, kinds of
    characters and how much repeats.  An empty text gives zeros."""
    data = text.encode("utf-8")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words = text.split()
    n = len(words)
    pairs = list(zip(words, words[1:]))
    lines = [line for line in text.split("\n") if line]
    marked = sum(not w[-1].isalnum() for w in words)
    return [
        math.log1p(len(data)),
        math.log1p(n),
        len(text) / max(1, n) / 10,
        float(counts[65:91].sum()) / size,
        float(counts[48:58].sum()) / size,
        float(counts[10]) / max(1, n),
        float(counts[128:].sum()) / size,
        len(set(words)) / max(1, n),
        sum(a == b for a, b in pairs) / max(1, len(pairs)),
        len(set(pairs)) / max(1, len(pairs)),
        len(set(lines)) / max(1, len(lines)),
        marked / max(1, n),
        *(math.sqrt(counts[c] / max(1, n)) for c in _PUNCTUATION),
    ]


#: Random ramps that let a linear model bend.
RAMPS = 32

#: Weight decay, and the length of a step against overfitting.
RIDGE, STEP = 0.1, 0.02


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    hidden: np.ndarray
    prior: float
    slope: float = 1.0
    shift: float = 0.0

    @property
    def learned(self) -> bool:
        return bool(self.weights.any())

    def expanded(self, x: np.ndarray) -> np.ndarray:
        """The standardised values, fixed random ramps of them, and a constant."""
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        ramps = np.maximum(0, np.c_[x, np.ones(len(x))] @ self.hidden)
        return np.c_[x, ramps, np.ones(len(x))]

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.expanded(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text is good, from 0 to 1."""
        return _sigmoid(self.slope * self.margin(x) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _moments(x: np.ndarray) -> np.ndarray:
    """Sums of all products of two columns; the last column is constant, so it gives the plain sums and the count."""
    return x.T @ x


def fit_positive_unlabelled(positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk with the squared loss, from moments of both sides.

    With class prior p the risk is ``p * R(positives, good)`` plus the risk of
    calling negatives good, which is estimated without any negative as
    ``R(unlabelled, bad) - p * R(positives, bad)``.  With the squared loss all
    of these follow from the moments, however many texts they sum up.  Where
    the second part falls below zero the model has begun to overfit, and steps
    go the other way.
    """
    p, u = positives / positives[-1, -1], unlabelled / unlabelled[-1, -1]
    to_p, to_u = p[-1], u[-1]
    bad = lambda m, w: (1 + 2 * m[-1] @ w + w @ m @ w) / 4
    w = np.linalg.solve(u + RIDGE * np.eye(len(u)), 2 * prior * to_p - to_u)  # least unbiased risk
    for _ in range(steps):
        if bad(u, w) - prior * bad(p, w) >= 0:
            break
        gradient = (to_u + u @ w - prior * (to_p + p @ w)) / 2
        w += STEP * gradient / (1e-9 + np.linalg.norm(gradient))
    return w


def _calibrated(model: QualityModel, x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the slope and shift that turn margins into probabilities."""
    m = np.c_[model.margin(x), np.ones(len(x))]
    t = np.array([1.0, 0.0])
    for _ in range(50):
        s = _sigmoid(m @ t)
        h = (m * (s * (1 - s))[:, None]).T @ m + 1e-3 * np.eye(2)
        t -= np.clip(np.linalg.solve(h, m.T @ (s - y) + 1e-3 * (t - [1.0, 0.0])), -2, 2)
    return replace(model, slope=max(t[0], 1e-3), shift=t[1])


def in_fold(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold kept out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def _table(texts: list[str]) -> np.ndarray:
    return np.array([text_features(t) for t in texts]).reshape(len(texts), len(FEATURES))


def _features(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            x = _table(texts)
            if model is None:
                out = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            else:
                out = pa.array(model.score(x))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), out], names=["doc_id", "value"])

    return docs.mapInArrow(describe, "doc_id long, value " + ("array<double>" if model is None else "double"))


def _corpus_moments(texts: DataFrame, model: QualityModel) -> np.ndarray:
    """Moments of the expanded values of all texts, summed in Spark."""
    width = len(model.weights)
    upper = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, sources in text_slices(batches):
            total += _moments(model.expanded(_table(sources)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["cell", "value"])

    total = np.zeros((width, width))
    sums = texts.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    cells = sums.column("cell").to_numpy()  # as many as the model has pairs of weights
    total[upper[0][cells], upper[1][cells]] = sums.column("value").to_numpy()
    return np.triu(total) + np.triu(total, 1).T


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 8_000,
    seed: int = 7,
) -> QualityModel:
    """Train on documents outside the held-out fold.

    Rows labelled 1 serve as trusted positives.  The unlabelled side is every
    document of the training folds, whatever its label.  At most ``sample``
    labelled documents are read, chosen by a hash of their id; they also give
    the class prior and calibrate the final probability.  Without a trusted
    positive nothing can be learned: such a model scores every text 0.5 and
    rejects none.
    """
    marks = (
        labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id")) & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # at most ``sample`` ids of 12 bytes: small enough to broadcast at any size of the corpus
    chosen = F.broadcast(marks.orderBy(F.xxhash64(F.col("doc_id"), F.lit(11)), "doc_id").limit(sample))
    texts = id_and_text(docs, id_col, text_col)
    rows = _features(texts.join(chosen.select("doc_id"), "doc_id", "left_semi"), None).join(chosen, "doc_id").select("label", "value").toArrow()
    x = np.array(rows.column("value").to_pylist()).reshape(-1, len(FEATURES))
    label = np.array(rows.column("label").to_pylist(), int)
    hidden = np.random.default_rng(seed).normal(size=(len(FEATURES) + 1, RAMPS)) / math.sqrt(len(FEATURES))
    blank = QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(len(FEATURES) + RAMPS + 1), hidden, 0.5)
    if not (label == 1).any():
        return blank
    model = replace(blank, mean=x.mean(0), scale=x.std(0) + 1e-3, prior=float(np.clip(label.mean(), 0.02, 0.98)))
    corpus = _corpus_moments(texts.where(F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"))), model)
    weights = fit_positive_unlabelled(_moments(model.expanded(x[label == 1])), corpus, model.prior)
    return _calibrated(replace(model, weights=weights), x, label)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every input row; null and empty texts are scored like any other."""
    return _features(id_and_text(docs, id_col, text_col), model).withColumnRenamed("value", "score")


def keep_scored(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``; all rows if the model learned nothing."""
    if not model.learned:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text_col):
            yield part.filter(pa.array(model.score(_table([t or "" for t in texts])) >= least))

    return docs.mapInArrow(keep, docs.schema)

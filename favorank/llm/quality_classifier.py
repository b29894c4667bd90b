"""Expected quality grades by ordinal regression on hashed text.

Grades are ordered classes 0, 1, ... .  One weight for each hashed feature
gives a text a single score, and ordered thresholds cut the score into grades
(the cumulative-link or proportional-odds model): the probability of a grade of
at least k is ``sigmoid(score - threshold[k])``.  From these follow the expected
grade and the tail probabilities by which documents are selected.

Features are the distinct words of the whole text, the distinct beginnings of
its words (which inflected forms share), and coarse measures of its form:
length, symbols, capitals and repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from favorank.llm.storage import lists
from favorank.llm.words import NOT_ALPHANUMERIC, Block, blocks, in_ranges, mix, word_hashes, word_spans

N_FEATURES = 1 << 18
#: About so many rated texts are sampled for training.
TRAINING_TEXTS = 20_000
#: A feature has a weight if so many of them have it, and the mean grade of those is
#: so many standard errors from that of all.
MIN_TEXTS = 5
MIN_DEVIATION = 5.0
_FORMS = 4
#: Bytes in the beginning of a word.
BEGINNING = 4


def _beginnings(block: Block) -> np.ndarray:
    """A hash of each word's first bytes, A-Z lower-cased."""
    starts, ends, _ = word_spans(block, NOT_ALPHANUMERIC)
    data = block.data + np.uint8(0x20) * in_ranges(block.data, ((0x41, 0x5A),))
    first = np.ones(len(starts), np.uint64)
    for i in range(BEGINNING):
        byte = np.where(starts + i < ends, data[np.minimum(starts + i, len(data) - 1)], 0) if len(starts) else first
        first = first << np.uint64(8) | byte.astype(np.uint64)
    return mix(first)


def _features(block: Block) -> list[np.ndarray]:
    """The feature numbers of each text, ascending."""
    words, firsts = word_hashes(block, NOT_ALPHANUMERIC, lower=True)
    buckets = (words & np.uint64(N_FEATURES - 1)).astype(np.int64)
    beginnings = (_beginnings(block) & np.uint64(N_FEATURES - 1)).astype(np.int64)
    symbols = np.flatnonzero(in_ranges(block.data, ((0x23, 0x26), (0x2A, 0x2A), (0x3C, 0x3E), (0x7C, 0x7C))))
    capitals = np.flatnonzero(in_ranges(block.data, ((0x41, 0x5A),)))
    size = np.maximum(np.diff(block.offsets), 1)
    n_symbols, n_capitals = (np.diff(np.searchsorted(at, block.offsets)) for at in (symbols, capitals))
    found = []
    for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        own = np.unique(buckets[a:b])
        forms = [min(15, (b - a).bit_length()), 20 * n_symbols[i] // size[i], 10 * n_capitals[i] // size[i],
                 10 * len(own) // max(1, b - a)]
        form = mix(np.array([1 + kind + _FORMS * int(value) for kind, value in enumerate(forms)], np.uint64))
        own = np.concatenate([own, beginnings[a:b]])
        found.append(np.union1d(own, (form & np.uint64(N_FEATURES - 1)).astype(np.int64)))
    return found


def _feature_lists(texts: pa.Array) -> pa.Array:
    found = [f for block in blocks(texts) for f in _features(block)]
    return lists(np.concatenate(found) if found else np.zeros(0, np.int64), np.array([len(f) for f in found], np.int64), pa.int32())


class OrdinalModel:
    """Weights for all features, and one threshold for each grade above 0."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights = weights
        self.thresholds = thresholds

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities of the grades 1 and up being reached."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def train(rated: DataFrame, n_grades: int, text_column: str = "text", grade_column: str = "grade",
          training_texts: int = TRAINING_TEXTS) -> OrdinalModel:
    """Fit the model to a sample of about ``training_texts`` rated texts, chosen by a hash of the text.

    Rows without a grade are left out; a null text counts as empty.  Without any
    rated rows every grade is equally likely.
    """
    rated = rated.where(F.col(grade_column).isNotNull()).select(
        F.coalesce(text_column, F.lit("")).alias("text"), F.col(grade_column).cast("int").alias("grade"))
    share = min(1.0, training_texts / max(rated.count(), 1))
    sample = rated.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    features = F.arrow_udf(_feature_lists, T.ArrayType(T.IntegerType())).asNondeterministic()
    rows = sample.select("grade", features("text").alias("features")).toArrow()
    return fit(rows["features"].combine_chunks(), rows["grade"].to_numpy(), n_grades)


def fit(features: pa.ListArray, grades: np.ndarray, n_grades: int, epochs: int = 500, rate: float = 0.3,
        penalty: float = 1e-5) -> OrdinalModel:
    """Minimise the penalised log-loss over all thresholds with AdaGrad on the whole sample."""
    thresholds = np.linspace(-1, 1, n_grades + 1)[1:-1] if n_grades > 2 else np.zeros(1)
    weights = np.zeros(N_FEATURES)
    if not len(grades):
        return OrdinalModel(weights, np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1)))
    offsets = features.offsets.to_numpy()
    flat = features.values.to_numpy()[offsets[0]:offsets[-1]]
    rows = np.repeat(np.arange(len(grades)), np.diff(offsets))
    n_texts = np.bincount(flat, minlength=N_FEATURES)
    deviation = np.bincount(flat, grades[rows] - grades.mean(), N_FEATURES) / np.sqrt(np.maximum(n_texts * grades.var(), 1e-9))
    telling = (n_texts >= MIN_TEXTS) & (np.abs(deviation) >= MIN_DEVIATION)
    rows, flat = rows[telling[flat]], flat[telling[flat]]
    reached = grades[:, None] >= np.arange(1, n_grades)
    step_w, step_t = np.full(N_FEATURES, 1e-8), np.full(n_grades - 1, 1e-8)
    for _ in range(epochs):
        scores = np.bincount(rows, weights[flat], len(grades))
        error = OrdinalModel(weights, thresholds).at_least(scores) - reached
        slope = np.bincount(flat, error.sum(axis=1)[rows], N_FEATURES) / len(grades) + penalty * weights
        slope_t = -error.mean(axis=0)
        step_w += slope**2
        step_t += slope_t**2
        weights -= rate * slope / np.sqrt(step_w)
        thresholds = np.sort(thresholds - rate * slope_t / np.sqrt(step_t))
    return OrdinalModel(weights, thresholds)


def with_grades(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``at_least`` (the probability of each grade from 1 up) to ``docs``.

    A null text is graded as an empty one.  Columns of these names are replaced.
    """
    kind = T.StructType([T.StructField("expected_grade", T.DoubleType()), T.StructField("at_least", T.ArrayType(T.DoubleType()))])
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    def grade(texts: pa.Array) -> pa.Array:
        return _graded(texts, OrdinalModel(weights, thresholds))

    graded = docs.withColumn("graded", F.arrow_udf(grade, kind).asNondeterministic()(text_column))
    return graded.withColumns({name: F.col("graded")[name] for name in kind.names}).drop("graded")


def _graded(texts: pa.Array, model: OrdinalModel) -> pa.Array:
    scores = np.array([model.weights[f].sum() for block in blocks(texts) for f in _features(block)], np.float64)
    tails = model.at_least(scores)
    return pa.StructArray.from_arrays(
        [pa.array(tails.sum(axis=1)), lists(tails.ravel(), np.full(len(tails), tails.shape[1]), pa.float64())], ["expected_grade", "at_least"])

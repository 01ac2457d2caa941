"""Graded quality of texts by ordinal regression.

One weighted sum of hashed text features says how good a text is.  Ordered thresholds cut it
into grades: the chance of a grade above the k-th is a logistic function of the sum minus
threshold k.  All grades share the weights (a cumulative-link model).
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.worker import kept, slices

BUCKETS = 1024
_REMEMBERED_WORDS = 500_000


def _buckets(word: str) -> tuple[int, int]:
    """Hashes of a word's form (letter case, digits and marks) and of its last two characters."""
    form = "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word[:2] + word[-3:])
    return 1 + zlib.crc32(form.encode()) % (BUCKETS - 1), 1 + zlib.crc32(b"\0" + word[-2:].encode()) % (BUCKETS - 1)


@dataclass(frozen=True)
class QualityModel:
    grades: list[int]
    weights: list[float]
    thresholds: list[float]


class _WordWeights(dict):
    def __init__(self, weights: list[float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        a, b = _buckets(word)
        value = self.weights[a] + self.weights[b]
        if len(self) < _REMEMBERED_WORDS:
            self[word] = value
        return value


def _features(text: str) -> np.ndarray:
    """Share of each bucket among the words; the first is the share of repeated words."""
    words = text.split()
    if not words:
        return np.zeros(BUCKETS)
    shares = np.bincount([b for w in words for b in _buckets(w)], minlength=BUCKETS) / len(words)
    shares[0] = 1 - len(set(words)) / len(words)
    return shares


def fit(examples: list[tuple[str, int]], steps: int = 400) -> QualityModel:
    """Train on (text, grade) pairs by gradient descent; without examples there are no grades."""
    grades = sorted({g for _, g in examples})
    if len(grades) < 2:
        return QualityModel(grades, [0.0] * BUCKETS, [])
    x = np.stack([_features(t) for t, _ in examples])
    above = np.array([[g > cut for cut in grades[:-1]] for _, g in examples], float)
    values = np.concatenate([np.zeros(BUCKETS), np.linspace(-1, 1, len(grades) + 1)[1:-1]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip((x @ values[:BUCKETS])[:, None] - values[BUCKETS:], -30, 30)))
        error = (chance - above) / len(x)
        slope = np.concatenate([x.T @ error.sum(axis=1) + 1e-5 * values[:BUCKETS], -error.sum(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        values[BUCKETS:].sort()
    return QualityModel(grades, values[:BUCKETS].tolist(), values[BUCKETS:].tolist())


def quality(text: Column | str, model: QualityModel) -> Column:
    """Expected grade, and the chance of the best grade, of each text.

    A null or empty text is scored as one without any feature.  Both are null if the model
    knows no grade.
    """
    name = uuid.uuid4().hex

    @F.arrow_udf("struct<expected_grade: double, top_chance: double>")
    def grade(texts: pa.Array) -> pa.Array:
        weight = kept("quality", name, lambda: _WordWeights(model.weights))
        words = [t.split() for run in slices(texts) for t in run]
        sums = [(sum(map(weight.__getitem__, w)) + model.weights[0] * (len(w) - len(set(w)))) / max(1, len(w)) for w in words]
        chance = 1 / (1 + np.exp(-np.clip(np.array(sums)[:, None] - np.array(model.thresholds), -30, 30)))
        known = bool(model.grades)
        expected = (model.grades[0] if known else 0) + chance @ np.diff(model.grades) if len(model.grades) > 1 else np.full(len(words), float(sum(model.grades)))
        top = chance[:, -1] if model.thresholds else np.ones(len(words))
        missing = np.full(len(words), not known)
        return pa.StructArray.from_arrays([pa.array(expected, pa.float64(), mask=missing), pa.array(top, pa.float64(), mask=missing)], ["expected_grade", "top_chance"])

    return grade(text)

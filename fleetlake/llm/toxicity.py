"""Toxic documents and the sentences that make them so, learned from document labels only.

This is multiple-instance learning: a document is toxic when at least one of its sentences
is.  Each sentence gets a probability from its words; noisy-or combines them,
``1 - product(1 - p)``.  Training adjusts the word weights until the combined scores agree
with the document labels, which leaves every sentence with a score of its own.  Sentences
without any known feature say nothing, so their number does not count.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.worker import kept, slices

#: Where one sentence ends and the next begins.
_BETWEEN_SENTENCES = re.compile(r"(?<=[.!?])\s+|\n+")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Prefix lengths that stand for a word's family of forms.
_PREFIXES = (4, 5, 6, 7, 8)
_REMEMBERED_WORDS = 250_000


def _features(word: str) -> list[str]:
    """Lower-case letter runs of a word, and their beginnings."""
    runs = _LETTERS.findall(word.lower())
    return [f"{r}$" for r in runs] + [r[:n] for r in runs for n in _PREFIXES if len(r) > n]


def _softplus(z: float) -> float:
    return max(z, 0.0) + math.log1p(math.exp(-abs(z)))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word features, and the log-odds that they add to; a text without any has these as a whole."""

    weights: dict[str, float]
    bias: float
    #: Tells models apart in Python workers, where all columns of one model share its word weights.
    name: str = field(default_factory=lambda: uuid.uuid4().hex, compare=False)

    def word_weights(self) -> "WordWeights":
        return WordWeights(self.weights)


class WordWeights(dict):
    """Summed feature weights of each word, worked out once."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        weight = sum(self.weights.get(f, 0.0) for f in _features(word))
        if len(self) < _REMEMBERED_WORDS:
            self[word] = weight
        return weight


class WordForms(dict):
    """Those features of each word that are among the given ones."""

    def __init__(self, features: dict[str, str]):
        self.features = features

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = self[word] = tuple(self.features[f] for f in _features(word) if f in self.features)
        return found


def fit(
    examples: list[tuple[str, int]], max_features: int = 5_000, clearest: float = 3.0, steps: int = 200
) -> ToxicityModel:
    """Train on (text, 0 or 1) pairs.

    Only features that are more frequent in toxic documents take part: those whose log-odds
    lie ``clearest`` standard errors above zero, ``max_features`` at most.  Without examples of both labels every document gets the
    share of toxic examples (0.0 without any) as its score, however many sentences it has.
    """
    toxic = sum(y for _, y in examples)
    if not 0 < toxic < len(examples):
        return ToxicityModel({}, 40.0 if toxic else -40.0)
    clean = len(examples) - toxic
    often: Counter[str] = Counter()
    for text, label in examples:
        if label:
            often.update({f for w in set(text.split()) for f in _features(w)})
    # Only features of several toxic documents are looked at again, which bounds what is kept.
    forms = WordForms({f: f for f, n in often.items() if n > 2})
    otherwise: Counter[str] = Counter()
    for text, label in examples:
        if not label:
            otherwise.update({f for w in set(text.split()) for f in forms[w]})
    odds = {
        f: (math.log((often[f] + 0.5) / (toxic + 1)) - math.log((otherwise[f] + 0.5) / (clean + 1)))
        / math.sqrt(1 / (often[f] + 0.5) + 1 / (otherwise[f] + 0.5))
        for f in forms.features
    }
    chosen = sorted((f for f, z in odds.items() if z > clearest), key=lambda f: (-odds[f], f))[:max_features]
    index = {f: i for i, f in enumerate(chosen)}

    # Sentences with known features, as (sentence, feature) pairs.
    rows, columns, owners = [], [], []
    for d, (text, _) in enumerate(examples):
        for sentence in filter(str.strip, _BETWEEN_SENTENCES.split(text)):
            if found := [index[f] for w in set(sentence.split()) for f in forms[w] if f in index]:
                rows += [len(owners)] * len(found)
                columns += found
                owners.append(d)
    row, column, owner = (np.array(x, np.int64) for x in (rows, columns, owners))
    label = np.array([y for _, y in examples], float)
    balance = np.where(label == 1, min(10.0, clean / toxic) ** 0.5, 1.0) / len(examples)
    values = np.append(np.zeros(len(chosen)), -6.0)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weight, bias = values[:-1], values[-1]
        z = np.bincount(row, weight[column], len(owners)) + bias
        # Minus the log of the chance that no sentence is toxic.
        doubt = np.bincount(owner, np.logaddexp(0, z), len(examples))
        pull = balance * np.where(label == 1, -1 / np.expm1(np.clip(doubt, 1e-9, 500)), 1.0)
        push = pull[owner] / (1 + np.exp(-np.clip(z, -500, 500)))
        slope = np.append(np.bincount(column, push[row], len(chosen)) + 1e-4 * weight, push.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        values -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        values[:-1] = np.maximum(values[:-1], 0)
    return ToxicityModel({f: float(v) for f, v in zip(chosen, values, strict=False) if v > 1e-3}, float(values[-1]))


def document_score(text: str, words: WordWeights, bias: float) -> float:
    """Noisy-or over the sentences of ``text``; 0 for a text without words.

    All sentences without a known feature count as one, or a text would be toxic for its length.
    """
    plain, doubt = False, 0.0
    for sentence in _BETWEEN_SENTENCES.split(text):
        if weight := sum(map(words.__getitem__, set(sentence.split()))):
            doubt += _softplus(weight + bias)
        elif sentence:
            plain = True
    return -math.expm1(-doubt - plain * _softplus(bias))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that each text is toxic.  A null or empty text scores 0."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        words = kept("toxicity", model.name, model.word_weights)
        return pa.array([document_score(t, words, model.bias) for run in slices(texts) for t in run], pa.float64())

    return score(text)


def toxic_sentences(text: Column | str, model: ToxicityModel, least: float = 0.5) -> Column:
    """Sentences that score ``least`` or more: start and end in code points, and score, in text order."""

    @F.arrow_udf("array<struct<start: int, end: int, score: double>>")
    def locate(texts: pa.Array) -> pa.Array:
        words = kept("toxicity", model.name, model.word_weights)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.array([_spans(t, words, model.bias, least) for run in slices(texts) for t in run], kind)

    return locate(text)


def _spans(text: str, words: WordWeights, bias: float, least: float) -> list[dict[str, float]]:
    found, start = [], 0
    for end, after in [*(m.span() for m in _BETWEEN_SENTENCES.finditer(text)), (len(text), len(text))]:
        if weight := sum(map(words.__getitem__, set(text[start:end].split()))):
            score = -math.expm1(-_softplus(weight + bias))
            if score >= least:
                found.append({"start": start, "end": end, "score": score})
        start = after
    return found

"""Languages of a text as a mixture, from letter n-grams.

Each known language has a letter-trigram model, which gives every word a likelihood.  A
text's words are taken as draws from a mixture of languages; expectation-maximisation finds
the shares.  Languages are added one at a time while the likelihood gains more than its
penalty (half the log of the number of words for each further language), so most texts keep
one language.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from dataclasses import dataclass
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.worker import kept, slices

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_SMOOTHING = 0.05
_REMEMBERED_WORDS = 200_000


def _trigrams(run: str) -> list[str]:
    marked = f"^{run}$"
    return [marked[max(0, i - 2) : i + 1] for i in range(1, len(marked))]


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of each trigram in every language, in the order of ``languages``."""

    languages: list[str]
    trigrams: dict[str, tuple[float, ...]]
    unseen: tuple[float, ...]


def fit(examples: list[tuple[str, str]]) -> LanguageModel:
    """Count letter trigrams of (text, language) pairs: how often each letter follows the two before."""
    languages = sorted({lang for _, lang in examples})
    words = {lang: Counter() for lang in languages}
    for text, lang in examples:
        words[lang].update(_LETTERS.findall(text.lower()))
    counts = {lang: Counter() for lang in languages}
    for lang, seen in words.items():
        for word, n in seen.items():
            for g in _trigrams(word):
                counts[lang][g] += n
                counts[lang][g[:-1] + "\0"] += n  # times the two letters before occur
    every = {g for c in counts.values() for g in c if g[-1] != "\0"}
    letters = len({g[-1] for g in every}) + 1
    table = {
        g: tuple(
            math.log((counts[x][g] + _SMOOTHING) / (counts[x][g[:-1] + "\0"] + _SMOOTHING * letters)) for x in languages
        )
        for g in sorted(every)
    }
    return LanguageModel(languages, table, (math.log(1 / letters),) * len(languages))


class WordRows(dict):
    """A row of log-likelihoods for each word; row 0 is for words without letters."""

    def __init__(self, model: LanguageModel):
        self.trigrams = {g: i for i, g in enumerate(model.trigrams, 1)}
        self.scores = np.array([model.unseen, *model.trigrams.values()])
        self.table = np.zeros((1, len(model.languages)))

    def learn(self, texts: list[list[str]]) -> None:
        """Add rows for the words of ``texts`` that have none yet."""
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
            self.table = self.table[:1]
        find, found, starts, row = self.trigrams.get, [], [], len(self.table)
        for word in set(filterfalse(self.__contains__, chain.from_iterable(texts))):
            before = len(found)
            for run in _LETTERS.findall(word.lower()):
                if run.isalpha() or any(map(str.isalpha, run)):
                    found += [find(g, 0) for g in _trigrams(run)]
            if len(found) == before:
                self[word] = 0
            else:
                starts.append(before)
                self[word] = row
                row += 1
        if starts:
            self.table = np.concatenate([self.table, np.add.reduceat(self.scores[found], starts, axis=0)])

    def likelihoods(self, words: list[str]) -> np.ndarray:
        """Log-likelihoods of the words that have letters, a column for each language."""
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.table[rows[rows > 0]]


def _shares(likelihood: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: mixture shares, and the log-likelihood under them."""
    top = likelihood.max(axis=1)
    scaled = np.exp(likelihood - top[:, None])
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        total = scaled @ share
        new = share * ((1 / total) @ scaled) / len(scaled)
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-3:
            break
    return share, float(np.log(scaled @ share).sum() + top.sum())


def mixture(likelihood: np.ndarray) -> dict[int, float]:
    """Chosen languages and their shares, the largest first, from the words' log-likelihoods."""
    alone = likelihood.sum(axis=0)
    first = int(alone.argmax())
    best, found = float(alone[first]), {first: 1.0}
    penalty = 0.5 * math.log(len(likelihood)) + 1
    # The likelihood is concave in the shares, so its slope at one language bounds any gain.
    slope = np.exp(np.minimum(likelihood - likelihood[:, [first]], 500)).sum(axis=0).max() - len(likelihood)
    if slope <= penalty:
        return found
    order = [first, *(i for i in np.argsort(-_shares(likelihood)[0], kind="stable").tolist() if i != first)]
    for size in range(2, len(order) + 1):
        share, value = _shares(likelihood[:, order[:size]])
        if value - best <= penalty:
            break
        best, found = value, dict(zip(order[:size], share.tolist(), strict=True))
    return dict(sorted(found.items(), key=lambda x: (-x[1], x[0])))


def language_mixture(text: Column | str, model: LanguageModel) -> Column:
    """Languages of each text with their shares, the largest first.

    A null text, or one without a letter, has the single entry ``und`` with share 0.  So has
    every text when the model knows no language.
    """

    name = uuid.uuid4().hex

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def languages(column: pa.Array) -> pa.Array:
        rows = kept("language", name, lambda: WordRows(model))
        out = []
        for run in slices(column):
            texts = [t.split() for t in run] if model.languages else [[]] * len(run)
            rows.learn(texts)
            for words in texts:
                known = rows.likelihoods(words)
                found = mixture(known) if len(known) else {}
                out.append(
                    [{"lang": model.languages[i], "share": min(1.0, s)} for i, s in found.items()]
                    or [{"lang": UNDETERMINED, "share": 0.0}]
                )
        return pa.array(out, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    return languages(text)

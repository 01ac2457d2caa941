"""Spelling variants against a comparison of all pairs of words.  The words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fleetlake.llm import spelling
from fleetlake.llm.spelling import latin_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(words, min_length, min_count):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= min_length and c >= min_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("block", [3, 20_000])
def test_variants_are_those_of_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw = random.Random(block)
    words = ["".join(draw.choices("abé", k=draw.randrange(1, 8))) for _ in range(600 if block == 3 else 3000)]
    words += ["a" * 300, "a" * 301, "x\x00", "x\x00\x00", "𝔘x", "𝔘y", None, ""] + ["a" * 301, "𝔘x"] * 3
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    for length, count in ((1, 1), (4, 3)):
        found = {tuple(r) for r in spelling_variants(rows, length, count).select("word", "form", "root", "n", "n_near", "form_n").collect()}
        assert found == by_all_pairs([w for w in words if w], length, count)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_a_text(spark):
    texts = spark.createDataFrame([("It's ÉTÉ, Straße2x!\nİa",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(latin_words("text")).collect()] == [["it", "s", "ÉtÉ", "straße", "x", "a"], [], []]

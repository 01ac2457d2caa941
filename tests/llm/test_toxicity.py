"""Scores of long texts.  All sentences and insults are made up for the tests."""

from __future__ import annotations

import random

from fleetlake.llm import toxicity


def test_long_clean_texts_are_not_toxic():
    dice = random.Random(4)
    clean = lambda: " ".join(dice.choices(["the", "cat", "sat", "on", "a", "mat"], k=8)) + "."
    # Some toxic examples have no telling word.
    examples = [(" ".join([clean(), "You vile blockhead." if i % 8 == 0 else clean()]), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(examples)
    words = model.word_weights()
    long = " ".join(clean() for _ in range(10_000))
    assert toxicity.document_score(long, words, model.bias) < 0.5
    assert toxicity.document_score(f"{long} You vile blockhead.", words, model.bias) >= 0.5


def test_examples_of_one_label_decide_every_text():
    for label in (0, 1):
        model = toxicity.fit([("the cat sat.", label)])
        for text in ("a mat.", "a mat. " * 10_000):
            assert round(toxicity.document_score(text, model.word_weights(), model.bias)) == label

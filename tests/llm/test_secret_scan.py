"""Secrets in the forms that configuration files and links have.  All of them are made up for the tests."""

from __future__ import annotations

import base64
import random

import pytest

from fleetlake.llm.secret_scan import find_secrets

DICE = random.Random(11)
KEY = base64.b64encode(DICE.randbytes(30)).decode()
LONG_KEY = base64.b64encode(DICE.randbytes(64)).decode()


@pytest.mark.parametrize(
    ("before", "secret", "after"),
    [
        ("AWS_SECRET_ACCESS_KEY=", KEY, "\n"),
        ("AccountName=store;AccountKey=", LONG_KEY, ";EndpointSuffix=local"),
        ("auth=", KEY, " next"),
        ("https://store.local/file?sig=", KEY.replace("+", "-").replace("/", "_"), "&v=1"),
    ],
)
def test_unquoted_values_are_found(before, secret, after):
    span = (len(before), len(before) + len(secret), "random")
    assert find_secrets(before + secret + after) == [span]


def test_unquoted_words_are_kept():
    assert find_secrets("title=internationalisations&path=documents/of/the/history") == []

"""Credentials in texts: known forms, and long strings that look randomly drawn.

Known forms (assigned values, access keys, hex digests) are found by pattern.  Any other
unbroken string of ``SHORTEST`` characters or more is put through a battery of tests:

* Its encoding is inferred: the smallest of hex, base32, base62 and base64 that it fits.
* If it were drawn uniformly from that alphabet, its letter counts (chi-squared), its runs
  of one kind of character and the correlation of neighbours should all look ordinary.
  A string that fails any of the three is no secret.
* The chance that ordinary text passes for random falls with length.  It is bounded by the
  likelihood under a model of text over that under uniform drawing, and the
  Benjamini-Yekutieli rule keeps the expected share of false findings of a document under
  ``FALSE_SHARE``.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.worker import slices

#: Kinds with a pattern, in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
SHORTEST = 20
_STRING = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}")

#: Alphabets a secret may be written in, the smallest first.
_ENCODINGS = (
    ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    ("base32", re.compile(r"[A-Z2-7]+"), 32),
    ("base62", re.compile(r"[A-Za-z0-9]+"), 62),
    ("base64", re.compile(r"[A-Za-z0-9+/_-]+"), 64),
)
#: Share of each letter in ordinary text, in per cent, a to z.
_LETTER_SHARES = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)
#: In text, a character is of the same kind (lower case, upper case, digit, mark) as the last one this often.
_SAME_KIND = 0.9
#: A uniform string fails a test this rarely.
_SIGNIFICANCE = 1e-3
FALSE_SHARE = 0.01


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def looks_uniform(text: str, letters: int) -> bool:
    """Whether three tests all accept ``text`` as uniform draws from ``letters`` characters."""
    n = len(text)
    counts = Counter(text)
    squared = letters / n * sum(c * c for c in counts.values()) - n
    free = letters - 1
    # Wilson and Hilferty's normal form of chi-squared; only too uneven counts speak against.
    uneven = 0.5 * math.erfc((((squared / free) ** (1 / 3)) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)) / math.sqrt(2)) if squared > 0 else 1.0
    kinds = [_kind(c) for c in text]
    sizes = Counter(kinds)
    same = sum(k * (k - 1) for k in sizes.values()) / (n * (n - 1))
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    spread = math.sqrt(max(1e-9, (n - 1) * same * (1 - same)))
    runs = _two_sided((changes - (n - 1) * (1 - same)) / spread) if len(sizes) > 1 else 1.0
    codes = [ord(c) for c in text]
    mean = sum(codes) / n
    variance = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:], strict=False)) / variance if variance else 1.0
    return min(uneven, runs, _two_sided((serial + 1 / n) * math.sqrt(n))) > _SIGNIFICANCE / 3


def text_chance(text: str, letters: int) -> float:
    """Bound on the chance that ordinary text is as random as ``text``: a likelihood ratio."""
    ratio, last = 0.0, _kind(text[0])
    for c in text:
        kind = _kind(c)
        ratio += math.log(_SAME_KIND if kind == last else (1 - _SAME_KIND) / 3)
        ratio += math.log(_LETTER_SHARES[ord(c.lower()) - 97] / 100 if kind < 2 else 0.1 if kind == 2 else 0.25)
        ratio += math.log(letters)
        last = kind
    return math.exp(min(0.0, ratio))


def random_strings(text: str) -> list[tuple[int, int]]:
    """Spans of long strings in ``text`` that are told from ordinary text by the tests above."""
    tested = []
    for m in _STRING.finditer(text):
        body = m[0].rstrip("=")
        letters = next(size for _, form, size in _ENCODINGS if form.fullmatch(body))
        chance = 1.0 if body.isdigit() or not looks_uniform(body, letters) else text_chance(body, letters)
        tested.append((chance, m.start(), m.end()))
    tested.sort()
    harmonic = sum(1 / i for i in range(1, len(tested) + 1))
    passed = [i for i, (chance, _, _) in enumerate(tested, 1) if chance <= FALSE_SHARE * i / (len(tested) * harmonic)]
    return sorted((start, end) for _, start, end in tested[: max(passed, default=0)])


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of ``KINDS``; ends are exclusive.

    An assigned value's span begins at its key word.  A random string that overlaps a span of
    known form is left to that one.
    """
    known = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    known += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    known += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    more = [(s, e, "random") for s, e in random_strings(text) if not any(s < b and a < e for a, b, _ in known)]
    return sorted(known + more, key=lambda x: (x[0], KINDS.index(x[2])))


def secret_spans(text: Column | str) -> Column:
    """Spans of secrets in each text, in code points; none for a null or empty text."""

    @F.arrow_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.array(
            [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_secrets(t)] for run in slices(texts) for t in run],
            kind,
        )

    return spans(text)


def mask_secrets(text: Column | str, mask: str = "[secret]") -> Column:
    """Each text with every secret replaced by ``mask``; overlapping secrets share one.  Null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py()
            parts, at = [], 0
            for start, end, _ in find_secrets(text or ""):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return masked(text)

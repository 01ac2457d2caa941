"""Byte-pair encoding of words: propose by longest match, verify adjacent pairs, merge the rest.

A sequence of tokens is what byte-pair merging gives exactly when every token merges to
itself and no merge can cross any boundary between two neighbours.  So a word is first cut
greedily into the longest vocabulary entries, all neighbouring pairs of a batch are tested
together with array operations, and only words with a failing pair go through the merges.

The reader supports the two layouts of ``tokenizers`` files in use here: byte-level models
that keep white space, and lower-cased models whose words carry an end mark.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

#: How byte-level models cut text before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the end of a word in the byte form of tokens; UTF-8 never holds this byte.
WORD_END = b"\xff"
NEVER = np.iinfo(np.int64).max
#: Encoded units a worker keeps (about 150 bytes each).
REMEMBERED_UNITS = 500_000

_SPACE_BEFORE_SPACE = re.compile(r" \s")
_UNITS = re.compile(r"\s*\S+|\s+")
#: Separators that Python takes for white space and the tokenizer patterns do not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and the byte it stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _pieces(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Consecutive runs of ``ids`` as little-endian unsigned 32-bit integers."""
    data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []


class ByteLevelMerger:
    """Encodes words with the vocabulary and merges of one ``tokenizers`` file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            ends = bool(suffix) and token.endswith(suffix)
            body = token[: -len(suffix)] if ends else token
            return bytes(letters[c] for c in body) + (WORD_END if ends else b"")

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: raw(t) for t, i in model["vocab"].items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        #: Text is UTF-8, so a token with the byte of the end mark inside can never be in it.
        self.ids = {
            b: i for i, b in self.token_bytes.items() if WORD_END not in b[: -1 if suffix and len(b) > 1 else None]
        }
        #: Length of the longest token that begins with the same two bytes.
        self._reach: dict[bytes, int] = {}
        for token in self.ids:
            self._reach[token[:2]] = max(self._reach.get(token[:2], 1), len(token))
        self.word_end = WORD_END if suffix else b""
        self.keeps_space = not suffix
        self._normalizes = spec.get("normalizer") is not None
        parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        split = next((p["pattern"]["Regex"] for p in parts if p["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self._words = regex.compile(split)
        self._special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.size = size
        #: Per token: the rank of the merge that makes it (-1 for single bytes) and its two halves.
        self.formed = np.full(size, -1, np.int64)
        self.first = np.arange(size)
        self.second = np.arange(size)
        pairs = np.empty((len(model["merges"]), 3), np.int64)
        for rank, pair in enumerate(model["merges"]):
            a, b = (raw(t) for t in (pair if isinstance(pair, list) else pair.split(" ")))
            pairs[rank] = self.ids[a], self.ids[b], self.ids[a + b]
        left, right, whole = pairs.T
        self.formed[whole], self.first[whole], self.second[whole] = np.arange(len(pairs)), left, right
        keys = left * size + right
        order = np.argsort(keys)
        self._pair_keys, self._pair_ranks = np.append(keys[order], NEVER), np.append(order, NEVER)
        # Both the pair test and merging by the bytes of a pair rest on this.
        in_order = np.maximum(self.formed[left], self.formed[right]) < self.formed[whole]
        if not (in_order & self.compatible(left, right, self.formed[whole])).all():
            raise ValueError("the vocabulary holds tokens that its own merges do not produce")

        ranked = [bytes([b]) for b in range(256)]
        ranked += sorted(t for t in self.ids if suffix and len(t) == 2 and t.endswith(WORD_END))
        ranked += [self.token_bytes[t] for t in whole.tolist()]
        self._rank_ids = np.array([self.ids.get(t, -1) for t in ranked], np.int64)
        ranks = {t: i for i, t in enumerate(ranked)}
        self._merged = tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        if suffix:
            # Words hold no newline, so one can stand for their end in running text.
            ended = {t[:-1] + b"\n" if len(t) > 1 and t.endswith(WORD_END) else t: i for t, i in ranks.items()}
            self._lines = tiktoken.Encoding("lines", pat_str=r"\S+\n| ", mergeable_ranks=ended, special_tokens={})

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.searchsorted(self._pair_keys, keys)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves the boundary between each ``left`` and ``right`` token alone.

        Both tokens are taken apart again, latest merge first.  At each step the parts that
        touch the boundary must have no merge that would have come before their own next one.
        """
        fine = np.ones(len(left), bool)
        live = np.arange(len(left))
        a, b = left, right
        until_a = until_b = np.full(len(left), NEVER) if before is None else before
        while len(live):
            rank = self._rank(a, b)
            crossed = (rank < until_a) & (rank <= until_b)
            fine[live[crossed]] = False
            made_a, made_b = self.formed[a], self.formed[b]
            on = ~crossed & (np.maximum(made_a, made_b) >= 0)
            live, a, b, until_a, until_b, made_a, made_b = (
                x[on] for x in (live, a, b, until_a, until_b, made_a, made_b)
            )
            right_last = made_b >= made_a
            until_b = np.where(right_last, made_b, until_b)
            until_a = np.where(right_last, until_a, made_a)
            b = np.where(right_last, self.first[b], b)
            a = np.where(right_last, a, self.second[a])
        return fine

    def _propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Longest matches from the left for every word, end to end, and how many each word has.

        A word that cannot be covered this way has none.
        """
        ids, reach, flat, sizes = self.ids, self._reach, [], []
        for word in words:
            before, start, size = len(flat), 0, len(word)
            while start < size:
                longest = start + reach.get(word[start : start + 2], 1)
                for end in range(longest if longest < size else size, start, -1):
                    if (token := ids.get(word[start:end])) is not None:
                        flat.append(token)
                        start = end
                        break
                else:
                    del flat[before:]
                    break
            sizes.append(len(flat) - before)
        return np.array(flat, np.int64), np.array(sizes, np.int64)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Exact byte-pair merging of each word; ids as in :meth:`encode_words`."""
        merged = self._merged
        flat, sizes = [], []
        for word in words:
            tokens = merged(word)
            flat += tokens
            sizes.append(len(tokens))
        return _pieces(self._rank_ids[np.array(flat, np.int64)], np.array(sizes, np.int64))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word (its UTF-8 bytes, with the end mark where the model has one).

        Ids come as little-endian unsigned 32-bit integers, end to end.
        """
        flat, sizes = self._propose(words)
        owner = np.repeat(np.arange(len(words)), sizes)
        failed = sizes == 0
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        if len(inside):
            pairs, back = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
            fine = self.compatible(pairs // self.size, pairs % self.size)
            failed[owner[inside[~fine[back]]]] = True
        found = _pieces(flat, sizes)
        wrong = np.flatnonzero(failed).tolist()
        for i, tokens in zip(wrong, self.merge([words[i] for i in wrong]), strict=True):
            found[i] = tokens
        return found

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """Token ids of whole texts, for models whose words have an end mark.

        Texts are cut at spaces.  Each distinct unit is merged once, all of them in one call.
        """
        for token in self.special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        cut = pc.split_pattern(texts, " ")
        coded = cut.flatten().dictionary_encode()
        units = coded.dictionary
        # A newline after every word; a space after every unit.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(units)], units), " ")[0].as_py() + " "
        lines = self._words.sub(r"\g<0>\n", self._normal(joined))
        ranks = self._lines.encode_to_numpy(lines, disallowed_special=())
        ends = np.flatnonzero(ranks == ord(" "))
        tokens, sizes = self._rank_ids[np.delete(ranks, ends)], np.diff(ends, prepend=-1) - 1
        starts = np.cumsum(sizes) - sizes
        for token, own in self.special.items():
            if (at := units.index(token).as_py()) >= 0:
                starts[at], sizes[at] = len(tokens), 1
                tokens = np.append(tokens, own)

        place = coded.indices.to_numpy()
        counts = sizes[place]
        before = np.append(0, np.cumsum(counts))
        ids = tokens[np.arange(before[-1]) + np.repeat(starts[place] - before[:-1], counts)]
        return _pieces(ids, np.diff(before[cut.offsets.to_numpy()]))

    def encode_units(self, units: list[str], encode: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """Token ids of text units (see :meth:`units`), with each distinct word encoded once by ``encode``."""
        cut, special = self._words.findall, self.special
        if self._normalizes:
            cuts = [cut(self._normal(u)) for u in units]
        else:
            cuts = [cut(u) for u in units]
        words = list(set(chain.from_iterable(cuts)))
        end = self.word_end
        known = dict(zip(words, encode([w.encode() + end for w in words]), strict=True))
        found = [known[c[0]] if len(c) == 1 else b"".join(map(known.__getitem__, c)) for c in cuts]
        if not special.keys().isdisjoint(units):
            found = [special[u].to_bytes(4, "little") if u in special else f for u, f in zip(units, found, strict=True)]
        return found

    @staticmethod
    def _normal(unit: str) -> str:
        """Composed and lower-cased letter by letter, so a final sigma is like any other."""
        if unit.isascii():
            return unit.lower()
        return unicodedata.normalize("NFC", unit).replace("\u03a3", "\u03c3").lower()

    def units(self, text: str) -> list[str]:
        """Cut ``text`` where no word of the model can span: before white space.

        Units are words with the space before them, so they repeat across texts.  Special
        tokens are units of their own.  Joined, the encoded units are the encoded text.
        """
        if self._special_split and any(s in text for s in self.special):
            return [
                u
                for part in self._special_split.split(text)
                if part
                for u in ([part] if part in self.special else self._plain_units(part))
            ]
        return self._plain_units(text)

    def _plain_units(self, text: str) -> list[str]:
        if not text:
            return []
        if any(map(text.__contains__, _SEPARATORS)):
            return [text]
        if not self.keeps_space:
            return text.split()
        if _SPACE_BEFORE_SPACE.search(text):
            return _UNITS.findall(text)
        head, *rest = text.split(" ")
        return [head, *[" " + u for u in rest]] if head else [" " + u for u in rest]


class UnitMemory(dict):
    """Token ids of text units, remembered across texts.

    The first ``REMEMBERED_UNITS`` stay, among them the frequent ones; later ones last for a call.
    """

    def __init__(self, merger: ByteLevelMerger, speculate: bool = False):
        self.merger, self.merge = merger, merger.encode_words if speculate else merger.merge

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text; units not known yet are encoded all at once."""
        cut = [self.merger.units(t) for t in texts]
        units = list(chain.from_iterable(cut))
        found = list(map(self.get, units))
        missing = [i for i, ids in enumerate(found) if ids is None]
        fresh = list({units[i] for i in missing})
        new = dict(zip(fresh, self.merger.encode_units(fresh, self.merge), strict=True))
        for i in missing:
            found[i] = new[units[i]]
        if len(self) < REMEMBERED_UNITS:
            self.update(new)
        return [b"".join(found[a:b]) for a, b in pairwise(accumulate(map(len, cut), initial=0))]

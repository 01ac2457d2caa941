"""Byte-pair encoding and decoding of text columns.

Encoding speculates: words are cut greedily into the longest tokens, array operations check
every adjacent pair, and only words with a pair that merging would have crossed are merged
exactly.  See :mod:`fleetlake.llm.bpe`.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.bpe import ByteLevelMerger, UnitMemory
from fleetlake.llm.worker import kept, slices


class Codec:
    """Both ways of one tokenizer file."""

    def __init__(self, definition: str):
        merger = ByteLevelMerger(definition)
        self.encode = UnitMemory(merger, speculate=True).encode
        self.tokens = pa.array([merger.token_bytes.get(i) for i in range(max(merger.token_bytes) + 1)], pa.large_binary())

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """UTF-8 text that the ids of each text stand for: the bytes of all tokens are gathered in one array."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        gathered = self.tokens.take(pa.array(ids))
        if gathered.null_count:
            raise ValueError("an id is not in the vocabulary")
        _, offsets, data = gathered.buffers()
        places = np.frombuffer(offsets, np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        ends = places[np.cumsum([0, *(len(e) // 4 for e in encoded)])].tolist()
        held = memoryview(data) if data is not None else memoryview(b"")
        return [_valid(bytes(held[a:b])) for a, b in pairwise(ends)]


def _valid(text: bytes) -> bytes:
    """``text`` with bytes that are no valid UTF-8 replaced by U+FFFD."""
    return text.decode(errors="replace").encode()


def _codec(definition: str) -> Codec:
    return kept("codec", definition, lambda: Codec(definition))


def encode(text: Column | str, definition: str) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers, end to end (binary).

    ``definition`` is the content of a ``tokenizers`` file.  A null or empty text has no ids.
    Special tokens written inside a text become their own ids, as the ``tokenizers`` library
    does by default.
    """

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        codec = _codec(definition)
        return pa.array([ids for run in slices(texts) for ids in codec.encode(run)], pa.binary())

    return ids_of(text)


def decode(ids: Column | str, definition: str) -> Column:
    """The text that encoded ids stand for; bytes that are no valid UTF-8 become U+FFFD.

    Null ids give an empty text.  Only byte-level models, which keep white space, decode.
    """

    @F.arrow_udf("string")
    def text_of(encoded: pa.Array) -> pa.Array:
        return pa.array(_codec(definition).decode([v.as_py() or b"" for v in encoded]), pa.binary()).cast(pa.string())

    return text_of(ids)


def encoded_digests(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the text decoded from them."""

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        codec = _codec(definition)
        out: tuple[list, list, list] = ([], [], [])
        for run in slices(texts):
            encoded = codec.encode(run)
            out[0].extend(len(ids) // 4 for ids in encoded)
            out[1].extend(hashlib.sha256(ids).hexdigest() for ids in encoded)
            out[2].extend(hashlib.sha256(text).hexdigest() for text in codec.decode(encoded))
        columns = [pa.array(values, kind) for values, kind in zip(out, (pa.int64(), pa.string(), pa.string()), strict=True)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")

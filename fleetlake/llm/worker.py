"""Small helpers shared by the operators: objects kept in Python workers, Arrow batches, id buckets."""

from __future__ import annotations

import ctypes
import gc
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")

#: Characters of text handled at once inside a task.
SLICE_CHARACTERS = 1_000_000
_kept: dict[tuple[str, int], object] = {}


def _give_back_memory() -> None:
    """Return freed memory to the system, which the allocators of Python and Arrow would hold on to."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def kept(kind: str, definition: str | bytes, make: Callable[[], T]) -> T:
    """What ``make`` builds from ``definition``.

    A Python worker builds it once and keeps it between batches.  It keeps one object only, and
    gives the memory of the one before back first, so that a job finds as much as its first did.
    """
    data = definition.encode() if isinstance(definition, str) else definition
    key = (kind, zlib.crc32(data) ^ len(data) << 32)
    if key not in _kept:
        if _kept:
            _kept.clear()
            _give_back_memory()
        _kept[key] = make()
    return _kept[key]


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in runs of bounded size; a null text is an empty one."""
    run: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        run.append(text)
        size += len(text)
        if size >= SLICE_CHARACTERS or len(run) >= 2000:
            yield run
            run, size = [], 0
    if run:
        yield run


def array_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in order, in Arrow slices of about ``size`` bytes; a null text is an empty one."""
    texts = texts.fill_null("")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]):
        if start < end:
            yield texts[start:end]


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id as text, modulo ``buckets``: fixed folds for holding documents out."""
    return F.crc32(doc_id.cast("string")) % buckets

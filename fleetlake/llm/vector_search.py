"""Exact top-k inner products over a bit-sliced index.

Components are whole numbers.  The index stores them by bit: slice ``b`` of a dimension is a
bitmap with bit ``b`` of every row.  A query's score for all rows of a block is then a sum of
weighted slices, made with bitwise adders, 64 rows to a machine word.

The sum leaves out the lowest slices, so it is low by at most a known amount.  Walking its
slices from the most significant down finds the k-th best sum; rows that could still reach it
are resolved with their exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize

#: Components in an index block, which bounds its memory for vectors of any width.
BLOCK_CELLS = 2**22
#: Components of the queries that meet a block in one group: at least, to keep all tasks busy, and at most.
LEAST_QUERY_CELLS, LARGEST_QUERY_CELLS = 2**16, 2**20
#: Lowest slices of each component that the first sum leaves out.
LEFT_OUT = 2
#: Vectors with a larger code get blocks of their own, so that others need few slices.
WIDE_CODE = 2**28


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null, or holds a null or non-finite one.

    A product beyond the range of a long counts as the end of that range.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of codes, shorter ones filled with zeros."""
    lists = codes.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def slice_block(codes: np.ndarray) -> tuple[np.ndarray, int]:
    """Bit slices (dimension, bit, word of 64 rows) of ``codes - least``, and ``least``."""
    least = int(codes.min()) if codes.size else 0
    # Wrapped around, the difference of any two longs fits 64 unsigned bits.
    padded = np.zeros((codes.shape[1], -(-len(codes) // 64) * 64), np.uint64)
    padded[:, : len(codes)] = codes.T.view(np.uint64) - np.int64(least).astype(np.uint64)
    bits = max(1, int(padded.max()).bit_length()) if codes.size else 1
    slices = np.empty((codes.shape[1], bits, padded.shape[1] // 64), np.uint64)
    for bit in range(bits):
        plane = (padded >> np.uint64(bit)).astype(np.uint8) & 1
        slices[:, bit] = np.packbits(plane, axis=1, bitorder="little").view(np.uint64)
    return slices, least


def unsliced(slices: np.ndarray, least: int) -> np.ndarray:
    """The codes of a block, one row for each dimension."""
    codes = np.full((len(slices), slices.shape[2] * 64), np.int64(least).astype(np.uint64))
    for bit in range(slices.shape[1]):
        plane = np.unpackbits(np.ascontiguousarray(slices[:, bit]).view(np.uint8), axis=1, bitorder="little")
        codes += plane.astype(np.uint64) << np.uint64(bit)
    return codes.view(np.int64)


def wide_products(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of any longs; one beyond the range of a long counts as the end of that range.

    Numbers are cut into four digits of 16 bits, the highest of them signed, and multiplied digit by digit.
    """
    xs, qs = ([*((v >> 16 * i) & 0xFFFF for i in range(3)), v >> 48] for v in (codes, query))
    digits = np.zeros((8, codes.shape[1]), np.int64)
    for i, x in enumerate(xs):
        for j, q in enumerate(qs):
            if q.any():
                digits[i + j] += q @ x
    for place in range(7):
        digits[place + 1] += digits[place] >> 16
        digits[place] &= 0xFFFF
    negative = digits[7] < 0
    beyond = (digits[4:7] != np.where(negative, 0xFFFF, 0)).any(axis=0) | (digits[7] != -negative.astype(np.int64))
    beyond |= (digits[3] >> 15 == 1) != negative
    ends = np.iinfo(np.int64)
    low = digits[0] | digits[1] << 16 | digits[2] << 32 | digits[3] << 48
    return np.where(beyond, np.where(negative, ends.min, ends.max), low)


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps: ``columns[c]`` holds those of weight ``2**c``; full adders turn three into a sum and a carry."""
    total = []
    columns = [list(c) for c in columns]
    at = 0
    while at < len(columns):
        rows = np.concatenate(columns[at]) if columns[at] else np.zeros((1, 1), np.uint64)
        while len(rows) > 1:
            n = max(1, len(rows) // 3)
            a, b = rows[:n], rows[n : 2 * n]
            c = rows[2 * n : 3 * n] if len(rows) > 2 else np.zeros_like(a)
            odd = a ^ b
            if at + 1 == len(columns):
                columns.append([])
            columns[at + 1].append((a & b) | (odd & c))
            rows = np.concatenate([odd ^ c, rows[3 * n :]])
        total.append(rows[0] if len(rows) else np.zeros(1, np.uint64))
        at += 1
    return total


def _count(rows: np.ndarray) -> int:
    return int(np.bitwise_count(rows).sum())


def candidates(total: list[np.ndarray], among: np.ndarray, k: int, slack: int) -> np.ndarray:
    """Rows of ``among`` whose sum is within ``slack`` of the k-th largest: a bitmap."""
    if _count(among) <= k:
        return among
    sure, tied, threshold = np.zeros_like(among), among, 0
    for bit in range(len(total) - 1, -1, -1):
        ones = tied & total[bit]
        if _count(sure | ones) >= k:
            tied, threshold = ones, threshold | 1 << bit
        else:
            sure, tied = sure | ones, tied & ~total[bit]
    least = max(0, threshold - slack)
    above, equal = np.zeros_like(among), among
    for bit in range(len(total) - 1, -1, -1):
        if least >> bit & 1:
            equal = equal & total[bit]
        else:
            above, equal = above | (equal & total[bit]), equal & ~total[bit]
    return above | equal


def search_block(
    slices: np.ndarray, least: int, ids: np.ndarray, query: np.ndarray, own: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``k`` best rows of a block, ties to the smaller id; rows with id ``own`` are left out."""
    bits = slices.shape[1]
    skipped = min(LEFT_OUT, bits - 1)
    size = np.abs(query)
    # A negative weight times x is its size times the complement of x, but for a constant.
    used = np.where((query < 0)[:, None, None], ~slices[:, skipped:], slices[:, skipped:])
    columns: list[list[np.ndarray]] = [[] for _ in range(bits - skipped + int(size.max()).bit_length())]
    for power in range(int(size.max()).bit_length()):
        rows = used[(size >> power & 1).astype(bool)]
        for bit in range(bits - skipped):
            columns[power + bit].append(rows[:, bit])
    there = np.zeros(slices.shape[2] * 64, bool)
    there[: len(ids)] = ids != own
    total = [np.broadcast_to(t, slices.shape[2]) for t in add_slices(columns)]
    # In units of 2**skipped, what was left out adds less than the sum of all weights.
    near = candidates(total, np.packbits(there, bitorder="little").view(np.uint64), k, int(size.sum()))
    found = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
    values = slices[:, :, found >> 6] >> (found & 63).astype(np.uint64) & np.uint64(1)
    codes = (values.astype(np.int64) << np.arange(bits)[None, :, None]).sum(axis=1) + least
    scores = query @ codes
    best = np.lexsort((ids[found], -scores))[:k]
    return ids[found[best]], scores[best]


def search_wide_block(codes: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``search_block``, for codes or queries whose scores may not fit a long."""
    others = np.flatnonzero(ids != own)
    scores = wide_products(codes[:, : len(ids)], query)[others]
    # The complement turns the order round without leaving the range of a long.
    best = np.lexsort((ids[others], ~scores))[:k]
    return ids[others[best]], scores[best]


def _is_wide(codes: str) -> Column:
    return F.exists(codes, lambda x: (x >= WIDE_CODE) | (x <= -WIDE_CODE))


def build_index(vectors: DataFrame, width: int, blocks: int, wide_blocks: int) -> DataFrame:
    """One row for each block of ``vectors`` (``id``, ``codes``): its ids and its bit slices.

    Vectors with large codes go to the last ``wide_blocks`` blocks.
    """

    def block(table: pa.Table) -> pa.Table:
        slices, least = slice_block(_matrix(table["codes"], width))
        return pa.table(
            {
                "block": table["block"][:1].cast(pa.int64()),
                "ids": pa.array([table["id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                "bits": pa.array([slices.shape[1]], pa.int32()),
                "least": pa.array([least], pa.int64()),
                "slices": pa.array([slices.tobytes()], pa.binary()),
            }
        )

    place = F.xxhash64("id", "codes")
    wide = blocks + F.pmod(place, F.lit(max(1, wide_blocks)))
    keyed = vectors.select("id", "codes", F.when(_is_wide("codes"), wide).otherwise(F.pmod(place, F.lit(blocks))).alias("block"))
    return keyed.groupBy("block").applyInArrow(block, "block long, ids binary, bits int, least long, slices binary")


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``id`` (long) and ``codes`` (array of long).  Returns ``query_id, rank, vec_id,
    score``, ties to the smaller id.  Rows with a null id or null codes take no part; a
    query is not compared with rows of its own id.  Shorter vectors count as filled up with
    zeros.  Several vectors with one id are ranked each on its own.  A score beyond the range of
    a long counts as the end of that range.  Without vectors or queries the result is empty.
    """
    vectors = materialize(vectors.where(F.col("id").isNotNull() & F.col("codes").isNotNull()), "vector-codes")
    queries = queries.where(F.col("id").isNotNull() & F.col("codes").isNotNull()).distinct()
    rows, wide, width = vectors.agg(F.count("*"), F.count_if(_is_wide("codes")), F.max(F.size("codes"))).first()
    asked, longest = queries.agg(F.count("*"), F.max(F.size("codes"))).first()
    width = max(width or 0, longest or 0, 1)
    blocks = 1 + (rows - wide) * width // BLOCK_CELLS
    wide_blocks = -(-wide * width // BLOCK_CELLS)
    every = blocks + wide_blocks
    # Each group of queries needs a copy of the index: no more of them than memory or idle tasks call for.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = min(asked * width // LEAST_QUERY_CELLS, tasks // every)
    chunks = 1 + max(asked * width // LARGEST_QUERY_CELLS, busy)
    index = build_index(vectors, width, blocks, wide_blocks)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        columns: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        if len(block) and len(asked):
            row = {c: block[c][0].as_py() for c in ("ids", "bits", "least", "slices")}
            ids = np.frombuffer(row["ids"], np.int64)
            slices = np.frombuffer(row["slices"], np.uint64).reshape(width, row["bits"], -1)
            largest = max(abs(row["least"]), abs(row["least"] + 2 ** row["bits"]))
            codes = None
            for own, query in zip(asked["id"].to_pylist(), _matrix(asked["codes"], width), strict=True):
                if largest * float(np.abs(query.astype(float)).sum()) < 2.0**61:
                    found, scores = search_block(slices, row["least"], ids, query, own, k)
                else:
                    codes = unsliced(slices, row["least"]) if codes is None else codes
                    found, scores = search_wide_block(codes, ids, query, own, k)
                columns["query_id"].append(np.full(len(found), own))
                columns["vec_id"].append(found)
                columns["score"].append(scores)
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *v]) for c, v in columns.items()})

    # Every chunk of queries meets every block once; both are of bounded size.
    left = index.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    right = queries.select(
        "id",
        "codes",
        F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(every - 1).cast("long"))).alias("block"),
    )
    found = (
        left.groupBy("block", "chunk")
        .cogroup(right.groupBy("block", "chunk"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

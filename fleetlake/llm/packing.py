"""Packing tokenised documents into as few fixed-size training sequences as possible.

Only lengths matter to a packing, and a length is at most the sequence size.  So the plan is
made from the number of pieces of each length, which stays small however many documents
there are.  Spark counts the lengths, and gives every piece its place by its rank among the
pieces of its length.

The plan follows Martello and Toth: sets of up to two pieces that provably dominate every
other choice for their longest piece are fixed first, and best-fit places the rest.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.bpe import ByteLevelMerger
from fleetlake.llm.worker import array_slices, kept
from fleetlake.session import materialize

#: Pieces of one length that are ranked together in a task.
RANKED_TOGETHER = 100_000
#: Bytes of text tokenised at once; words that repeat among them are merged once.
TOKENISED_TOGETHER = 6_000_000


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise ``docs`` and cut documents longer than ``capacity``: one row for each piece.

    Returns ``doc_id, piece, start, length, ids_crc32``.  Every document ends with ``end_id``,
    so an empty or null text is one piece of length 1.  ``definition`` is the content of a
    ``tokenizers`` file whose words carry an end mark.
    """
    end = end_id.to_bytes(4, "little")

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        merger = kept("pack", definition, lambda: ByteLevelMerger(definition))
        ends, rows = [0], []
        for run in array_slices(texts, TOKENISED_TOGETHER):
            for encoded in merger.encode_texts(run):
                ids = encoded + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
                ends.append(len(rows))
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        pieces = pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["piece", "start", "length", "ids_crc32"]
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return docs.select("doc_id", cut("text").alias("pieces")).select("doc_id", F.inline("pieces"))


def dominating_sets(counts: Counter[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix sequences that no better packing can need otherwise; takes their pieces from ``counts``.

    For the longest piece left, with room ``r`` beside it, these choices dominate:

    * nothing, when even the shortest piece is longer than ``r``;
    * a piece of exactly ``r``;
    * the longest piece that fits, when no two pieces fit together.

    Returns (lengths, number of such sequences).  Lengths for which none holds stay in ``counts``.
    """
    fixed = []
    left = sorted(n for n, c in counts.items() if c)

    def take(length: int, times: int) -> None:
        counts[length] -= times
        if not counts[length]:
            del left[bisect_left(left, length)]

    for length in reversed(left.copy()):
        while counts[length]:
            room = capacity - length
            own = counts[length]
            others = left if own > 1 else [n for n in left[:3] if n != length] + left[3:]
            if not others or others[0] > room:
                fixed.append(((length,), own))
                take(length, own)
                continue
            at = bisect_left(left, room + 1) - 1
            if left[at] == length and own == 1:
                at -= 1
            partner = left[at]
            first = others[0]
            second = first if counts[first] - (first == length) > 1 else next((n for n in others if n > first), capacity + 1)
            if partner != room and first + second <= room:
                break
            times = own // 2 if partner == length else min(own, counts[partner])
            fixed.append(((length, partner), times))
            take(length, times)
            take(partner, times)
    return fixed


def best_fit(counts: Counter[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on lengths with multiplicities: each piece goes where least room stays."""
    rooms: list[int] = []
    open_sets: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def put(lengths: tuple[int, ...], times: int, room: int) -> None:
        if not open_sets[room]:
            insort(rooms, room)
        open_sets[room].append((lengths, times))

    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        left = counts[length]
        while left and (at := bisect_left(rooms, length)) < len(rooms):
            room = rooms[at]
            lengths, times = open_sets[room].pop()
            if not open_sets[room]:
                del rooms[at]
            each = min(room // length, left)
            filled = min(times, left // each)
            put(lengths + (length,) * each, filled, room - each * length)
            if filled < times:
                put(lengths, times - filled, room)
            left -= filled * each
        if left:
            each = min(capacity // length, left)
            put((length,) * each, left // each, capacity - each * length)
            if left % each:
                put((length,) * (left % each), 1, capacity - left % each * length)
    return [s for sets in open_sets.values() for s in sets]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, first rank, ranks, first sequence, offset), a row for each run of ranks.

    Piece number ``first rank + i`` of that length stands in sequence ``first sequence + i``.
    """
    rest = Counter(counts)
    used: Counter[int] = Counter()
    runs, sequence = [], 0
    for lengths, times in dominating_sets(rest, capacity) + best_fit(rest, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` of 1 to ``capacity``) a ``sequence_id`` and an ``offset``.

    Sequences are filled from offset 0 without gaps.  ``pieces`` should be a written table,
    since it is read more than once.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    runs = spark.createDataFrame(
        plan_sequences(counts, capacity), "length long, first_rank long, ranks long, first_sequence long, offset long"
    )
    buckets = 1 + sum(counts.values()) // RANKED_TOGETHER
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("length", "_bucket")
        .count()
        .select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (
        keyed.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(starts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_before") + F.col("_inside"))
    )
    # The plan has some rows for each length up to the capacity, whatever the input's size.
    r = F.broadcast(runs.withColumnRenamed("length", "_length"))
    here = (F.col("length") == F.col("_length")) & (
        F.col("_rank").between(F.col("first_rank"), F.col("first_rank") + F.col("ranks") - 1)
    )
    return ranked.join(r, here).select(
        *pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row for each piece with its sequence and offset."""
    return pack(materialize(token_pieces(docs, definition, capacity, end_id), "token-pieces"), capacity)

"""Token counts of documents from the counts of their distinct pre-tokens.

A pre-token (a word with the space before it) has the same number of pieces wherever it
stands.  So no document needs its token ids: each one lists how often it uses each
pre-token, every distinct pre-token is encoded once, and a join adds up pieces times
frequency.

Frequent pre-tokens would be hot join keys.  Their piece counts, at most ``COMMON_UNITS`` of
them, travel with the job and are added up on the spot; only the others go through the join.
Which pre-tokens count as frequent changes the work, never the result.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.bpe import ByteLevelMerger, UnitMemory
from fleetlake.llm.worker import kept, slices
from fleetlake.session import materialize

#: Most frequent pre-tokens whose counts every task holds, and documents they are looked up in.
COMMON_UNITS = 300_000
COMMON_SAMPLE = 15_000


def _piece_counts(units: list[str], merger: ByteLevelMerger) -> list[int]:
    return [len(ids) // 4 for ids in merger.encode_units(units, merger.merge)]


def common_piece_counts(docs: DataFrame, merger: ByteLevelMerger) -> dict[str, int]:
    """Piece counts of pre-tokens that some few documents use at least twice."""
    seen: Counter[str] = Counter()
    for row in docs.select("text").where(F.length("text") <= 20_000).limit(COMMON_SAMPLE).toLocalIterator():
        seen.update(merger.units(row.text))
    units = [u for u, n in seen.most_common(COMMON_UNITS) if n > 1]
    return dict(zip(units, _piece_counts(units, merger), strict=True))


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    A null text counts as empty: 0 bytes and 0 tokens.  Repeated ids keep a row each, and a
    null id stays null.
    """
    common = common_piece_counts(docs, ByteLevelMerger(definition))

    @F.arrow_udf("struct<common_tokens: bigint, others: array<struct<unit: string, times: int>>>")
    def frequencies(texts: pa.Array) -> pa.Array:
        merger = kept("frequencies", definition, lambda: ByteLevelMerger(definition))
        totals, ends, units, times = [], [0], [], []
        for run in slices(texts):
            for text in run:
                total, others = 0, []
                for unit, pieces in zip(cut := merger.units(text), map(common.get, cut), strict=True):
                    if pieces is None:
                        others.append(unit)
                    else:
                        total += pieces
                counts = Counter(others)
                totals.append(total)
                units += counts.keys()
                times += counts.values()
                ends.append(len(units))
        pairs = pa.StructArray.from_arrays([pa.array(units, pa.string()), pa.array(times, pa.int32())], ["unit", "times"])
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), listed], ["common_tokens", "others"])

    @F.arrow_udf("int")
    def pieces(distinct: pa.Array) -> pa.Array:
        merger = kept("frequencies", definition, lambda: ByteLevelMerger(definition))
        return pa.array(_piece_counts(distinct.to_pylist(), merger), pa.int32())

    # Written once: the row numbers below have to stay as they are.
    base = materialize(
        docs.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            frequencies("text").alias("f"),
        ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_bytes", "f.common_tokens", "f.others"),
        "token-frequencies",
    )
    others = base.select("row", F.inline("others"))
    counted = others.select("unit").distinct().select("unit", pieces("unit").alias("pieces"))
    sums = others.join(counted, "unit").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("other_tokens"))
    return base.join(sums, "row", "left").select(
        "doc_id", "n_bytes", (F.col("common_tokens") + F.coalesce("other_tokens", F.lit(0))).alias("n_tokens")
    )

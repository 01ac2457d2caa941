"""Vector search where scores are large: compared with whole numbers of any size."""

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm import vector_search
from fleetlake.llm.vector_search import quantised, slice_block, top_products, unsliced, wide_products

ENDS = np.iinfo(np.int64)


def _clipped(score):
    return max(ENDS.min, min(ENDS.max, score))


def test_wide_products_match_whole_numbers():
    dice = np.random.default_rng(3)
    for bits in (4, 20, 31, 33, 50, 63):
        codes = dice.integers(-(2**bits), 2**bits - 1, (7, 40), np.int64)
        for size in (3, 30, 63):
            query = dice.integers(-(2**size), 2**size - 1, 7, np.int64)
            expected = [_clipped(sum(int(q) * int(x) for q, x in zip(query, column))) for column in codes.T]
            assert wide_products(codes, query).tolist() == expected


def test_slices_keep_the_ends_of_the_range():
    codes = np.array([[ENDS.min, 0], [ENDS.max, -1], [5, 7]], np.int64)
    slices, least = slice_block(codes)
    assert unsliced(slices, least)[:, :3].T.tolist() == codes.tolist()


def test_large_components_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_CELLS", 64)  # several blocks of both kinds
    dice = np.random.default_rng(4)
    vectors = dice.normal(size=(90, 3)).tolist()
    vectors += [[2e6, 0.0, 0.0], [-2e6, 1.0, 0.0], [1e15, -1e15, 3.0], [1e300, 0.0, 0.0], [-1e300, 1e300, 0.0], [2e6, 0.0, 0.0]]
    vectors += (dice.normal(size=(40, 3)) * 2.0**21).tolist() + [[float("inf"), 0.0, 0.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<double>")
    coded = frame.select("id", quantised(F.col("v"), 256).alias("codes"))
    codes = {i: [_clipped(int(np.floor(x * 256))) for x in v] for i, v in enumerate(vectors[:-1])}
    found = {}
    for r in top_products(coded, coded.where("id % 5 = 0 or id between 90 and 95"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {i for i in codes if i % 5 == 0 or 90 <= i <= 95}
    for query, best in found.items():
        scores = [(-_clipped(sum(a * b for a, b in zip(codes[query], codes[i]))), i) for i in codes if i != query]
        assert best == [(i, -score) for score, i in sorted(scores)[:5]]

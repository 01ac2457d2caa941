"""Range-partitioned ordinals and exact quantiles against plain Python on skewed input."""

import random

import numpy as np
import pytest

from fleetlake.operators.ranking import exact_quantiles, global_ordinal


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 17}"  # one key holds two thirds of the rows
        value = None if i % 97 == 0 else float(rng.choice([rng.random() * 100, 7.0, -3.5]))
        rows.append((key, value, i))
    return spark.createDataFrame(rows, "key string, value double, id long")


def test_quantiles_match_numpy(skewed):
    got = {
        r["key"]: r
        for r in exact_quantiles(skewed, ["key"], "value", [0.0, 0.25, 0.5, 0.95, 1.0], ["q0", "q25", "q50", "q95", "q100"], partitions=7).collect()
    }
    pdf = skewed.toPandas().dropna()
    for key, group in pdf.groupby("key"):
        expect = np.quantile(group["value"].to_numpy(), [0.0, 0.25, 0.5, 0.95, 1.0], method="linear")
        row = got[key]
        assert row["n"] == len(group)
        assert [row["q0"], row["q25"], row["q50"], row["q95"], row["q100"]] == pytest.approx(list(expect), rel=1e-12)


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "value double").selectExpr("'c' AS key", "value")
    row = exact_quantiles(df, ["key"], "value", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    assert (row["a"], row["b"], row["c"]) == (1.75, 2.5, 3.25)


def test_global_ordinal_is_a_dense_numbering(skewed):
    numbered = global_ordinal(skewed, ["key", "id"], "ordinal", partitions=5).collect()
    expected = sorted((r["key"], r["id"]) for r in numbered)
    got = sorted(numbered, key=lambda r: r["ordinal"])
    assert [r["ordinal"] for r in got] == list(range(len(expected)))
    assert [(r["key"], r["id"]) for r in got] == expected

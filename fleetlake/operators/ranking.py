"""Order statistics that stay balanced when one key holds a large share of the rows.

Both operators range-partition the data on the full sort key, so a hot group (one sensor,
one channel, one big file) is spread over many tasks instead of landing in one.  Per-range
totals -- at most one row per key and range -- are combined into offsets, and each row's
global rank is its offset plus its rank inside its own range.  The range ids are written
to shared storage with the data (``materialize``), so a retried stage can never see a
different layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize

_PART = "_range_part"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = left[_PART] == right[_PART]
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def global_ordinal(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 0, 1, 2, ... in the total order ``order`` (which must break all ties).

    Equivalent to ``row_number() OVER (ORDER BY order) - 1`` but without moving every row
    through one task: the rows are range-partitioned on ``order``; per-range counts (one
    row per range) give each range's offset; each row adds its rank within its range.
    """
    n = _partitions(df, partitions)
    sort = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(
        df.repartitionByRange(n, *sort).withColumn(_PART, F.spark_partition_id()), "ordinal"
    )
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(_PART, "_offset")
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(_PART).orderBy(*sort)) - 1
    )
    # offsets holds one row per range partition: a bounded, broadcast-safe size.
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop(_PART, "_offset", "_local")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Quantiles by linear interpolation between closest ranks, per group of ``keys``.

    Matches ``percentile``/``quantile_cont``: for probability q over n values sorted
    ascending, position q*(n-1) is interpolated between its floor and ceiling ranks.
    Nulls are ignored.  Returns one row per group with ``n`` and one column per name.

    Unlike the ``percentile`` aggregate, no group's values are ever buffered in one task:
    equal values are first counted (a partial, map-side aggregate), then the distinct
    ``(key, value, count)`` rows are range-partitioned and ranked as in
    :func:`global_ordinal`.  Channels with few distinct values collapse to a few rows.
    """
    n_parts = _partitions(df, partitions)
    keys = list(keys)
    counted = (
        df.select(*keys, F.col(value).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranged = materialize(
        counted.repartitionByRange(n_parts, *keys, "_v").withColumn(
            _PART, F.spark_partition_id()
        ),
        "quantile",
    )
    by_key = Window.partitionBy(*keys)
    per_part = (
        ranged.groupBy(*keys, _PART)
        .agg(F.sum("_c").alias("_pc"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_pc").over(
                    by_key.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .withColumn("_n", F.sum("_pc").over(by_key))
    )
    within = ranged.withColumn(
        "_before",
        F.coalesce(
            F.sum("_c").over(
                Window.partitionBy(*keys, _PART)
                .orderBy("_v")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    joined = within.join(per_part, _key_condition(within, per_part, keys)).select(
        *[within[k] for k in keys],
        within["_v"],
        within["_c"],
        (per_part["_off"] + within["_before"]).alias("_start"),
        per_part["_n"],
    )
    aggs = [F.max("_n").alias("n")]
    for i, q in enumerate(probabilities):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        end = F.col("_start") + F.col("_c") - 1
        aggs.append(F.max(F.when((F.col("_start") <= lo) & (lo <= end), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("_start") <= hi) & (hi <= end), F.col("_v"))).alias(f"_hi{i}"))
    picked = joined.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("n")]
    for i, (q, name) in enumerate(zip(probabilities, names)):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*cols)


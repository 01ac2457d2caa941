"""Aggregate tables kept up to date from a stream, without streaming state and without a watermark.

Every micro-batch is reduced to partial aggregates, which are stored under the batch's id.  The
aggregate table holds, for each of its partitions, the merged partials and the last batch that is in
them (``through``).  A batch changes only the partitions that its rows fall in: it merges what is
stored there with the partials that came since.

* A row counts however late it comes, since nothing is ever closed.
* A replayed batch replaces its own partials.  Where the table has them already, the partition is
  built anew from all partials; so is one that a crash left without its rows.
* Nothing grows but the tables: no state store, and a trigger reads only what it touches.

Partial columns merge by the first word of their name: ``n`` and ``sum`` add up, ``min`` and ``max``
keep the least and the greatest.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import remove_own
from fleetlake.sinks.lake import read_partitions
from fleetlake.streaming.runner import BATCH, write_batch

MERGE = {"n": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
THROUGH = "through"


def partials_path(root: str, table: str) -> str:
    return f"{root}/_partials/{table}"


def _with_long(df: DataFrame, name: str) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, T.LongType())])


def add_to_aggregates(
    partials: DataFrame,
    batch_id: int,
    root: str,
    table: str,
    keys: Sequence[str],
    part_col: str,
    finish: Mapping[str, Column],
) -> None:
    """Store the ``partials`` of a batch and bring ``root/table`` up to date with them.

    ``partials`` has one row per ``keys`` at the most, and ``part_col``, which follows from the keys.
    ``finish`` are the columns that readers want, computed from the merged ones.
    """
    spark = partials.sparkSession
    parts, target = partials_path(root, table), f"{root}/{table}"
    partials = partials.persist()
    try:
        # Bounded by the time span of a batch, not by the table.
        touched = [r[0] for r in partials.select(part_col).distinct().collect()]
        if not touched:
            return
        # Sorted, so that a reader of few partitions skips most of a batch.
        write_batch(partials.repartitionByRange(part_col, *keys).sortWithinPartitions(part_col), parts, batch_id)
    finally:
        partials.unpersist()

    stored = read_partitions(spark, target, part_col, touched, _with_long(partials, THROUGH))
    since: dict[str, int] = {}
    if stored is not None:
        name = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
        last = stored.groupBy(name.alias("part")).agg(F.max(THROUGH).alias("last"))
        since = {r["part"]: r["last"] for r in last.collect() if r["last"] < batch_id}

    def known(column: str) -> Column:
        """The last batch that the table holds for a row's partition; -1 where it has to be built anew."""
        if not since:
            return F.lit(-1)
        names = F.create_map(*[F.lit(x) for pair in since.items() for x in pair])
        return F.coalesce(F.try_element_at(names, F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(-1))

    oldest = -1 if len(since) < len(touched) else min(since.values())
    rows = spark.read.schema(_with_long(partials, BATCH)).parquet(parts).where(F.col(BATCH).between(oldest + 1, batch_id))
    some = F.col(part_col).isin([v for v in touched if v is not None])
    rows = rows.where(F.coalesce(some, F.lit(None in touched)) & (F.col(BATCH) > known(part_col))).drop(BATCH)
    if since:
        rows = rows.unionByName(stored.where(known(part_col) >= 0).drop(THROUGH))
    values = [c for c in partials.columns if c not in (*keys, part_col)]
    merged = rows.groupBy(part_col, *keys).agg(*[MERGE[c.partition("_")[0]](c).alias(c) for c in values])
    merged = merged.select("*", *[c.alias(name) for name, c in finish.items()], F.lit(batch_id).cast("long").alias(THROUGH))

    # Stage first: the merge reads the partitions that it replaces.
    staging = f"{root}/_staging/{table}-{batch_id}-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(staging)
    (
        spark.read.schema(merged.schema).parquet(staging)
        .repartitionByRange(part_col, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(target)
    )
    remove_own(spark, staging)

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize, shuffled


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the least id among them and the node.

    ``larger_only`` ties those with larger ids than the node; otherwise those with smaller
    ids, and the node itself.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger_only:
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        tied = both.join(shuffled(least), "a").where("b > a").select(F.col("m").alias("a"), "b")
    else:
        down = both.where("b < a")
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        tied = down.join(shuffled(least), "a").select(F.col("m").alias("a"), "b").union(least.select(F.col("m").alias("a"), F.col("a").alias("b")))
    return tied.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id in it) for every id in ``links`` (columns ``a`` and ``b``).

    Alternates between tying larger and smaller neighbours to the least one, until all ids
    of a component hang on it directly.  That takes a number of steps in the order of the
    logarithm of the size, and no step gathers a component in one place.
    """
    links = materialize(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
                links.select("a", "a").distinct()
            )
        before = state
        links = materialize(_to_least(_to_least(links, True), False), "links")

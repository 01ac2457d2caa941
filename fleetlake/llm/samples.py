"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passages that stand for a text which is too long to be collected.
PASSAGES = 20


def excerpt(text: str, max_characters: int) -> Column:
    """The whole text if it has at most ``max_characters``; otherwise passages of equal length from all parts of it.

    A passage starts and ends between words where it holds white space.
    """
    length = max_characters // PASSAGES - 1
    step = (F.length(text) - length) / (PASSAGES - 1)
    passages = F.transform(
        F.sequence(F.lit(0), F.lit(PASSAGES - 1)),
        lambda i: F.regexp_replace(F.col(text).substr((i * step).cast("int") + 1, F.lit(length)), r"^\S*\s|\s\S*$", ""),
    )
    return F.when(F.length(text) <= max_characters, F.col(text)).otherwise(F.array_join(passages, "\n"))


def sample_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_label: int, max_characters: int
) -> list[tuple[str, object]]:
    """Up to about ``per_label`` (text, label) pairs for each value of ``label``, for the driver.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``.  Rows are
    picked by a hash of their id, so reruns agree.  Null labels and texts take no part, nor do
    empty texts.  Texts over ``max_characters`` are represented by an ``excerpt``.  So what is
    collected is bounded by the two parameters and the number of label values.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {r[label]: r["count"] for r in labels.groupBy(label).count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])[F.col(label)]
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most about `per_label` small rows for each label.
    texts = docs.where(F.length("text") > 0).join(F.broadcast(picked), "doc_id")
    return sorted((r["text"], r[label]) for r in texts.select(excerpt("text", max_characters).alias("text"), label).collect())

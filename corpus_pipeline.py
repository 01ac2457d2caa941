"""A corpus, step by step: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns a table, which is written and read
again for the next one.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.language import UNDETERMINED, language_mixture
from fleetlake.llm.near_duplicates import checked_broadcast, near_duplicates
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.queries import SEQUENCE_TOKENS, fit_languages, fit_toxicity, tokenizer_file
from fleetlake.llm.secret_scan import mask_secrets
from fleetlake.llm.toxicity import toxicity
from fleetlake.session import materialize, use_short_batches
from fleetlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the labelled ones."""
    use_short_batches(spark)
    return docs.where(toxicity(F.col("text"), fit_toxicity(docs, read_table(spark, data_dir, "labels"))) < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a known main language; those without letters go."""
    use_short_batches(spark)
    return docs.where(language_mixture(F.col("text"), fit_languages(docs))[0]["lang"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the least id.

    Rows that repeat an id and its text count as one document.  Rows without an id stay.
    """
    use_short_batches(spark)
    classes = materialize(near_duplicates(docs), "classes")
    others = materialize(classes.where("doc_id != class_id").select("doc_id").distinct(), "other-copies")
    kept = docs.join(checked_broadcast(others), "doc_id", "left_anti").select(docs.columns)
    repeated = materialize(classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = checked_broadcast(repeated)
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    use_short_batches(spark)
    masked = docs.withColumn("text", mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    use_short_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing and rereading what each one returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

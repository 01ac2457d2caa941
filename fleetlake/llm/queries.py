"""The operators applied to the whole ``documents``, ``embeddings`` and ``labels`` tables.

Each job takes ``(spark, data_dir)``.  Tokenizer files are looked up in ``tokenizer_dir``,
by default the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import language, quality_classifier, toxicity
from fleetlake.llm.near_duplicates import near_duplicates
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.pages import page_text
from fleetlake.llm.quality_rules import apply_quality_rules
from fleetlake.llm.samples import sample_texts
from fleetlake.llm.secret_scan import secret_spans
from fleetlake.llm.token_counts import count_tokens
from fleetlake.llm.tokenizer_codec import encoded_digests
from fleetlake.llm.vector_search import quantised, top_products
from fleetlake.llm.worker import id_bucket
from fleetlake.sources.tables import read_table

#: Labelled documents that a classifier is fitted on, for each label, and the characters taken of each.
TOXICITY_SAMPLE = 2_000
LANGUAGE_SAMPLE = 1_000
QUALITY_SAMPLE = 2_000
LONGEST_SAMPLE = 20_000
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Content of a tokenizer file, read where the job is started."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model of ``labels.toxic`` from a bounded sample of the labelled rows of ``docs``."""
    marked = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return toxicity.fit(sample_texts(docs.select("doc_id", "text"), marked, "toxic", TOXICITY_SAMPLE, LONGEST_SAMPLE))


def fit_languages(docs: DataFrame) -> language.LanguageModel:
    """A model of ``lang`` from a bounded sample of ``docs``."""
    return language.fit(sample_texts(docs.select("doc_id", "text"), docs.select("doc_id", "lang"), "lang", LANGUAGE_SAMPLE, LONGEST_SAMPLE))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by exact integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding"), 256).alias("codes")
    )
    return top_products(vectors, vectors.where("id % 50 = 0"), 5)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences behind it; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"), toxicity.toxic_sentences("text", model).alias("sentences"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document and its share; a quarter of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    mixed = docs.select("doc_id", held_out.alias("held_out"), language.language_mixture("text", model).alias("languages"))
    first = F.col("languages")[0]
    return mixed.select("doc_id", "held_out", first["lang"].alias("lang_pred"), first["share"].alias("score"), "languages")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their spans, and all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("s"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        of_kind("assign"),
        of_kind("access"),
        of_kind("hex"),
        F.sha2(joined(F.filter("s", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("s")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs proved on labelled ones in each language."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, read_table(spark, data_dir, "labels"), F.col("lang"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").dropDuplicates(["doc_id"])
    texts = docs.where(~held_out).select("doc_id", "text")
    model = quality_classifier.fit(sample_texts(texts, labels, "quality", QUALITY_SAMPLE, LONGEST_SAMPLE))
    graded = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality("text", model).alias("q"))
    return graded.select("doc_id", "held_out", "q.*")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    docs = read_table(spark, data_dir, "documents")
    return encoded_digests(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar texts that every document belongs to, and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents cut and packed into training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))

"""Text jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (embedding_dedup, exact_dedup, language_id, lm_scoring, packing, simhash_dedup, source_mixing,
                           toxicity, url_filter, vector_search)

# Rules for web pages: host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to judge the scores."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(_fold(3) != 1).select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_dedup.label_copies(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability in the mix and whether it was sampled."""
    return source_mixing.mix(table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule that decides on its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its near duplicates of the same label."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth is held out to judge the predictions."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(_fold(5) != 0))
    return language_id.predict(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return simhash_dedup.near_duplicates(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fluency of every document under a three-word model of the whole corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return lm_scoring.score(docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector, by inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)

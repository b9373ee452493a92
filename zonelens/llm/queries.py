"""Named corpus queries: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.llm import (
    decontaminate, filter_audit, languages, main_text, mixing, neardup, ngram_scores, packing, ranked_search, site_quality, token_counts,
    vector_search, web_archives,
)

GOOD_LABEL = "quality = 1 and coalesce(toxic, 0) = 0"  # worth learning from: well written and not abusive


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(parts: int, number: int) -> Column:
    """True for the documents of one of ``parts`` folds by the CRC-32 of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == number


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is worth keeping, from its text and its site."""
    judged = site_quality.with_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels"), F.expr(GOOD_LABEL), F.col("source"), F.col("lang"),
        columns=["doc_id", "source"])
    return judged.select("doc_id", "source", "quality.*")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them is held out of training."""
    return ngram_scores.score_documents(table(spark, folder, "documents"), _fold(5, 1))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in an order that keeps each source at its weight."""
    return mixing.with_places(table(spark, folder, "documents")).select("doc_id", "source", "block", "place", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document in the vocabulary that TOKENIZER_DIR holds."""
    return token_counts.count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return vector_search.top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the share repeated."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's payload as found in the web archives written from the pages."""
    return web_archives.archived_pages(table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    return languages.predict_languages(table(spark, folder, "documents"), _fold(4, 2))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return ranked_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes in every order, per language."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))

"""From raw documents to a training corpus: judged, filtered, deduplicated, decontaminated and mixed.

Each stage takes the documents that the one before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.llm import decontaminate, languages, mixing, neardup, site_quality
from zonelens.llm.queries import GOOD_LABEL, table
from zonelens.session import stored

LEAST_LANGUAGE_SCORE = 0.5


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``unwanted``, a list that is stored first so that a short one can be broadcast."""
    return docs.join(stored(unwanted.select("doc_id").distinct(), "unwanted"), "doc_id", "left_anti").select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are badly written or abusive."""
    judged = site_quality.with_quality(docs, table(spark, sf_dir, "labels"), F.expr(GOOD_LABEL), F.col("source"), F.col("lang"))
    return judged.where("quality.kept").select(docs.columns)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return languages.with_language(docs, F.lit(False)).where(F.col("language.score") >= LEAST_LANGUAGE_SCORE).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, neardup.near_duplicates(docs).where("not kept"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return _without(docs, decontaminate.contaminated(docs, table(spark, sf_dir, "benchmark")))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in the order of reading and sort by it."""
    placed = mixing.with_places(docs)
    return placed.repartitionByRange("place", "offset").sortWithinPartitions("place", "offset")


STAGES = [
    ("quality", quality), ("language", language), ("near_duplicates", near_duplicates),
    ("decontamination", decontamination), ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

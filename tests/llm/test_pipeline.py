import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    out = corpus_pipeline.run(spark, medium)
    kept = {r.doc_id: r for r in out.select("doc_id", "place", "offset", F.md5("text").alias("text")).collect()}
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(toxic & set(kept)) <= 0.1 * len(toxic)
    assert len({r.text for r in kept.values()}) == len(kept) > 0.6 * docs.count()
    assert set(docs.columns) <= set(out.columns)


def test_odd_documents(spark, small, documents):
    docs = documents([(1, None), (2, ""), (3, "the of and " * 500), (None, "some words here")])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small)
        assert set(docs.columns) <= set(result.columns), name
        assert result.count() <= 4 and stage(spark, documents([]), small).count() == 0

import os

import pyspark.sql.functions as F

from zonelens.llm.languages import predict_languages


def test_held_out_accuracy(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    found = predict_languages(docs, F.col("doc_id") % 4 == 2).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    share = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double")), F.min("score"), F.max("score")).first()
    assert share[0] > 0.97 and 0 <= share[1] <= share[2] <= 1


def test_odd_texts(documents):
    texts = ["the cat and the dog " * 9, "le chat et le chien " * 9] * 20 + [None, "", "12 # 3", "le chat", "the dog " * 100_000, "the dog", "the dog"]
    langs = ["en", "fr"] * 20 + [None, "en", "en", "fr", None, None, None]
    docs = documents([(min(i, 45), t) for i, t in enumerate(texts)], lang=langs).withColumnRenamed("source", "score")
    rows = [(r.doc_id, r.lang_pred) for r in predict_languages(docs, F.lit(None).cast("boolean")).collect() if r.doc_id >= 38]
    assert sorted(rows) == [(38, "en"), (39, "fr"), (40, "und"), (41, "und"), (42, "und"), (43, "fr"), (44, "en"), (45, "en"), (45, "en")]


def test_nothing_to_learn_from(documents):
    assert predict_languages(documents([]), F.lit(False)).count() == 0
    assert predict_languages(documents(["some text"]), F.lit(False)).first().lang_pred == "und"

import math
import os
import random

from pyspark.sql import functions as F

from zonelens.llm.site_quality import with_quality

GOOD = "quality = 1 and coalesce(toxic, 0) = 0"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = with_quality(docs, labels.where("doc_id % 4 != 0"), F.expr(GOOD), F.col("source"), F.col("lang"))
    held = found.select("doc_id", "quality.kept").join(labels.where("doc_id % 4 = 0").withColumn("good", F.expr(GOOD)), "doc_id")
    rates = {r.good: r.kept for r in held.groupBy("good").agg(F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert rates[True] > 0.98 and rates[False] < 0.15


def test_sparse_sites_lean_on_their_priors(documents, spark):
    good, bad = "calm words about the weather", "junk junk junk spam"
    texts, hosts = [], []
    for host, kinds in {"fine": [good] * 60, "poor": [bad] * 60, "few": [bad]}.items():
        texts += [*kinds, "unseen"]
        hosts += [host] * (len(kinds) + 1)
    docs = documents(texts, source=hosts, lang=[None] * len(texts))
    labels = spark.createDataFrame([(i, int(t == good)) for i, t in enumerate(texts) if t != "unseen"], "doc_id long, quality int")
    rows = with_quality(docs, labels, F.col("quality") == 1, F.col("source"), F.col("lang")).where("text = 'unseen'").collect()
    expected = {r.source: r.quality.expected for r in rows}
    assert expected["fine"] > expected["few"] > expected["poor"]


def test_odd_rows(documents, spark):
    docs = documents([(1, None), (2, ""), (3, "a " * 100_000), (3, "b"), (None, "c")]).withColumnRenamed("n_chars", "quality")
    labels = spark.createDataFrame([(1, 1), (3, None), (None, 0)], "doc_id long, quality int")
    for rows in (labels, labels.limit(0)):
        found = with_quality(docs, rows, F.col("quality") == 1, F.col("source"), F.col("lang"))
        assert found.where("quality.kept").count() == 5 and sorted(found.columns) == sorted(docs.columns)
    assert with_quality(documents([]), labels, F.col("quality") == 1, F.col("source"), F.col("lang")).count() == 0


def test_expectations_leave_the_document_out(documents, spark):
    rng = random.Random(4)
    places = [(rng.choice("aaabbc"), rng.choice("xxy")) for _ in range(60)] + [("alone", "x"), (None, None)]
    texts = [" ".join(rng.choices(["calm", "weather", "words"] if rng.random() < (0.8 if host == "a" else 0.3) else ["junk", "spam"], k=6)) for host, _ in places]
    docs = documents(texts, source=[h for h, _ in places], lang=[s for _, s in places])
    labels = spark.createDataFrame([(i, int("junk" not in t and "spam" not in t)) for i, t in enumerate(texts)], "doc_id long, quality int")
    found = {r.doc_id: r.quality for r in with_quality(docs, labels, F.col("quality") == 1, F.col("source"), F.col("lang")).collect()}
    own = [1 / (1 + math.exp(-found[i].evidence)) for i in range(len(texts))]
    overall = sum(own) / len(own)

    def members(place, size):
        return [i for i, p in enumerate(places) if p[:size] == place[:size]]

    def strength(groups):  # (number, mean, prior)
        within = sum(n * q * (1 - q) for n, _, q in groups)
        beyond = sum(n * (m - q) ** 2 for n, m, q in groups) - sum(q * (1 - q) for *_, q in groups)
        return max(1.0, min(1e4, within / max(beyond, 1e-9)))

    def mean(ids):
        return sum(own[i] for i in ids) / len(ids)

    hosts, sections = {p[:1]: members(p, 1) for p in places}, {p: members(p, 2) for p in places}
    host_weight = strength([(len(m), mean(m), overall) for m in hosts.values()])
    priors = {h: (sum(own[i] for i in m) + host_weight * overall) / (len(m) + host_weight) for h, m in hosts.items()}
    weight = strength([(len(m), mean(m), priors[p[:1]]) for p, m in sections.items()])
    for i, place in enumerate(places):
        others = [[j for j in members(place, size) if j != i] for size in (1, 2)]
        prior = (sum(own[j] for j in others[0]) + host_weight * overall) / (len(others[0]) + host_weight)
        assert math.isclose(found[i].expected, (sum(own[j] for j in others[1]) + weight * prior) / (len(others[1]) + weight), rel_tol=1e-6)
    assert math.isclose(found[60].expected, overall, rel_tol=1e-6)

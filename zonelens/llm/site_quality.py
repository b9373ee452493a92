"""Document quality from the text and from the site it comes from, by hierarchical empirical Bayes.

A linear classifier learned on labelled texts gives the evidence of a document.  The expected quality of its host
starts from the average of all documents and moves to the host's own average the more documents it has; that of a
section (a path on the host) starts from its host in the same way.  How much a sparse site is drawn to its
prior follows from how much sites differ.  Evidence and expectation together give the probability.  A document never counts
towards its own expectation, so one that is alone on its host can't confirm itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.llm.words import slices, text_buffer, words_of
from zonelens.session import stored

LABELLED_TEXTS = 20_000  # labelled texts to learn from, about
WORD_FEATURES = 1 << 20  # words are told apart by this many hash values
KEPT_FEATURES = 4000
STEPS = 300
# borders of the classes into which shares of a text are put
BORDERS = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8, 0.95])
SHAPES = 5
BYTES = np.arange(256)
CAPITAL = (BYTES >= 65) & (BYTES <= 90)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
SIGN = (BYTES > 32) & (BYTES < 127) & ~CAPITAL & ~DIGIT & ~((BYTES >= 97) & (BYTES <= 122))


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every feature that a text has: its words, and classes of its shares of capitals,
    digits, signs, repeated neighbours and different words."""
    words, (data, offsets) = words_of(texts), text_buffer(texts)
    rows, count = len(texts), np.diff(words.first)
    pairs = np.unique(words.row * WORD_FEATURES + (words.code % np.uint64(WORD_FEATURES)).astype(np.int64))
    size = np.maximum(np.diff(offsets), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / size for kind in (CAPITAL, DIGIT, SIGN)]
    again = (words.code[1:] == words.code[:-1]) & (words.row[1:] == words.row[:-1])
    shares.append(np.bincount(words.row[1:][again], minlength=rows) / np.maximum(count, 1))
    shares.append(np.bincount(pairs // WORD_FEATURES, minlength=rows) / np.maximum(count, 1))
    shape = [WORD_FEATURES + k * (len(BORDERS) + 1) + np.searchsorted(BORDERS, share) for k, share in enumerate(shares)]
    return (np.concatenate([pairs // WORD_FEATURES, np.tile(np.arange(rows), SHAPES)]), np.concatenate([pairs % WORD_FEATURES, *shape]))


@dataclass
class TextEvidence:
    """Sorted features with weights: their sum is the log odds that a text adds to any prior."""

    features: np.ndarray
    weights: np.ndarray
    constant: float

    @classmethod
    def learned(cls, row: np.ndarray, feature: np.ndarray, good: np.ndarray) -> TextEvidence:
        """Logistic regression on the features that differ most between good and other texts."""
        share = good.mean() if len(good) else 0
        if not 0 < share < 1:
            return cls(np.zeros(1, np.int64), np.zeros(1), 0.0)
        total = np.bincount(feature)
        hits = np.bincount(feature, weights=good[row])
        contrast = np.abs(hits - total * share) / np.sqrt(total * share * (1 - share) + 1)
        kept = np.sort(np.argsort(-contrast, kind="stable")[:KEPT_FEATURES])
        place = np.full(len(total), -1, np.int32)
        place[kept] = np.arange(len(kept))
        used = place[feature] >= 0
        row, at = row[used], place[feature[used]]
        weights, constant, prior = np.zeros(len(kept)), 0.0, np.log(share / (1 - share))
        mean, spread = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
        for step in range(1, STEPS + 1):
            chance = 1 / (1 + np.exp(-(np.bincount(row, weights[at], len(good)) + constant + prior)))
            error = (chance - good) / len(good)
            slope = np.append(np.bincount(at, error[row], len(kept)) + 1e-5 * weights, error.sum())
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            move = 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            weights, constant = weights - move[:-1], constant - move[-1]
        return cls(kept, weights, float(constant))

    def of(self, texts: pa.Array) -> np.ndarray:
        row, feature = features_of(texts)
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        known = self.features[at] == feature
        return np.bincount(row[known], self.weights[at[known]], len(texts)) + self.constant


def _learned_from(docs: DataFrame, labels: DataFrame, good: Column) -> TextEvidence:
    labels = labels.select("doc_id", good.cast("double").alias("good")).where("doc_id is not null and good is not null")
    labels = labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    chosen = stored(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, labels.count()))) < LABELLED_TEXTS), "labelled")

    def collect(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            row, feature = features_of(batch.column(1))
            order = np.argsort(row, kind="stable")
            ends = np.cumsum(np.bincount(row, minlength=batch.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(feature[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["good", "features"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    rows = texts.mapInArrow(collect, "good double, features array<int>").toArrow()
    lists = rows["features"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, int)
    return TextEvidence.learned(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), lists.flatten().to_numpy(), rows["good"].to_numpy())


def _strength(mean: str, prior: str, count: str) -> Column:
    """Documents that a prior counts for: many if groups hardly differ beyond chance, few if they do."""
    chance = F.sum(F.col(prior) * (1 - F.col(prior)))
    beyond = F.sum(F.col(count) * (F.col(mean) - F.col(prior)) ** 2) - chance
    return F.coalesce(F.greatest(F.lit(1.0), F.least(F.lit(1e4), F.sum(F.col(count) * F.col(prior) * (1 - F.col(prior))) / F.greatest(beyond, F.lit(1e-9)))), F.lit(1.0))


def with_quality(docs: DataFrame, labels: DataFrame, good: Column, host: Column, section: Column, least: float = 0.5,
                 columns: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``quality``: a struct of evidence (log odds), expected (of the site), score and kept.

    ``good`` is true for the good rows of ``labels`` (doc_id, ...), of which about LABELLED_TEXTS are used.  ``host`` and
    ``section`` place a document; null is a place like any other.  ``kept`` means a score of ``least`` or more.
    Null and empty texts are judged by their lack of words.  Without labels of both kinds every document gets an even score and stays.  All rows and
    the given ``columns`` (all by default) are kept; a column called quality is replaced.  The classifier reads each text once.
    """
    model = _learned_from(docs, labels, good)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(model.of(part.column(0)) for part in slices(batch))]))

    place = [F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")) for c in (host, section)]
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    kept = docs.columns if columns is None else columns
    judged = stored(docs.select(*kept, place[0].alias("_host"), place[1].alias("_section"), evidence("text").alias("_evidence")), "judged")
    own = chance(F.col("_evidence"))
    sections = stored(judged.groupBy("_host", "_section").agg(F.count("*").alias("n"), F.sum(own).alias("p")), "sections")
    overall = (sections.agg(F.sum("p") / F.sum("n")).first()[0] or 0.5)
    hosts = sections.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("p").alias("host_p"))
    hosts = hosts.withColumns({"prior": F.lit(overall), "mean": F.col("host_p") / F.col("host_n")})
    on_host = hosts.agg(_strength("mean", "prior", "host_n")).first()[0]
    hosts = hosts.select("_host", "host_n", "host_p", ((F.col("host_p") + on_host * overall) / (F.col("host_n") + on_host)).alias("prior"))
    sites = sections.join(hosts, "_host").withColumn("mean", F.col("p") / F.col("n"))
    in_section = sites.agg(_strength("mean", "prior", "n")).first()[0]
    # the file's known size lets a small table of sites be broadcast, so texts are not shuffled
    sites = stored(sites.select("_host", "_section", F.struct("n", "p", "host_n", "host_p").alias("_site")), "sites")

    judged = judged.join(sites, ["_host", "_section"], "left")
    prior = (F.col("_site.host_p") - own + on_host * overall) / (F.col("_site.host_n") - 1 + on_host)
    judged = judged.withColumn("_expected", (F.col("_site.p") - own + in_section * prior) / (F.col("_site.n") - 1 + in_section))
    odds = F.log(F.col("_expected") / (1 - F.col("_expected"))) + F.col("_evidence")
    score = F.coalesce(chance(odds), F.lit(0.5))
    quality = F.struct(F.col("_evidence").alias("evidence"), F.col("_expected").alias("expected"), score.alias("score"), (score >= least).alias("kept"))
    return judged.withColumn("quality", quality).drop("_host", "_section", "_evidence", "_site", "_expected")

"""Language of a text by a small convolutional network over its UTF-8 bytes.

The network embeds each byte of a window, runs filters of several widths over it, keeps each filter's strongest
answer and turns those into language probabilities.  It is trained in numpy on labelled texts.  A whole text is cut
into windows of fixed length, and its probabilities are the windows' mean, weighted by their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.llm.words import slices, text_buffer

WINDOW = 256  # bytes
DEPTH = 8  # numbers that describe a byte
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
TEXTS_PER_LANGUAGE = 800  # labelled texts to learn from, about
EXCERPTS = 4  # windows taken from each of them
PASSES = 8
BATCH = 128
AT_ONCE = 256  # windows classified at once


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts (padded with zero bytes), the row of each, and its number of bytes."""
    data, offsets = text_buffer(texts)
    count = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(texts)), count)
    start = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    size = np.minimum(offsets[row + 1] - start, WINDOW)
    at = start[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < size[:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.minimum(at, len(data))], 0), row, size


class ByteNetwork:
    """Embedding, filters of each width, max pooling and softmax."""

    def __init__(self, classes: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        layer = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"bytes": layer(256, DEPTH) * 16, "out": layer(len(WIDTHS) * FILTERS, classes), "bias": np.zeros(classes, np.float32)}
        self.weights |= {width: layer(width * DEPTH, FILTERS) for width in WIDTHS}

    def _pooled(self, windows: np.ndarray):
        """Each filter's strongest answer and its place, by width."""
        seen = self.weights["bytes"][windows]
        flat = seen.reshape(len(windows), -1)
        for width in WIDTHS:
            patches = sliding_window_view(flat, width * DEPTH, axis=1)[:, ::DEPTH]
            answers = patches.reshape(-1, width * DEPTH) @ self.weights[width]
            yield width, patches, answers.reshape(len(windows), -1, FILTERS)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.hstack([answers.max(axis=1) for _, _, answers in self._pooled(windows)])
        return self._softmax(np.maximum(pooled, 0))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        score = pooled @ self.weights["out"] + self.weights["bias"]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean cross-entropy; only each filter's strongest place takes part."""
        rows, best, pooled = np.arange(len(windows))[:, None], {}, []
        for width, patches, answers in self._pooled(windows):
            place = answers.argmax(axis=1)
            best[width] = place, patches[rows, place]
            pooled.append(np.take_along_axis(answers, place[:, None], axis=1)[:, 0])
        pooled = np.maximum(np.hstack(pooled), 0)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        found = {"out": pooled.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        for k, (width, (place, patch)) in enumerate(best.items()):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            found[width] = np.einsum("bf,bfd->df", own, patch)
            shares = (own[:, :, None] * self.weights[width].T).reshape(*own.shape, width, DEPTH)
            np.add.at(found["bytes"], windows[rows[:, :, None], place[:, :, None] + np.arange(width)], shares)
        return found

    def train(self, windows: np.ndarray, labels: np.ndarray, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over shuffled batches with a falling rate."""
        draw, step = np.random.default_rng(seed), 0
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in "ab")
        for number in range(PASSES):
            order = draw.permutation(len(labels))
            for at in range(0, len(order), BATCH):
                step += 1
                chosen = order[at : at + BATCH]
                for k, g in self.gradients(windows[chosen], labels[chosen]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.01 * (g * g - spread[k])
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7)
                    self.weights[k] -= (rate * (1 - number / PASSES) * move).astype(np.float32)


def labelled_excerpts(docs: DataFrame, label: str) -> tuple[pa.Array, list[str]]:
    """Excerpts of about TEXTS_PER_LANGUAGE texts of every label, chosen by a hash of their ids."""
    docs = docs.where(F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", F.col(label).alias("label"))
    counts = docs.groupBy("label").agg(F.count("*").alias("n"))
    chosen = docs.join(F.broadcast(counts), "label").where(F.pmod(F.xxhash64("doc_id"), "n") < TEXTS_PER_LANGUAGE)
    starts = [F.floor(F.length("text") * k / EXCERPTS).cast("int") + 1 for k in range(EXCERPTS)]
    excerpts = chosen.select("doc_id", "label", F.explode(F.array_distinct(F.array(*(F.substr("text", s, F.lit(WINDOW)) for s in starts)))).alias("part"))
    rows = excerpts.where("part != ''").orderBy("doc_id", "part", "label").toArrow()
    return rows["part"].combine_chunks(), rows["label"].to_pylist()


def with_language(docs: DataFrame, held_out: Column, label: str = "lang") -> DataFrame:
    """``docs`` with a column ``language``: a struct of the most probable language's name and its probability (score).

    Learns from text and ``label`` of the rows where ``held_out`` is not true and the label is not null; labels are never
    read for a prediction.  The labels' number must be small, as they are languages.  Texts that are null or
    have no letter get ``und`` with score 0, and so does every text if there is nothing to learn from.  All rows and columns stay;
    a column called language is replaced.
    """
    texts, labels = labelled_excerpts(docs.where(~F.coalesce(held_out, F.lit(False))), label)
    names = sorted(set(labels))
    network = ByteNetwork(len(names))
    if names:
        parts, row, _ = windows_of(texts)
        first = np.append(True, row[1:] != row[:-1])
        network.train(parts[first], np.array([names.index(x) for x in labels]))

    def predicted(texts: pa.Array) -> np.ndarray:
        windows, row, size = windows_of(texts)
        total = np.zeros((len(texts), len(names)))
        for at in range(0, len(row), AT_ONCE):
            end = at + AT_ONCE
            np.add.at(total, row[at:end], network.probabilities(windows[at:end]) * size[at:end, None])
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)

    @F.arrow_udf("name string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        shares = np.concatenate([np.zeros((0, len(names))), *(predicted(part.column(0)) for part in slices(batch))])
        name = pa.array([names[k] for k in shares.argmax(axis=1)], pa.string())
        return pa.StructArray.from_arrays([name, pa.array(np.minimum(shares.max(axis=1), 1))], ["name", "score"])

    unknown = F.struct(F.lit("und").alias("name"), F.lit(0.0).alias("score"))
    if not names:
        return docs.withColumn("language", unknown)
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_guess", guess("text")).withColumn("language", F.when(spoken, F.col("_guess")).otherwise(unknown)).drop("_guess")


def predict_languages(docs: DataFrame, held_out: Column, label: str = "lang") -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row, as with_language finds them."""
    rows = docs.select("doc_id", "text", F.col(label).alias("lang"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return with_language(rows, F.col("held_out"), "lang").select(
        F.col("doc_id").cast("long").alias("doc_id"), "held_out", F.col("language.name").alias("lang_pred"), "language.score")

"""Document scores of a bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of its maximum-likelihood estimate after the previous word, its share of
all words, and a uniform share.  The mixture weights depend on how often the previous word was seen.
Expectation-maximisation finds them on all training documents, each with its own counts deleted from the totals.

Counts exceed any machine's memory, so no task ever holds the model.  Documents are dealt into chunks of
about ``CHUNK_BYTES`` of text.  A chunk sends its distinct n-grams, as sorted 64-bit hashes, to the buckets that own
them.  A bucket adds up what all chunks report and answers each with the totals in the order it asked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.llm.words import mixed, slices, words_of
from zonelens.session import stored

CHUNK_BYTES = 8 << 20
FREQUENCY_CLASSES = 40  # class of a context: the number of binary digits of its count
GRID = 20  # steps per power of ten at which probabilities are told apart when weights are learned
STEPS = 60
END = np.uint64(0x5851F42D4C957F2D)  # even codes are word pairs, odd codes words
ODD = np.uint64(1)


def packed(values: np.ndarray) -> bytes:
    """An array's length and its compressed bytes, where those of equal significance stand together."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(kind).ravel()


class _Chunk:
    """Tokens of a group of documents and the distinct n-grams among them."""

    def __init__(self, table: pa.Table):
        parts = [p for b in table.combine_chunks().to_batches() for p in slices(b)]
        codes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for words in (words_of(p.column("text")) for p in parts):
            last = words.first[1:]
            codes.append(np.insert(words.code | ODD, last, END))
            counts.append(np.diff(words.first) + 1)
        self.ids = pa.concat_arrays([p.column("doc_id") for p in parts])
        self.held_out = np.concatenate([p.column("held_out").to_numpy(zero_copy_only=False) for p in parts]).astype(bool)
        self.length = np.concatenate(counts)
        self.start = np.cumsum(self.length) - self.length
        word = np.concatenate(codes)
        before = np.roll(word, 1)
        before[self.start] = END  # a text begins after the end of another
        pair = mixed(before * np.uint64(0xD6E8FEB86659FD93) + word) & ~ODD
        self.codes, place = np.unique(np.concatenate([word, pair]), return_inverse=True)
        self.word, self.pair = place[: len(word)], place[len(word) :]
        self.before = np.roll(self.word, 1)
        self.before[self.start] = np.searchsorted(self.codes, END)

    def training_counts(self) -> np.ndarray:
        learned = np.repeat(~self.held_out, self.length)
        return np.bincount(np.concatenate([self.word[learned], self.pair[learned]]), minlength=len(self.codes))

    def own_counts(self, place: np.ndarray) -> np.ndarray:
        """For every token, how often its document holds the n-gram at ``place``."""
        document = np.repeat(np.arange(len(self.length)), self.length)
        _, where, count = np.unique(document * len(self.codes) + place, return_inverse=True, return_counts=True)
        return count[where]


def _questions(buckets: int):
    width = np.uint64((1 << 64) // (buckets + 1))

    def ask(key, table):
        chunk = _Chunk(table)
        counts = chunk.training_counts().astype(np.int64)
        owner = (chunk.codes // width).astype(np.int64)
        found, first = np.unique(owner, return_index=True)
        cuts = list(zip(first, [*first[1:], len(owner)]))
        return pa.table({"chunk": pa.array([key[0].as_py()] * len(cuts), pa.int64()), "bucket": found, "codes": pa.array([packed(chunk.codes[a:b]) for a, b in cuts], pa.binary()),
                         "counts": pa.array([packed(counts[a:b].astype(np.int32)) for a, b in cuts], pa.binary())})

    return ask


def _answer(table):
    blocks = [unpacked(x.as_py(), np.uint64) for x in table["codes"]]
    codes, place = np.unique(np.concatenate(blocks), return_inverse=True)
    counts = np.concatenate([unpacked(x.as_py(), np.int32) for x in table["counts"]])
    totals = np.bincount(place, weights=counts, minlength=len(codes)).astype(np.int64)
    words = totals[(codes & ODD) == 1]
    ends = np.cumsum([len(b) for b in blocks])
    rest = [0] * (len(blocks) - 1)
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                     "totals": pa.array([packed(totals[place[e - len(b) : e]]) for b, e in zip(blocks, ends)], pa.binary()),
                     "tokens": pa.array([int(words.sum()), *rest], pa.int64()),
                     "kinds": pa.array([int((words > 0).sum()), *rest], pa.int64())})


def _totals(answers: pa.Table) -> np.ndarray:
    return np.concatenate([unpacked(x.as_py(), np.int64) for x in answers.sort_by("bucket")["totals"]])


def _frequency_class(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(count.astype(float))[1], FREQUENCY_CLASSES - 1)


def _estimates(chunk: _Chunk, answers: pa.Table, tokens: int):
    """Rows (frequency class, steps of the pair estimate and of the word estimate, tokens) of a chunk's training documents."""
    totals = _totals(answers)
    pair, word, before = (totals[x] - chunk.own_counts(x) for x in (chunk.pair, chunk.word, chunk.before))
    rest = np.maximum(tokens - np.repeat(chunk.length, chunk.length), 1)
    steps = []
    for part, whole in ((pair, before), (word, rest)):
        share = np.maximum(part, 0) / np.maximum(whole, 1)
        steps.append(np.where(share > 0, np.rint(-np.log10(np.where(share > 0, np.minimum(share, 1), 1)) * GRID), -1).astype(np.int64))
    learned = np.repeat(~chunk.held_out, chunk.length)
    # as one number, which sorts faster than rows; steps are from -1 to below 20 * GRID
    joined = (_frequency_class(np.maximum(before, 0)).astype(np.int64) << 20) + (steps[0] + 1 << 10) + steps[1] + 1
    rows, count = np.unique(joined[learned], return_counts=True)
    return pa.table({"class": rows >> 20, "pair": (rows >> 10 & 1023) - 1, "word": (rows & 1023) - 1, "n": count})


def learned_weights(events: np.ndarray, kinds: int) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per frequency class by expectation-maximisation.

    ``events`` has the columns class, pair step, word step and count.  A class without events takes the
    weights of all events together.
    """
    shares = np.where(events[:, 1:3] >= 0, 10.0 ** (-events[:, 1:3] / GRID), 0)
    shares = np.column_stack([shares, np.full(len(events), 1 / (kinds + 1))])

    def fit(chosen, weights):
        for _ in range(STEPS if chosen.any() else 0):
            parts = shares[chosen] * weights
            weights = (parts / parts.sum(axis=1, keepdims=True) * events[chosen, 3:]).sum(axis=0) / events[chosen, 3].sum()
            weights = np.maximum(weights, 1e-9) / np.maximum(weights, 1e-9).sum()
        return weights

    common = fit(np.ones(len(events), bool), np.full(3, 1 / 3))
    return np.stack([fit(events[:, 0] == c, common) for c in range(FREQUENCY_CLASSES)])


def _scored(chunk: _Chunk, answers: pa.Table, tokens: int, kinds: int, weights: np.ndarray) -> pa.Table:
    totals = _totals(answers)
    pair, word, before = totals[chunk.pair], totals[chunk.word], totals[chunk.before]
    mix = weights[_frequency_class(before)]
    # before the first word the weight of the pair estimate has nothing to weigh
    mix = np.where((before > 0)[:, None], mix, mix * [0, 1, 1] / mix[:, 1:].sum(axis=1, keepdims=True))
    chance = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (kinds + 1)
    base = np.log10((word + 0.5) / (tokens + 0.5 * (kinds + 1)))
    add = lambda x: np.add.reduceat(x, chunk.start)
    return pa.table({"doc_id": chunk.ids, "held_out": chunk.held_out, "n_tokens": chunk.length, "n_known": add((word > 0).astype(np.int64)),
                     "train_tokens": np.full(len(chunk.length), tokens), "base_score": add(base), "score": add(np.log10(chance))})


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``held_out`` is not true.

    Words are runs of other than ASCII white space with A-Z as a-z; each text ends with one more token.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (word shares
    with half a count added) and score.  Reads doc_id and text only.  A null, empty or blank text is the end token alone.  Every
    row is scored, repeated ones too; without training rows all words are equally unlikely.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    deal = F.xxhash64("doc_id", F.xxhash64("text"))
    rows = rows.withColumn("chunk", F.pmod(F.shiftright(deal, 8), F.lit(chunks)))

    asked = rows.groupBy("chunk").applyInArrow(_questions(chunks), "chunk long, bucket long, codes binary, counts binary")
    answers = stored(asked.groupBy("bucket").applyInArrow(_answer, "chunk long, bucket long, totals binary, tokens long, kinds long"), "ngram-totals")
    tokens, kinds = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("kinds")).first())

    both = lambda: rows.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "totals").groupBy("chunk"))
    events = both().applyInArrow(
        lambda d, a: _estimates(_Chunk(d), a, tokens), "class long, pair long, word long, n long")
    events = events.groupBy("class", "pair", "word").agg(F.sum("n").alias("n")).toPandas().to_numpy().reshape(-1, 4)
    weights = learned_weights(events.astype(np.int64), kinds)
    return both().applyInArrow(
        lambda d, a: _scored(_Chunk(d), a, tokens, kinds, weights),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

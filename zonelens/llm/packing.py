"""Packing tokenized documents into training sequences with few gaps (best-two-fit).

Documents only differ by their length for a packer, so sequences are planned from the number of pieces of each length: a table
that the sequence length bounds, however many documents there are.  A sequence is filled greedily with the longest pieces that
fit.  Then its smallest piece gives way to two unpacked ones if they fill the gap more tightly.  A planned
sequence is repeated as long as its pieces last.  Every piece then finds its place from its rank among those of its length.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonelens.llm.token_counts import byte_letters
from zonelens.llm.words import slices
from zonelens.session import stored

SIGNS = re.compile(rb"[!-/:-@\[-`{-~](?<=[a-z0-9].)[!-/:-@\[-`{-~]*(?=\s|\Z)")  # signs that end a word are split from it by the vocabulary too
LATIN = "\u024f"
KNOWN_WORDS = 400_000  # new words after which a process forgets those that it has not met since as many before
LONG_WORD = 64  # bytes; longer words are not remembered

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of whole texts as little-endian 32-bit numbers, from a lower-case vocabulary that never joins across white space.

    Each different word is tokenized once, as long as it keeps occurring.  ASCII letters are lowered before the words are told
    apart, unless the text holds the beginning of a special token, where case counts.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.letters = dict(enumerate(byte_letters()))

    def _learn(self, words: list[bytes]) -> None:
        simple, other, ids, tokenize = [], [], [], self.tokenizer.model.tokenize
        for word in words:
            # lower-case Latin letters stay one piece, whose bytes the model knows by their letters
            if word.isalpha() and word.islower():
                simple.append(word)
                ids.append([token.id for token in tokenize(word.decode())])
            elif (text := word.decode()).isalpha() and max(text) <= LATIN and text.islower():
                simple.append(word)
                ids.append([token.id for token in tokenize(word.decode("latin-1").translate(self.letters))])
            else:
                other.append(text)
        ids += [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        flat, at = np.fromiter(chain.from_iterable(ids), "<u4").tobytes(), 0
        for word, each in zip(chain(simple, map(str.encode, other)), ids):
            end = at + 4 * len(each)
            self.known[word] = flat[at:end]
            at = end

    def of_all(self, texts: list[str]) -> list[bytes]:
        """The ids of every text; what is new in any of them is learned together."""
        split = []
        for data in map(str.encode, texts):
            split.append(data.split() if b"<|" in data else SIGNS.sub(rb" \g<0>", data.lower()).split())
        if len(self.known) > KNOWN_WORDS:
            self.known, self.earlier = {}, self.known
        new = set().union(*split).difference(self.known)
        met = new.intersection(self.earlier)
        self.known.update(zip(met, map(self.earlier.__getitem__, met)))
        self._learn(list(new - met))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return ids

    def of(self, text: str) -> bytes:
        return self.of_all([text])[0]


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The words that this process knows already; the tasks that it runs one after another share them."""
    return WordIds(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end: int) -> DataFrame:
    """Every document's ids with ``end`` after them, cut into pieces of ``capacity`` ids; the last may be shorter."""
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    last, width = np.array([end], "<u4").tobytes(), 4 * capacity

    def cut(batches):
        words = word_ids(content)
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.of_all(batch.column(1).fill_null("").to_pylist())):
                ids += last
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


@dataclass
class Plan:
    """Blocks of places: ranks from ``rank`` on of pieces of ``length`` go into successive sequences, ``each`` to a sequence."""

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _filled(left: np.ndarray, capacity: int) -> dict[int, int]:
    """One sequence from the ``left`` pieces of each length (a length's number of pieces, changed here)."""
    chosen: dict[int, int] = {}
    lengths = np.flatnonzero(left)
    gap = capacity
    while len(lengths := lengths[: np.searchsorted(lengths, gap, "right")]):
        length = int(lengths[-1])
        chosen[length] = min(gap // length, int(left[length]))
        left[length] -= chosen[length]
        gap -= chosen[length] * length
        lengths = lengths[:-1]
    smallest = min(chosen)
    space = gap + smallest
    if gap and space >= 2:
        # of every length a, the longest b that fits beside it; a piece can't be taken twice
        have = np.flatnonzero(left[:space])
        longest = np.maximum.accumulate(np.where(left[: space + 1] > 0, np.arange(space + 1), 0))
        other = longest[space - have]
        alone = (other == have) & (left[have] < 2)
        other[alone] = longest[np.maximum(have[alone] - 1, 0)]
        fits = np.where(other > 0, have + other, 0)
        if len(fits) and fits.max() > smallest:
            a, b = int(have[fits.argmax()]), int(other[fits.argmax()])
            chosen[smallest] -= 1
            left[smallest] += 1
            for length in (a, b):
                chosen[length] = chosen.get(length, 0) + 1
                left[length] -= 1
    return {length: n for length, n in chosen.items() if n}


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Best-two-fit over the number of pieces of each length up to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    used, blocks, sequence = np.zeros_like(left), [], 0
    while left.any():
        chosen = _filled(left, capacity)
        more = min(int(left[length]) // n for length, n in chosen.items())  # times that the same sequence can follow
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            blocks.append((length, used[length], n, sequence, offset))
            used[length] += n * (more + 1)
            left[length] -= n * more
            offset += n * length
        sequence += more + 1
    return Plan(*np.array(sorted(blocks), np.int64).reshape(-1, 5).T)


def with_places(pieces: DataFrame, plan: Plan) -> DataFrame:
    """Add sequence_id and offset to pieces that have a length and a rank among those of their length."""
    names = pieces.columns

    def place(batches):
        starts = plan.rank + plan.length * (1 << 50)  # one sorted key of length and rank
        for batch in batches:
            length, rank = (batch.column(names.index(c)).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(starts, length * (1 << 50) + rank, "right") - 1
            turn, seat = np.divmod(rank - plan.rank[at], plan.each[at])
            columns = [*batch.columns, pa.array(plan.sequence[at] + turn), pa.array(plan.offset[at] + seat * length)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    fields = ", ".join(f"{n} {t}" for n, t in pieces.dtypes)
    return pieces.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a file of the tokenizers library whose tokens never span white space.  A document is its ids
    without added special tokens, then ``end``.  Only documents longer than a sequence are cut.  Returns a row for each piece: doc_id,
    piece (from 0), start (ids of the document before it), length, ids_crc32, sequence_id and offset.  Null and empty texts are a piece
    of one token.  Repeated rows are packed each; only doc_id and text are read.  An empty table gives no rows.
    """
    cut = token_pieces(docs, vocabulary, capacity, end).withColumn("part", F.spark_partition_id())
    pieces = stored(cut, "token-pieces")
    here = pieces.groupBy("part", "length").count()
    counts = dict(here.groupBy("length").agg(F.sum("count")).collect())  # at most one row for each length
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = here.select("part", "length", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("part", "length").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("place", place).join(starts, ["part", "length"]).withColumn("rank", F.col("earlier") + F.col("place"))
    placed = with_places(ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank"), plan_sequences(counts, capacity))
    return placed.drop("rank")

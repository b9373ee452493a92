"""Token counts of a byte-level BPE vocabulary, with merges applied to whole arrays of pre-tokens.

The pre-tokens of many texts stand one after another in flat arrays.  Each round finds every
pre-token's pair of lowest rank and merges all its occurrences at the same time, until no pair is left to
merge.  The number of tokens is the number of symbols that survive.  A very long pre-token would need a round for nearly
every rank, so its pairs wait in a heap instead.
"""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.llm.words import slices

# contractions, words, numbers, other signs, white space: the split that byte-level vocabularies are made with
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_PRE_TOKENS = 400_000  # counts a task remembers; it starts afresh beyond that
PIECE = 1 << 20  # characters of a text that are split at once
LONG = 2000  # bytes of a pre-token that is merged alone
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in such vocabularies: printable bytes for themselves, then 256 onwards."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@dataclass
class Merges:
    """Sorted keys of the mergeable pairs with their ranks and results, and the symbol of every byte."""

    size: int
    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    bytes: np.ndarray
    specials: list[str]

    @classmethod
    def read(cls, path: str) -> Merges:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, split, added = content["model"]["vocab"], content["pre_tokenizer"], content["added_tokens"]
        if split["type"] != "ByteLevel" or split["add_prefix_space"] or content["normalizer"] or any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([ids[a] * len(ids) + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        return cls(len(ids), keys[order], order, np.array([ids[a + b] for a, b in pairs], np.int64)[order],
                   np.array([ids[x] for x in byte_letters()], np.int64), [a["content"] for a in added])

    @cached_property
    def table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.results.tolist())))

    def count_long(self, piece: bytes) -> int:
        """The same as ``count`` for one piece, in time that hardly grows faster than its length."""
        symbol = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        n = left = len(symbol)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        found = self.table.get

        def pair(i: int) -> tuple[int, int] | None:
            return found(symbol[i] * self.size + symbol[after[i]])

        waiting = [(merge[0], i) for i in range(n - 1) if (merge := pair(i))]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            if symbol[i] is None or after[i] == n or (merge := pair(i)) is None or merge[0] != rank:
                continue  # one of its symbols has been merged since
            gone = after[i]
            symbol[i], symbol[gone], after[i] = merge[1], None, after[gone]
            left -= 1
            if after[i] < n:
                before[after[i]] = i
                if merge := pair(i):
                    heapq.heappush(waiting, (merge[0], i))
            if before[i] >= 0 and (merge := pair(before[i])):
                heapq.heappush(waiting, (merge[0], before[i]))
        return left

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols that each non-empty piece ends up with."""
        if long := [i for i, p in enumerate(pieces) if len(p) > LONG]:
            short = [i for i, p in enumerate(pieces) if len(p) <= LONG]
            counts = np.zeros(len(pieces), np.int64)
            counts[long] = [self.count_long(pieces[i]) for i in long]
            counts[short] = self.count([pieces[i] for i in short])
            return counts
        length = np.array([len(p) for p in pieces], np.int64)
        left = length.copy()
        symbol = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), length)
        while len(symbol):
            key = symbol[:-1] * self.size + symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.append(np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], NONE), NONE)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            hit = np.flatnonzero((rank == lowest) & (rank != NONE))
            # of overlapping pairs, as in "aaa", every other one from the left
            runs = np.flatnonzero(np.append(True, np.diff(hit) != 1)) if len(hit) else hit
            offset = np.arange(len(hit)) - np.repeat(runs, np.diff(np.append(runs, len(hit))))
            hit = hit[offset % 2 == 0]
            symbol[hit] = self.results[at[hit]]
            left -= np.bincount(owner[hit], minlength=len(left))
            stay = lowest != NONE
            stay[hit + 1] = False
            symbol, owner = symbol[stay], owner[stay]
        return left


def _pieces(text: str):
    """Parts of a long text, cut where a single space precedes a word, as a pre-token always begins there."""
    while len(text) > PIECE and (cut := re.compile(r"(?<=\S) (?=\S)").search(text, PIECE)):
        yield text[: cut.start()]
        text = text[cut.start() :]
    yield text


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers library, read where the query is
    built.  Its special tokens count as one where they occur in a text; none are added.  Returns doc_id,
    n_bytes, n_tokens and over_limit (more than ``limit`` tokens).  Null and empty texts have no tokens.  Only doc_id
    and text are read; repeated rows stay.
    """
    merges = Merges.read(vocabulary)

    def count(batches):
        split = regex.compile(PRE_TOKENS).findall
        special = re.compile("|".join(map(re.escape, sorted(merges.specials, key=len, reverse=True))) or "(?!)")
        known: dict[str, int] = {}

        def add(waiting, totals):
            """Count the pre-tokens not met before at once, then add up each row's."""
            if len(known) > KNOWN_PRE_TOKENS:
                known.clear()
            if new := [t for t in set().union(*(tokens for _, tokens in waiting)) if t not in known]:
                known.update(zip(new, merges.count([t.encode() for t in new]).tolist()))
            for row, tokens in waiting:
                totals[row] += sum(map(known.__getitem__, tokens))
            waiting.clear()

        for batch in (part for whole in batches for part in slices(whole)):
            texts, waiting, size = batch.column(1).fill_null("").to_pylist(), [], 0
            totals = [len(special.findall(text)) for text in texts]
            for row, text in enumerate(texts):
                for piece in (p for plain in special.split(text) for p in _pieces(plain)):
                    waiting.append((row, split(piece)))
                    size += len(piece)
                    if size > PIECE:
                        add(waiting, totals)
                        size = 0
            add(waiting, totals)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bytes_too = sized.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("key"), "text")
    counted = bytes_too.mapInArrow(count, "doc_id struct<doc_id: long, n_bytes: long>, n_tokens long")
    return counted.select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

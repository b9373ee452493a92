"""Benchmark items inside documents, found by greedy string tiling.

An item and a text are tiled: the longest run of words that both hold and that no tile covers yet becomes a tile, again
and again, down to ``TILE`` words.  The share of the item under tiles tells how much of it the text repeats, in
whatever order its passages stand.  Rolling (Karp-Rabin) hashes of ``TILE`` words give the seeds of all runs, so only
texts that share a seed with an item are tiled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.llm.words import shingles_of, slices, words_of

TILE = 5
BLOCK_BYTES = 16 << 20  # benchmark text that is held against all documents at once
FILTER = 1 << 22


def tiled_words(length_of_item: int, seeds: list[tuple[int, int]]) -> int:
    """Words of an item under non-overlapping tiles; ``seeds`` are the equal runs of TILE words (item, text place)."""
    lines = defaultdict(list)
    for a, b in seeds:
        lines[b - a].append(a)
    runs = []
    for shift, starts in lines.items():
        starts = np.sort(starts)
        for part in np.split(starts, np.flatnonzero(np.diff(starts) != 1) + 1):
            runs.append((-(len(part) + TILE - 1), int(part[0]), int(part[0] + shift)))
    heapq.heapify(runs)
    free = np.ones(length_of_item, bool)
    used: set[int] = set()
    covered = 0
    while runs:
        length, a, b = heapq.heappop(runs)
        open_words = [k for k in range(-length) if free[a + k] and b + k not in used]
        if len(open_words) == -length:
            free[a : a - length] = False
            used.update(range(b, b - length))
            covered -= length
            continue
        cuts = np.flatnonzero(np.diff(open_words) != 1) + 1  # what earlier tiles left of this run
        for part in np.split(np.array(open_words, int), cuts):
            if len(part) >= TILE:
                heapq.heappush(runs, (-len(part), a + int(part[0]), b + int(part[0])))
    return covered


class _Benchmark:
    """Word codes of a block of items, and the places of their seeds by hash."""

    def __init__(self, rows: pa.Table):
        texts = rows["text"].combine_chunks()
        self.ids = rows["item_id"].to_pylist()
        self.words = words_of(texts)
        codes, first = shingles_of(self.words, TILE)
        item = np.repeat(np.arange(len(self.ids)), np.diff(first))
        whole = np.diff(self.words.first)[item] >= TILE
        place = np.arange(len(codes)) - first[item]
        order = np.argsort(codes[whole], kind="stable")
        self.codes, self.item, self.place = (x[whole][order] for x in (codes, item, place))
        self.filter = np.zeros(FILTER, bool)
        self.filter[self.codes % np.uint64(FILTER)] = True

    def seeds(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For hashes of a text: where each occurs (its position there, its position in this index)."""
        at = np.flatnonzero(self.filter[codes % np.uint64(FILTER)])
        low, high = (np.searchsorted(self.codes, codes[at], side) for side in ("left", "right"))
        count = high - low
        return np.repeat(at, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def _blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The benchmark in parts of about BLOCK_BYTES of text, however large it is."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()


def contaminated(docs: DataFrame, items: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Documents that repeat at least ``coverage`` of a benchmark item's words.

    Returns doc_id, item_id, item_words, covered_words and coverage, one row for each such pair.  Words are
    runs of other than ASCII white space with A-Z as a-z.  Items of fewer than TILE words, null and empty texts match nothing.
    Of repeated ids the row with the highest coverage counts.  Only doc_id, item_id and text are read.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, item_words long, covered_words long, coverage double"
    found = None
    for rows in _blocks(items):
        index = texts.sparkSession.sparkContext.broadcast(rows)
        matches = texts.mapInArrow(_matcher(index, coverage), schema)
        found = matches if found is None else found.union(matches)
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("coverage"), F.desc("item_words"))
    return found.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")


def _matcher(rows, coverage: float):
    def match(batches):
        index = _Benchmark(rows.value)
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column(1))
            codes, first = shingles_of(words, TILE)
            at, seed = index.seeds(codes)
            row = np.searchsorted(first, at, "right") - 1
            pairs = defaultdict(list)
            for r, i, a, b in zip(row.tolist(), index.item[seed].tolist(), index.place[seed].tolist(), (at - first[row]).tolist()):
                pairs[r, i].append((a, b))
            found = []
            for (r, i), seeds in pairs.items():
                size = int(index.words.first[i + 1] - index.words.first[i])
                if len({a for a, _ in seeds}) * TILE < coverage * size:
                    continue  # even apart from each other these seeds cover too little
                covered = tiled_words(size, seeds)
                if covered >= coverage * size:
                    found.append((batch.column(0)[r].as_py(), index.ids[i], size, covered, covered / size))
            columns = list(zip(*found)) or [()] * 5
            types = [pa.int64()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "item_id", "item_words", "covered_words", "coverage"])

    return match

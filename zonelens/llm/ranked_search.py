"""Best documents for every item of a query set, found in trees of documents with shared term prefixes.

Documents are restricted to the terms that some item asks for, with the commonest term first.  Sorted, these vectors form a tree
whose branches share their first terms.  Every node knows the highest frequency of each term below it and the smallest length
factor, so no document below can score more than these two allow.  Each item goes depth-first into the most promising branch and skips
branches that can't reach its best documents so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.llm.words import slices, words_of
from zonelens.session import stored

LEAF = 128  # documents that are scored at once
TREE_TERMS = 2_000_000  # terms of the documents in one tree
BLOCK_TERMS = 2_000_000  # terms of the items that are searched in one pass over the documents
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items with the hashes of their terms, in blocks of bounded size."""
    block, size, ids, codes = [], 0, None, None
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    for row in texts.orderBy("item_id").toLocalIterator():
        terms = np.unique(words_of(pa.array([row.text]), SEPARATORS).code)
        if block and row.item_id == block[-1][0]:
            block[-1] = (row.item_id, np.union1d(block[-1][1], terms))
        else:
            if size > BLOCK_TERMS:
                yield block
                block, size = [], 0
            block.append((row.item_id, terms))
        size += len(terms)
    if block:
        yield block


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Documents with terms: doc_id, size (all terms with repeats), and the places and frequencies of those in the sorted ``vocabulary``."""

    def count(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column(1), SEPARATORS)
            size = np.diff(words.first)
            at = np.minimum(np.searchsorted(vocabulary, words.code), len(vocabulary) - 1)
            asked = vocabulary[at] == words.code
            key, times = np.unique(words.row[asked] * len(vocabulary) + at[asked], return_counts=True)
            row, term = np.divmod(key, len(vocabulary))
            first = pa.array(np.searchsorted(row, np.arange(len(size) + 1)).astype(np.int32))
            lists = (pa.ListArray.from_arrays(first, pa.array(x.astype(np.int32))) for x in (term, times))
            found = pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), *lists], ["doc_id", "size", "terms", "times"])
            yield found.filter(pa.array(size > 0))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, size long, terms array<int>, times array<int>")


class DocumentTree:
    """A tree over documents given as their ids, length factors, number of terms, and flat terms (commonest first) and frequencies."""

    def __init__(self, doc_id, factor, length, term, times, terms: int):
        first = np.append(0, np.cumsum(length))
        text = (term + 1).astype(">u4").tobytes()
        order = np.array(sorted(range(len(length)), key=[text[4 * a : 4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())].__getitem__), np.int64)
        self.doc_id, self.factor, length = doc_id[order], factor[order], length[order]
        self.first = np.append(0, np.cumsum(length))
        place = np.arange(len(term)) - np.repeat(self.first[:-1], length)
        moved = np.repeat(first[order], length) + place
        self.term, self.times, self.terms = term[moved], times[moved], terms
        self.gain = gain(self.times, np.repeat(self.factor, length))
        # terms that each document shares with the one before it, from the first on
        before = np.append(0, length[:-1])
        other = np.repeat(np.append(0, self.first[:-2]), length) + place
        same = (place < np.repeat(before, length)) & (self.term == self.term[np.minimum(other, len(term) - 1)])
        shared = np.minimum.reduceat(np.where(same, np.repeat(length, length), place), self.first[:-1])
        self.low, self.high, self.children, parent = [0], [len(length)], [[]], [-1]
        waiting = [0]
        while waiting:
            node = waiting.pop()
            for low, high in self._branches(self.low[node], self.high[node], shared):
                self.children[node].append(len(self.low))
                waiting.append(len(self.low))
                self.low.append(low)
                self.high.append(high)
                self.children.append([])
                parent.append(node)
        self.children = [np.array(c, np.int64) for c in self.children]
        self._set_bounds(parent)

    @staticmethod
    def _branches(low: int, high: int, shared: np.ndarray) -> list[tuple[int, int]]:
        """The subtrees below a node, with neighbouring small ones taken together; none below a leaf.

        A subtree with nearly all documents of the node is followed until enough of them branch off.
        """
        if high - low <= LEAF:
            return []
        left, right, inner = [low], [high], (low, high)
        while True:
            a, b = inner
            inside = shared[a + 1 : b]
            cuts = [a, *(np.flatnonzero(inside == inside.min()) + a + 1).tolist(), b]
            widest = int(np.argmax(np.diff(cuts)))
            inner = cuts[widest], cuts[widest + 1]
            left += cuts[1 : widest + 1]
            right = cuts[widest + 1 : -1] + right
            if inner[1] - inner[0] <= max(LEAF, high - low - LEAF):
                break
        cuts, branches = left + right, []
        for a, b in zip(cuts, cuts[1:]):
            if branches and b - branches[-1][0] <= LEAF:
                branches[-1] = (branches[-1][0], b)
            elif b > a:
                branches.append((a, b))
        return branches

    def _set_bounds(self, parent: list[int]) -> None:
        """For every node the smallest factor and, under sorted keys of node and term, the highest frequencies."""
        self.least = np.full(len(parent), np.iinfo(np.int64).max)
        keys, highest = [], []
        below: dict[int, list] = {}
        for node in range(len(parent) - 1, -1, -1):  # children come after their parent
            if len(self.children[node]):
                term, times = (np.concatenate(x) for x in zip(*below.pop(node)))
            else:
                part = slice(self.first[self.low[node]], self.first[self.high[node]])
                term, times = self.term[part], self.times[part]
                self.least[node] = self.factor[self.low[node] : self.high[node]].min()
            order = np.argsort(term, kind="stable")
            term, times = term[order], times[order]
            start = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
            term, times = term[start], np.maximum.reduceat(times, start)
            keys.append(term + node * self.terms)
            highest.append(times)
            if node:
                below.setdefault(parent[node], []).append((term, times))
                self.least[parent[node]] = min(self.least[parent[node]], self.least[node])
        self.keys, self.highest = np.concatenate(keys[::-1]), np.concatenate(highest[::-1])

    def bounds(self, nodes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The highest score that a document below each node could have."""
        key = nodes[:, None] * self.terms + terms
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        times = np.where(self.keys[at] == key, self.highest[at], 0)
        return gain(times, self.least[nodes][:, None]) @ weights

    def search(self, terms: np.ndarray, weights: np.ndarray, table: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Bring the ``k`` best (score, -doc_id) up to date; ``table`` holds each term's weight for this item."""
        waiting = [(np.iinfo(np.int64).max, 0)]
        while waiting:
            bound, node = waiting.pop()
            if bound == 0 or len(best) == k and bound < best[0][0]:
                continue
            if len(self.children[node]):
                bounds = self.bounds(self.children[node], terms, weights)
                order = np.argsort(bounds)
                waiting += zip(bounds[order].tolist(), self.children[node][order].tolist())
                continue
            low, high = self.low[node], self.high[node]
            part = slice(self.first[low], self.first[high])
            scores = np.add.reduceat(table[self.term[part]] * self.gain[part], self.first[low:high] - self.first[low])
            for at in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                found = int(scores[at]), -int(self.doc_id[low + at])
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def gain(times: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a score: it grows with its frequency and shrinks with the document's length factor."""
    times = times.astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * factor)


def _trees(batches, ranks: np.ndarray, documents: int, total: int) -> Iterator[DocumentTree]:
    """Trees over the vectors of successive batches, each of bounded size."""
    waiting, size = [], 0

    def grown():
        doc_id, length, terms, times, count = (np.concatenate(x) for x in zip(*waiting))
        row = np.repeat(np.arange(len(count)), count)
        order = np.lexsort((ranks[terms], row))
        factor = np.array([10 + 90 * n * documents // total for n in length.tolist()], np.int64)
        return DocumentTree(doc_id, factor, count, ranks[terms][order], times[order], len(ranks))

    for batch in batches:
        batch = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch.column(2)), 0))
        at = 0
        while at < len(batch):
            count = pa.compute.list_value_length(batch.column(2).slice(at)).to_numpy()
            rows = max(1, int(np.searchsorted(np.cumsum(count), TREE_TERMS - size, "right")))
            part = batch.slice(at, rows)
            terms, times = (part.column(c).flatten().to_numpy() for c in (2, 3))
            waiting.append((part.column(0).to_numpy(), part.column(1).to_numpy(), terms, times, count[:rows]))
            at, size = at + rows, size + len(terms)
            if size >= TREE_TERMS or at < len(batch):
                yield grown()
                waiting, size = [], 0
    if waiting:
        yield grown()


def _best_of_block(docs: DataFrame, items: list[tuple[int, np.ndarray]], k: int) -> DataFrame | None:
    vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
    if not len(vocabulary):
        return None
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    documents, total = vectors.agg(F.count("*"), F.sum("size")).first()
    if not documents:
        return None
    held = np.zeros(len(vocabulary), np.int64)  # documents that hold each term
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = n
    ranks = np.empty(len(held), np.int64)
    ranks[np.argsort(-held, kind="stable")] = np.arange(len(held))
    weights = np.empty(len(held), np.int64)
    weights[ranks] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()]
    asked = [(item, ranks[np.searchsorted(vocabulary, terms)]) for item, terms in items]

    def search(batches):
        best = [[] for _ in asked]
        table = np.zeros(len(weights), np.int64)
        for tree in _trees(batches, ranks, documents, total):
            for (_, terms), found in zip(asked, best):
                if len(terms):
                    table[terms] = weights[terms]
                    tree.search(terms, weights[terms], table, found, k)
                    table[terms] = 0
        rows = [(item, -doc_id, score) for (item, _), found in zip(asked, best) for score, doc_id in found]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for every item: item_id, rank (from 1), doc_id and score.

    A term is a run of ASCII letters and digits and of any other characters beyond ASCII; A-Z count as a-z.  Rare terms weigh more,
    and so do repeated ones in short documents.  Equal scores are ranked by doc_id; documents without a common term don't count.
    Null texts have no terms.  Rows with one item_id are one item with the terms of all of them.  Repeated rows of a document
    are ranked each.  Terms are compared by 64-bit hashes.  Items are taken in blocks of bounded size,
    and each block reads the documents once.
    """
    found = [f for block in item_blocks(items) if (f := _best_of_block(docs, block, k)) is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

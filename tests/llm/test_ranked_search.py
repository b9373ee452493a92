import math
import random
import re

from zonelens.llm import ranked_search
from zonelens.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute_force(docs, items, k=10):
    counted = [(i, terms_of(t)) for i, t in docs]
    counted = [(i, t) for i, t in counted if t]
    n, total = len(counted), sum(len(t) for _, t in counted)
    found = []
    for item in dict(items):
        asked = {t for i, text in items if i == item for t in terms_of(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in words for _, words in counted) + 1))) for t in asked}
        scores = []
        for i, words in counted:
            m = 10 + 90 * len(words) * n // total
            scores.append((-sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m)) for t in asked), i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(found, key=str)


def corpus(seed, n, words=400):
    rng = random.Random(seed)
    return [" ".join(f"w{min(int(rng.paretovariate(0.7)), words)}" for _ in range(rng.randrange(1, 80))) for _ in range(n)]


def search(spark, docs, items, k=10):
    table = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in best_documents(docs, table, k).collect()), key=str)


def test_matches_scoring_every_document(spark, documents, monkeypatch):
    texts = corpus(1, 700)
    texts += [texts[5]] * 300 + [None, "", "-- !", "É é W1 w1_w2", "w399 " * 5000, texts[5] + " w77"]
    items = list(enumerate([*corpus(2, 12), "w399 w5", "É", "nothing-here", "", None, "W1!w2"])) + [(3, "w200 w201"), (3, "w200 w201")]
    docs = list(enumerate(texts))
    want = brute_force(docs, items)
    assert search(spark, documents(docs), items) == want
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 30)
    assert search(spark, documents(docs), items) == want


def test_repeated_rows_and_empty_tables(spark, documents):
    docs = documents(["a b", "a c c"])
    assert [r[1:3] for r in search(spark, docs.union(docs), [(7, "c")])] == [(1, 1), (2, 1)]
    assert search(spark, docs.limit(0), [(7, "c")]) == [] and search(spark, docs, []) == []


def test_a_long_chain_of_copies_keeps_the_tree_small():
    import numpy as np
    lengths = np.arange(1, 1001)
    term = np.concatenate([np.arange(n) for n in lengths])
    tree = ranked_search.DocumentTree(np.arange(1000), np.full(1000, 10), lengths, term, np.ones(len(term), np.int64), 1000)
    assert len(tree.low) < 50 and sum(h - l for l, h, c in zip(tree.low, tree.high, tree.children) if not len(c)) == 1000

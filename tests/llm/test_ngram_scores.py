import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from zonelens.llm.ngram_scores import packed, score_documents, unpacked


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w] + [None]


def test_counts_and_base_score(documents):
    texts = ["A b  a\tc", "b É é", None, "", "new words", "a", "x " * 3000, "a b a c"]
    docs = documents(texts, source=["s"] * 8).withColumn("held_out", F.lit("clash"))
    rows = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") == 4).collect()}
    count = Counter(w for i, t in enumerate(texts) if i != 4 for w in tokens(t))
    n, v = sum(count.values()), len(count)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(count[w] > 0 for w in own), n)
        assert math.isclose(rows[i].base_score, sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert rows[i].held_out == (i == 4) and rows[i].score < 0


def test_word_order_helps_on_held_out_text(documents):
    draw = random.Random(1)
    follow = {f"w{k}": [f"w{draw.randrange(200)}" for _ in range(3)] for k in range(200)}
    texts = []
    for _ in range(300):
        words = ["w0"]
        while len(words) < 80:
            words.append(draw.choice(follow[words[-1]]))
        texts.append(" ".join(words))
    rows = score_documents(documents(texts), F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > 0.5 * rows[1]


def test_weights_are_learned_on_few_documents(documents):
    texts = ["a b c d " * 50, "b c d a " * 40, "c d a b " * 30]
    rows = score_documents(documents(texts + ["a b c d " * 20, "d " * 500]), F.col("doc_id") > 2).collect()
    score = {r.doc_id: r.score / r.n_tokens for r in rows}
    assert all(score[i] > -0.1 for i in range(4))  # equal weights would give less than -0.3
    train = score_documents(documents(texts), F.lit(False)).collect()
    assert all(math.isclose(r.score / r.n_tokens, score[r.doc_id], rel_tol=1e-9) for r in train)  # held-out texts teach nothing


def test_empty_table(documents):
    assert score_documents(documents([]), F.lit(False)).count() == 0


def test_packed_counts_are_small():
    counts = np.random.default_rng(1).geometric(0.6, 50_000)
    assert np.array_equal(unpacked(packed(counts), np.int64), counts) and len(packed(counts)) < len(counts) / 2
    assert len(unpacked(packed(counts[:0]), np.int64)) == 0

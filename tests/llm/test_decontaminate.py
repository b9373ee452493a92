import random
import re

from zonelens.llm.decontaminate import contaminated


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def tiled(item, text, least=5):
    """Greedy string tiling as it is stated: look at every pair of places for the longest free match."""
    free, used, covered = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                k = 0
                while a + k < len(item) and b + k < len(text) and item[a + k] == text[b + k] and free[a + k] and used[b + k]:
                    k += 1
                best = max(best, (k, -a, -b))
        size, a, b = best[0], -best[1], -best[2]
        if size < least:
            return covered
        free[a : a + size], used[b : b + size] = [False] * size, [False] * size
        covered += size


def test_equals_the_plain_method(spark, documents):
    draw = random.Random(4)
    items = [" ".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 40))) for _ in range(12)]
    texts = []
    for _ in range(60):
        source = words(draw.choice(items))
        cut = draw.randint(0, len(source))
        parts = [source[cut:], draw.choices("abcdxyz", k=draw.randint(0, 9)), source[: draw.randint(0, cut)]]
        texts.append(" ".join(w for p in parts for w in p).upper())
    texts += [None, "", "a " * 4000]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "a a a a a a"), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.covered_words for r in contaminated(documents(texts), benchmark, 0.5).collect()}
    expected = {}
    for i, item in [*enumerate(items), (52, "a a a a a a")]:
        for d, text in enumerate(texts):
            covered = tiled(words(item), words(text)[:60])
            if covered and covered >= 0.5 * len(words(item)):
                expected[d, i] = covered
    assert found == expected and len(found) > 30


def test_repeated_rows_and_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f")], "item_id long, text string")
    docs = documents([(1, "x a b c d e f"), (1, "x a b c d e f"), (None, "a b c d e f")]).withColumnRenamed("source", "item_id")
    assert [tuple(r) for r in contaminated(docs, benchmark).collect()] == [(1, 1, 6, 6, 1.0)]
    assert contaminated(documents([]), benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0

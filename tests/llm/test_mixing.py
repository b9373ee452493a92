from collections import Counter

from pyspark.sql import functions as F

from zonelens.llm.mixing import BLOCK_BYTES, period_order, phases, with_places


def test_less_than_one_block_from_the_weights():
    for weights in ({"a": 5, "b": 3, "c": 1}, {"a": 1}, {"a": 333, "b": 333, "c": 333, "d": 1}, {f"s{k}": k * k + 1 for k in range(25)}):
        total, order, seen = sum(weights.values()), {}, Counter()
        for source, places in period_order(weights).items():
            order.update(dict.fromkeys(places, source))
        assert sorted(order) == list(range(total))
        for place in range(total):
            seen[order[place]] += 1
            assert all(abs(seen[s] * total - w * (place + 1)) < total for s, w in weights.items())


def test_phases_place_every_block_once():
    weights, blocks = {"a": 2, "b": 5, "c": 1, "d": 3}, {"a": 40, "b": 17, "c": 9, "d": 0}
    taken = {}
    for source, first, end, start, period, places in phases(weights, blocks):
        for k in range(end - first):
            taken[start + k // len(places) * period + places[k % len(places)]] = source, first + k
    assert sorted(taken) == list(range(66)) and len(set(taken.values())) == 66


def test_every_row_gets_a_place(documents):
    sources = ["a"] * 300 + ["b"] * 100 + [None] * 20 + ["", "long"]
    texts = ["x" * (k * 37 % 5000) for k in range(417)] + [None, "", None, "y", "z" * (5 * BLOCK_BYTES)]
    docs = documents(texts, source=sources, lang=["x"] * 422).withColumnRenamed("lang", "block")
    docs = docs.union(docs.limit(1))
    rows = with_places(docs, {"a": 3, "b": 1, None: 1}).orderBy("place", "offset").collect()
    assert len(rows) == 423 and all(r.block == r.offset // BLOCK_BYTES for r in rows)
    assert len({(r.source, r.block) for r in rows}) == len({r.place for r in rows})
    assert with_places(documents([])).agg(F.count("place")).first()[0] == 0

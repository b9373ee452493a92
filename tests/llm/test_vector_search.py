import math
import random

from pyspark.sql import functions as F

from zonelens.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k, asks):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if i is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if asks(i)):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:k]
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)}
    return out


def test_equals_brute_force(spark):
    draw = random.Random(6)
    centres = [[draw.gauss(0, 2) for _ in range(6)] for _ in range(9)]
    # eighths and sixteenths are exact as 32-bit floats
    rows = [(i, [round(16 * (c + draw.gauss(0, 0.3))) / 16 for c in draw.choice(centres)]) for i in range(3000)]
    rows += [(4000 + i, [1.5] * 6) for i in range(400)]
    rows += [(5000, None), (5020, []), (5040, [1.0, None] * 3), (5060, [float("nan")] * 6), (5080, [float("inf")] * 6), (5100, [1.0]), (None, [1.0] * 6), (5120, [0.0] * 6)]
    found = top_inner_products(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == brute(rows, 20, lambda i: i % 20 == 0)


def test_few_vectors(spark):
    rows = [(0, [1.0] * 6), (20, [2.0] * 6), (1, [1.0] * 6)]
    found = top_inner_products(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == brute(rows, 20, lambda i: i % 20 == 0)
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0

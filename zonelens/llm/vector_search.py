"""Exact search for the largest inner products with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it.  The vectors around a pivot form annuli, kept in
blocks.  A query first searches the annuli of its own pivot, which gives it a score to beat.  By the triangle inequality no
vector of an annulus is nearer to a query than their distances from the pivot differ, and together with the norms
that bounds its inner products.  Annuli whose bound is below the score to beat are never read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelens.session import stored

PIVOTS = 48
RINGS = 12  # annuli around a pivot
SAMPLE = 4000  # vectors from which pivots and the annuli's borders are taken
BLOCK = 2048  # vectors of an annulus, and
QUERIES = 256  # queries that are compared at once


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of whole-number vectors: in floating point only where no sum can be rounded."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if largest < 2**53 else left @ right.T


def best_scores(queries: dict, block: dict, k: int) -> list[tuple[int, int, int]]:
    """For each query its ``k`` best (query, vector, score) in a block that reach its score to beat; itself excluded."""
    found, ids = [], block["ids"]
    for query, least, scores in zip(queries["ids"], queries["least"], inner_products(queries["vectors"], block["vectors"])):
        able = np.flatnonzero((scores >= least) & (ids != query))
        if len(able) > k:
            able = able[scores[able] >= np.partition(scores[able], -k)[-k]]
        able = able[np.lexsort((ids[able], -scores[able]))][:k]
        found += zip([int(query)] * len(able), ids[able].tolist(), scores[able].tolist())
    return found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's ``k`` largest inner products with all other vectors, ties to the smaller vec_id.

    Components x become floor(scale * x), and scores are exact whole numbers.  ``is_query`` picks the queries by the
    columns vec_id and embedding.  Vectors that are null, hold null or non-finite components or differ from the usual number of
    components take no part, nor do rows with a null vec_id.  Returns query_id, rank, vec_id and score.
    """
    sound = "vec_id is not null and embedding is not null and size(embedding) > 0 and forall(embedding, x -> coalesce(abs(double(x)) < double('Infinity') and not isnan(x), false))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(sound).select(
        "vec_id", whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual[0] if usual else 1
    rows = rows.where(F.size("vector") == width)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    points = np.unique(_matrix(sample, width), axis=0).astype(float) if len(sample) else np.zeros((1, width))
    pivots = np.random.default_rng(0).permutation(points)[:PIVOTS]
    distances = lambda x: np.sqrt(np.maximum(0, (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T))
    borders = np.quantile(distances(points).min(axis=1), np.arange(1, RINGS) / RINGS)

    def place(batches):
        for batch in batches:
            x = _matrix(batch.column(1), width).astype(float)
            away = distances(x)
            cell = away.argmin(axis=1)
            own = away[np.arange(len(x)), cell]
            columns = [cell.astype(np.int64), np.searchsorted(borders, own), own, np.sqrt((x * x).sum(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], ["vec_id", "vector", "asks", "cell", "ring", "away", "norm"])

    placed = stored(rows.mapInArrow(place, "vec_id long, vector array<long>, asks boolean, cell long, ring long, away double, norm double"), "vectors")
    sizes = placed.groupBy("cell", "ring").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = placed.join(F.broadcast(sizes), ["cell", "ring"]).groupBy(
        "cell", "ring", F.pmod(F.xxhash64("vec_id"), "parts").alias("part")).agg(
        F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("vector")).alias("vectors"),
        F.min("away").alias("low"), F.max("away").alias("high"), F.max("norm").alias("longest"))
    blocks = stored(blocks, "annuli")

    def pack(key, table):
        x = _matrix(table["vector"].combine_chunks(), width)
        away = distances(x.astype(float))
        least = table["least"].to_numpy()
        row = {"home": key[0].as_py(), "asking": table["vec_id"].to_pylist(), "least": least.tolist(), "asked": x.ravel().tolist(),
               "near": away.min(axis=0).tolist(), "far": away.max(axis=0).tolist(), "norm": float(np.sqrt((x.astype(float) ** 2).sum(axis=1)).max()), "bar": int(least.min())}
        return pa.Table.from_pylist([row])

    def packed(queries):
        counts = queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).alias("parts"))
        return queries.join(F.broadcast(counts), "cell").groupBy("cell", F.pmod(F.xxhash64("vec_id", F.lit(1)), "parts")).applyInArrow(
            pack, "home long, asking array<long>, least array<long>, asked array<long>, near array<double>, far array<double>, norm double, bar long")

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].values.to_numpy()
                found = best_scores({"ids": get("asking"), "least": get("least"), "vectors": get("asked").reshape(-1, width)},
                                    {"ids": get("ids"), "vectors": get("vectors").reshape(-1, width)}, k)
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

    def searched(pairs):
        return pairs.select("asking", "least", "asked", "ids", "vectors").mapInArrow(search, "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    nothing = F.lit(-(2**63)).cast("long")
    queries = placed.where("asks").select("vec_id", "vector", "cell")
    at_home = stored(best(searched(packed(queries.withColumn("least", nothing)).join(blocks, F.col("home") == F.col("cell")))), "home-scores")
    bars = at_home.where(F.col("rank") == k).select("query_id", F.col("score").alias("bar"))
    ready = packed(queries.join(bars, F.col("vec_id") == F.col("query_id"), "left").withColumn("least", F.coalesce("bar", nothing)))

    def reaches(low: Column, high: Column, longest: Column, cell: Column) -> Column:
        """Whether vectors at these distances from a pivot can beat the lowest score that some query of a pack has."""
        gap = F.greatest(F.lit(0.0), F.get("near", cell.cast("int")) - high, low - F.get("far", cell.cast("int")))
        both = F.col("norm") ** 2 + longest**2
        bound = (both - gap**2) / 2 + 1e-6 * (1 + both)
        return F.least(bound, F.col("norm") * longest * (1 + 1e-9) + 1e-6) >= F.col("bar")

    # one row for each of at most PIVOTS x RINGS annuli; the packs that need one are then joined to its blocks
    annuli = blocks.groupBy("cell", "ring").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("longest").alias("longest"), F.max("part").alias("last"))
    annuli = annuli.agg(F.collect_list(F.struct("cell", "ring", "low", "high", "longest", "last")).alias("annuli")).scalar()
    needed = F.filter("annuli", lambda a: (a["cell"] != F.col("home")) & reaches(a["low"], a["high"], a["longest"], a["cell"]))
    wanted = ready.withColumn("annuli", annuli).withColumn("annulus", F.explode(needed)).drop("annuli")
    wanted = wanted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("annulus.last")))).withColumns(
        {"cell": F.col("annulus.cell"), "ring": F.col("annulus.ring")})
    elsewhere = wanted.join(blocks, ["cell", "ring", "part"]).where(reaches(F.col("low"), F.col("high"), F.col("longest"), F.col("cell")))
    return best(at_home.drop("rank").union(searched(elsewhere))).select("query_id", "rank", "vec_id", "score")

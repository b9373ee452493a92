"""Clusters of neighbouring zones: local Moran's I over shared borders, tested against chance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.numeric import ratio
from zonelens.operators.spatial import ZoneIndex, choose_cell_size, hits_expr, with_candidates, zone_parts
from zonelens.session import stored

DRAWS = 40_000  # random neighbourhoods for each zone: a standard error of at most 0.0025


def distinct_shapes(features: DataFrame) -> DataFrame:
    """Features with a geometry; of those with equal coordinates the first."""
    first = features.where("geometry is not null").groupBy("geometry.coordinates").agg(F.min("feature_pos").alias("feature_pos"))
    return features.join(first, "feature_pos", "left_semi")


def _shared_stretch(e: Column, f: Column) -> Column:
    """Two edges lie on one line and have more than a point in common."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]

    def along(x, y):
        return (x - e["x1"]) * dx + (y - e["y1"]) * dy

    def off(x, y):
        return dx * (y - e["y1"]) - (x - e["x1"]) * dy

    a, b = along(f["x1"], f["y1"]), along(f["x2"], f["y2"])
    return (off(f["x1"], f["y1"]) == 0) & (off(f["x2"], f["y2"]) == 0) & (F.least(a, b) < dx * dx + dy * dy) & (F.greatest(a, b) > 0) & (a != b)


def shared_borders(features: DataFrame) -> DataFrame:
    """Pairs of features (a, b), in both directions, whose boundaries share a stretch longer than a point.

    Edges meet in the grid cells that they cross, so only nearby ones are compared.
    """
    parts = zone_parts(features)
    size = choose_cell_size(parts)
    edges = parts.select("feature_pos", F.explode("edges").alias("e")).where("e.x1 != e.x2 or e.y1 != e.y2")
    for c in "xy":
        low, high = F.least(f"e.{c}1", f"e.{c}2"), F.greatest(f"e.{c}1", f"e.{c}2")
        edges = edges.withColumn(f"c{c}", F.explode(F.sequence(F.floor(low / size), F.floor(high / size))))
    edges = stored(edges, "borders")
    other = edges.select(F.col("feature_pos").alias("b"), F.col("e").alias("f"), "cx", "cy")
    pairs = edges.join(other, ["cx", "cy"]).where((F.col("feature_pos") != F.col("b")) & _shared_stretch(F.col("e"), F.col("f")))
    return pairs.select(F.col("feature_pos").alias("a"), "b").distinct()


def random_subsets(rng: np.random.Generator, n: int, k: int, draws: int) -> np.ndarray:
    """``draws`` rows of ``k`` different numbers below ``n``, each subset as likely as any other."""
    if 2 * k > n:
        return np.argsort(rng.random((draws, n)), axis=1)[:, :k]
    chosen = np.empty((draws, k), np.int64)
    for j in range(k):
        pick = rng.integers(0, n - k + j + 1, draws)
        taken = (chosen[:, :j] == pick[:, None]).any(axis=1)
        chosen[:, j] = np.where(taken, n - k + j, pick)
    return chosen


def chance_of_sum(counts: np.ndarray, own: int, total: int, k: int, seed: int, draws: int = DRAWS) -> float:
    """The smaller chance that ``k`` of the ``counts``, without one of value ``own``, add up to at least or at most ``total``."""
    others = np.delete(counts, int(np.flatnonzero(counts == own)[0]))
    rng, more, less = np.random.default_rng(seed), 0, 0
    for _ in range(10):
        sums = others[random_subsets(rng, len(others), k, draws // 10)].sum(axis=1)
        more, less = more + int((sums >= total).sum()), less + int((sums <= total).sum())
    return min(more, less) / (draws // 10 * 10)


def zone_clusters(incidents: DataFrame, features: DataFrame, lon: str = "acci_y", lat: str = "acci_x") -> DataFrame:
    """Zones with their neighbours' number and whether they form a cluster of many or few incidents.

    Returns feature_pos, community, incident_count (strictly inside), neighbours, local_i, pattern ('high' or 'low' for the zone, then
    for its neighbours' mean) and p_value, the chance of neighbours so extreme if the counts were dealt at random.  Zones of equal
    shape count once.  The last three are null for zones without neighbours and if all counts are equal; the pattern also for
    a count on the mean.  Each task gets one number per zone.
    """
    zones = distinct_shapes(features)
    hits = with_candidates(incidents.select(lon, lat), ZoneIndex.build(zones), lon, lat).select(F.explode(hits_expr(lon, lat)).alias("zone"))
    inside = hits.groupBy(F.col("zone.feature_pos").alias("feature_pos")).agg(F.count("*").alias("incident_count"))
    counts = stored(zones.select("feature_pos", F.try_element_at("properties", F.lit("CNAME_E")).alias("community")).join(
        inside, "feature_pos", "left").fillna(0, ["incident_count"]), "zone-counts")
    around = shared_borders(zones).join(counts.select(F.col("feature_pos").alias("b"), "incident_count"), "b").groupBy(
        F.col("a").alias("feature_pos")).agg(F.count("*").alias("neighbours"), F.sum("incident_count").alias("around"))
    values = np.array([r[0] for r in counts.select("incident_count").toLocalIterator()], np.int64)
    n, total = len(values), int(values.sum())
    variance = float(values.var()) if n else 0.0
    rows = counts.join(around, "feature_pos", "left").fillna(0, ["neighbours", "around"])

    @F.pandas_udf("double")
    def p_value(own: pd.Series, sums: pd.Series, k: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series([chance_of_sum(values, o, s, m, z) if m else None for o, s, m, z in zip(own, sums, k, seed)], dtype="float64")

    known = (F.col("neighbours") > 0) & F.lit(variance > 0)
    x, around_mean, mean = F.col("incident_count"), ratio("around", "neighbours"), total / max(1, n)
    sides = [F.when(a > b, "high").when(a < b, "low") for a, b in ((x * n, F.lit(total)), (F.col("around") * n, F.col("neighbours") * total))]
    spread = rows.repartition("feature_pos")
    return spread.select(
        "feature_pos", "community", "incident_count", "neighbours",
        F.when(known, (x - mean) * (around_mean - mean) / F.lit(variance or 1.0)).alias("local_i"),
        F.when(known, F.concat(sides[0], F.lit("-"), sides[1])).alias("pattern"),
        F.when(known, p_value("incident_count", "around", "neighbours", "feature_pos")).alias("p_value"))

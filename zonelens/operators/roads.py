"""Incidents matched to the road network: the nearest segment within a distance limit, and busy segments.

Every edge of a segment's path is entered in the grid cells that lie within the limit of it.  A point's own cell then holds
all edges that can be its nearest, so the search is an equi-join on the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions import geometry as G
from zonelens.functions.lambdas import let
from zonelens.functions.numeric import ratio
from zonelens.operators.spatial import DEFAULT_BROADCAST_BYTES

REACH = 1 / 512  # degrees within which an incident belongs to a road
SAME = 1e-12  # segments this much farther than the nearest one are as near


def usable_segments(segments: DataFrame) -> DataFrame:
    """Segments whose path has at least two points, all with both coordinates."""
    broken = F.exists("path", lambda p: p["lon"].isNull() | p["lat"].isNull())
    return segments.where((F.size("path") >= 2) & ~F.coalesce(broken, F.lit(True)))


def segment_grid(segments: DataFrame, reach: float = REACH) -> DataFrame:
    """One row per grid cell of ``reach`` degrees (_cx, _cy) with the edges within reach of it (_near)."""
    path = F.col("path")
    edges = segments.select("segment_id", F.explode(F.transform(F.sequence(F.lit(1), F.size(path) - 1), lambda i: F.struct(
        path[i - 1]["lon"].alias("x1"), path[i - 1]["lat"].alias("y1"), path[i]["lon"].alias("x2"), path[i]["lat"].alias("y2")))).alias("edge"))

    def across(a: str, b: str):
        low, high = F.least(a, b) - reach, F.greatest(a, b) + reach
        return F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach)))

    cells = edges.withColumn("_cx", across("edge.x1", "edge.x2")).withColumn("_cy", across("edge.y1", "edge.y2"))
    middle = G.segment_distance(F.col("edge"), (F.col("_cx") + 0.5) * reach, (F.col("_cy") + 0.5) * reach)
    return cells.where(middle <= 1.7072 * reach).groupBy("_cx", "_cy").agg(F.collect_list(F.struct("segment_id", "edge")).alias("_near"))


def nearest_segments(points: DataFrame, segments: DataFrame, lon: str = "acci_y", lat: str = "acci_x", reach: float = REACH,
                     max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The rows of ``points`` within ``reach`` degrees of a segment's path, with the nearest one's id as ``segment_id``.

    Of segments equally near the smallest id is taken.  Rows without a coordinate have no segment.
    """
    grid = segment_grid(usable_segments(segments), reach)
    edges = grid.agg(F.sum(F.size("_near"))).first()[0] or 0
    near = F.broadcast(grid) if 64 * edges <= max_broadcast_bytes else grid
    x, y = F.col(lon), F.col(lat)
    located = points.withColumns({"_px": F.floor(x / reach), "_py": F.floor(y / reach)})
    joined = located.join(near, (F.col("_px") == F.col("_cx")) & (F.col("_py") == F.col("_cy")))
    measured = F.transform("_near", lambda s: F.struct(G.segment_distance(s["edge"], x, y).alias("distance"), s["segment_id"].alias("id")))
    closest = let(F.filter(measured, lambda m: m["distance"] <= reach), lambda within: let(F.array_min(within)["distance"], lambda least: F.array_min(
        F.transform(F.filter(within, lambda m: m["distance"] < least + SAME), lambda m: m["id"]))))
    return joined.select(*points.columns, closest.alias("segment_id")).where("segment_id is not null")


def segment_hotspots(incidents: DataFrame, segments: DataFrame, times: float = 3.0, reach: float = REACH) -> DataFrame:
    """Incidents per road segment, and whether it has ``times`` the network's incidents per kilometre.

    Incidents at one spot are counted before the search, so a busy spot is one row.  Segments without a positive length
    have no rate and are never hot; the network's rate takes all others, those without incidents included.
    """
    spots = incidents.where("acci_x is not null and acci_y is not null").groupBy("acci_x", "acci_y").agg(F.count("*").alias("n"))
    counts = nearest_segments(spots, segments, reach=reach).groupBy("segment_id").agg(F.sum("n").alias("incidents"))
    roads = usable_segments(segments).select("segment_id", "road_name", "road_class", F.when(F.col("length_m") > 0, F.col("length_m")).alias("length_m"))
    joined = roads.join(counts, "segment_id", "left")
    measured = F.col("length_m").isNotNull()
    network = joined.agg(F.sum(F.when(measured, F.coalesce("incidents", F.lit(0)))) * 1000 / F.sum("length_m")).scalar()
    found = joined.where("incidents is not null").withColumn("incidents_per_km", ratio(F.col("incidents") * 1000, F.col("length_m")))
    return found.select("segment_id", "road_name", "road_class", "incidents", "incidents_per_km",
                        F.coalesce(F.col("incidents_per_km") >= times * network, F.lit(False)).alias("hot"))

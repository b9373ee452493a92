"""Point-in-zone assignment and the other polygon operators.

The zones are turned into a grid index: each part of each zone is spread over
the grid cells its bounding box covers, and for every (cell, part) only the
edges that can matter for points in that cell are kept.  A cell that no edge
touches lies wholly inside the part and needs no edge test at all.  Points are
then joined to the index on their cell with an equi-join, so no nested-loop
join is planned, and the exact test runs as a higher-order function on the
joined row.  The index is broadcast when its measured size allows it; otherwise
both sides are shuffled on the cell key and adaptive execution splits hot cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions import geometry as G
from zonelens.functions.lambdas import let
from zonelens.session import stored

UNSPECIFIED = "Unspecified"
DEFAULT_CELL = None  # chosen from the zones; see ``choose_cell_size``
CELLS_PER_ZONE = 8  # grid cells across a zone of median extent
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
FANOUT = 8  # cells of one level of the edge tree along a cell of the next


def zone_parts(features: DataFrame) -> DataFrame:
    """One row per polygon part of every feature with a geometry.

    Columns: feature_pos, name (CNAME_E as stored), part_id, edges, box.
    """
    parsed = features.where(F.col("geometry").isNotNull()).select(
        "feature_pos",
        F.col("properties").getItem("CNAME_E").alias("name"),
        G.parse_polygons("geometry.type", "geometry.coordinates").alias("parts"),
    )
    parts = parsed.select("feature_pos", "name", F.posexplode("parts").alias("part_id", "part"))
    parts = parts.where(F.size("part") > 0)
    return parts.select(
        "feature_pos", "name", "part_id",
        G.part_edges("part").alias("edges"),
        G.bounds(F.flatten("part")).alias("box"),
    )


def choose_cell_size(parts: DataFrame, cells_per_zone: int = CELLS_PER_ZONE) -> float:
    """A power-of-two cell size (exact in binary) about ``1 / cells_per_zone`` of the median part extent.

    With several cells across a zone, most cells lie wholly inside it and the
    points in them need no edge test at all.
    """
    ext = parts.select(F.least(F.col("box.max_x") - F.col("box.min_x"), F.col("box.max_y") - F.col("box.min_y")).alias("e"))
    median = ext.where(F.col("e") > 0).agg(F.percentile("e", 0.5)).first()[0]
    if not median:
        return 1.0 / 64
    return 2.0 ** max(-24, min(0, math.floor(math.log2(median / cells_per_zone))))


def zone_index(features: DataFrame, cell_size: float | None = DEFAULT_CELL) -> DataFrame:
    """Grid index of the zones: one row per cell, with its candidate parts.

    Columns: _icx, _icy, _cands = array<struct<feature_pos, name, full, edges>>.
    """
    parts = zone_parts(features)
    s = float(cell_size) if cell_size else choose_cell_size(parts)
    cells = parts.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("box.min_x") / s), F.floor(F.col("box.max_x") / s))).alias("cx"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("box.min_y") / s), F.floor(F.col("box.max_y") / s))).alias("cy"),
    )
    x0, y0 = F.col("cx") * s, F.col("cy") * s
    x1, y1 = x0 + s, y0 + s
    cells = cells.select(
        "feature_pos", "name", "cx", "cy",
        F.exists("edges", lambda e: G.touches_box(e, x0, y0, x1, y1)).alias("touched"),
        F.filter("edges", lambda e: G.may_cross_from_box(e, x0, y0, y1)).alias("near"),
    )
    cells = cells.withColumn(
        "keep", F.col("touched") | G.strictly_inside("near", x0 + s / 2, y0 + s / 2)
    ).where("keep")
    empty = F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")
    cand = F.struct(
        F.col("feature_pos"), F.col("name"), (~F.col("touched")).alias("full"),
        F.when(F.col("touched"), F.col("near")).otherwise(empty).alias("edges"),
    )
    return cells.groupBy(F.col("cx").alias("_icx"), F.col("cy").alias("_icy")).agg(
        F.collect_list(cand).alias("_cands")
    )


@dataclass
class IndexSize:
    cells: int
    candidates: int
    edges: int

    @property
    def bytes(self) -> int:
        return 48 * self.cells + 64 * self.candidates + 40 * self.edges


def measure_index(index: DataFrame) -> IndexSize:
    row = index.agg(
        F.count("*").alias("cells"),
        F.coalesce(F.sum(F.size("_cands")), F.lit(0)).alias("candidates"),
        F.coalesce(F.sum(F.aggregate("_cands", F.lit(0), lambda acc, z: acc + F.size(z["edges"]))), F.lit(0)).alias("edges"),
    ).first()
    return IndexSize(int(row["cells"]), int(row["candidates"]), int(row["edges"]))


@dataclass
class ZoneIndex:
    """A built grid index with its cell size and the join strategy its size allows."""

    frame: DataFrame
    cell_size: float
    size: IndexSize
    broadcast: bool

    @classmethod
    def build(cls, features: DataFrame, cell_size: float | None = DEFAULT_CELL,
              max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> "ZoneIndex":
        cell_size = float(cell_size) if cell_size else choose_cell_size(zone_parts(features))
        frame = zone_index(features, cell_size).cache()
        size = measure_index(frame)
        return cls(frame, cell_size, size, size.bytes <= max_broadcast_bytes)


def _as_index(features_or_index, cell_size: float) -> ZoneIndex:
    if isinstance(features_or_index, ZoneIndex):
        return features_or_index
    return ZoneIndex.build(features_or_index, cell_size)


def with_candidates(points: DataFrame, index: ZoneIndex, lon: str, lat: str) -> DataFrame:
    """Left-join each point to its grid cell's candidate parts (column ``_cands``)."""
    s = index.cell_size
    pts = points.withColumn("_pcx", F.floor(F.col(lon) / s)).withColumn("_pcy", F.floor(F.col(lat) / s))
    idx = F.broadcast(index.frame) if index.broadcast else index.frame
    joined = pts.join(idx, (pts["_pcx"] == idx["_icx"]) & (pts["_pcy"] == idx["_icy"]), "left")
    return joined.drop("_pcx", "_pcy", "_icx", "_icy")


def hits_expr(lon: str, lat: str) -> Column:
    """Distinct features whose part strictly contains the point, from ``_cands``."""
    x, y = F.col(lon), F.col(lat)
    inside = F.filter("_cands", lambda z: z["full"] | G.strictly_inside_one_pass(z["edges"], x, y))
    return F.array_distinct(F.transform(inside, lambda z: F.struct(z["feature_pos"], z["name"])))


def boundary_expr(lon: str, lat: str) -> Column:
    """Distinct features with an edge through the point, from ``_cands``."""
    x, y = F.col(lon), F.col(lat)
    on = F.filter("_cands", lambda z: (~z["full"]) & F.exists(z["edges"], lambda e: G.on_edge(e, x, y)))
    return F.array_distinct(F.transform(on, lambda z: F.struct(z["feature_pos"], z["name"])))


def assign_zones(incidents: DataFrame, features, lon: str = "acci_y", lat: str = "acci_x",
                 zone_col: str = "community", cell_size: float = DEFAULT_CELL) -> DataFrame:
    """Tag each incident with every zone that strictly contains it, else 'Unspecified'.

    A point inside two overlapping zones gives two rows; a point on an edge or
    vertex, outside every zone, or without a coordinate gives one 'Unspecified'
    row.  Input columns pass through unchanged.
    """
    index = _as_index(features, cell_size)
    cols = incidents.columns
    joined = with_candidates(incidents, index, lon, lat)
    tagged = joined.select(*cols, F.explode_outer(hits_expr(lon, lat)).alias("_hit"))
    return tagged.select(*cols, F.coalesce(F.col("_hit.name"), F.lit(UNSPECIFIED)).alias(zone_col))


def boundary_counts(incidents: DataFrame, features, lon: str = "acci_y", lat: str = "acci_x",
                    cell_size: float = DEFAULT_CELL) -> DataFrame:
    """Per feature, the incidents lying exactly on one of its ring segments."""
    index = _as_index(features, cell_size)
    pts = incidents.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(lon, lat)
    joined = with_candidates(pts, index, lon, lat)
    on = joined.select(F.explode(boundary_expr(lon, lat)).alias("f"))
    return on.groupBy(F.col("f.feature_pos").alias("feature_pos")).agg(
        F.first("f.name").alias("community"), F.count("*").alias("boundary_points")
    )


def overlap_pair_counts(incidents: DataFrame, features, lon: str = "acci_y", lat: str = "acci_x",
                        cell_size: float = DEFAULT_CELL) -> DataFrame:
    """Incidents inside two zones at once, per unordered pair of zone names."""
    index = _as_index(features, cell_size)
    pts = incidents.select(lon, lat)
    joined = with_candidates(pts, index, lon, lat)
    hits = joined.select(
        F.transform(hits_expr(lon, lat), lambda h: F.coalesce(h["name"], F.lit(UNSPECIFIED))).alias("names")
    ).where(F.size("names") >= 2)
    n = F.size("names")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.slice("names", i + 2, n), lambda b: F.struct(
            F.least(F.col("names")[i], b).alias("a"), F.greatest(F.col("names")[i], b).alias("b")
        )),
    ))
    named = hits.select(F.explode(F.array_distinct(F.filter(pairs, lambda p: p["a"] != p["b"]))).alias("p"))
    return named.groupBy(F.col("p.a").alias("community_a"), F.col("p.b").alias("community_b")).agg(
        F.count("*").alias("incidents")
    )


def unzoned_points(incidents: DataFrame, features, lon: str = "acci_y", lat: str = "acci_x",
                   cell_size: float = DEFAULT_CELL) -> DataFrame:
    """Rows with both coordinates that no zone strictly contains (columns as given)."""
    index = _as_index(features, cell_size)
    cols = incidents.columns
    pts = incidents.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    joined = with_candidates(pts, index, lon, lat)
    return joined.where(F.coalesce(F.size(hits_expr(lon, lat)), F.lit(0)) == 0).select(*cols)


def _edge_tree(parts: DataFrame, size: float) -> list[DataFrame]:
    """The zones' edges in nested grid cells, finest level (cells of ``size`` degrees) first.

    Each level has one row per occupied cell: nx, ny, box (around its edges) and items, which are the edges
    themselves at the first level and the occupied cells of the level before at the others.  A cell takes
    FANOUT x FANOUT cells of the level before, and the last level has one cell.
    """
    edges = parts.select("feature_pos", "name", F.explode("edges").alias("edge"))
    ends = {f"{f}_{c}": g(f"edge.{c}1", f"edge.{c}2") for f, g in (("min", F.least), ("max", F.greatest)) for c in "xy"}
    items = edges.select(F.struct(
        F.struct(*(v.alias(k) for k, v in ends.items())).alias("box"), "feature_pos", "name", "edge").alias("item"))
    west, south, east, north = items.agg(
        F.min("item.box.min_x"), F.min("item.box.min_y"), F.max("item.box.min_x"), F.max("item.box.min_y")).first()
    cells = items.select(F.floor((F.col("item.box.min_x") - F.lit(west)) / size).alias("nx"),
                         F.floor((F.col("item.box.min_y") - F.lit(south)) / size).alias("ny"), "item")
    last = 0 if west is None else math.floor(max(east - west, north - south) / size)
    levels = []
    while True:
        level = cells.groupBy("nx", "ny").agg(F.collect_list("item").alias("items"), F.struct(*(
            getattr(F, k[:3])(f"item.box.{k}").alias(k) for k in ends)).alias("box"))
        levels.append(stored(level, "zone-edges"))
        if last == 0:
            return levels
        last //= FANOUT
        cells = levels[-1].select(F.floor(F.col("nx") / FANOUT).alias("nx"), F.floor(F.col("ny") / FANOUT).alias("ny"),
                                  F.struct("box", "nx", "ny").alias("item"))


def _closest(area: Column, items: Column) -> Column:
    """The items that can hold the nearest edge of some point in ``area``."""
    reach = F.array_min(F.transform(items, lambda i: G.farthest2(area, i["box"])))
    return let(reach, lambda r: F.filter(items, lambda i: G.nearest2(area, i["box"]) <= r * (1 + 1e-9)))


def nearest_zones(points: DataFrame, features: DataFrame, lon: str = "acci_y", lat: str = "acci_x") -> DataFrame:
    """For each row, the zone whose ring segments come closest, with that distance.

    Points are gathered into grid cells.  Each occupied cell goes down a tree of nested cells with the zones'
    edges and keeps only the branches that can hold its nearest edge.  The points of the cell
    are then measured against the few edges left, so neither many zones nor many points off one coast
    make the search test everything.  Ties go to the smaller feature_pos.  Adds nearest_feature_pos,
    nearest_community and distance_deg, which are null when a coordinate is null or no zone has a geometry.
    """
    parts = zone_parts(features)
    size = choose_cell_size(parts)
    *finer, top = _edge_tree(parts, size)
    located = points.withColumns({"_px": F.floor(F.col(lon) / size), "_py": F.floor(F.col(lat) / size)})
    area = F.struct(F.min(lon).alias("min_x"), F.min(lat).alias("min_y"), F.max(lon).alias("max_x"), F.max(lat).alias("max_y"))
    near = located.where("_px is not null and _py is not null").groupBy("_px", "_py").agg(area.alias("_area"))
    near = near.withColumn("_items", top.select("items").scalar())
    left = _closest(F.col("_area"), F.col("_items"))
    for level in reversed(finer):
        branches = near.select("_px", "_py", "_area", F.explode(left).alias("_cell"))
        below = branches.join(level.select("nx", "ny", "items"), (F.col("_cell.nx") == F.col("nx")) & (F.col("_cell.ny") == F.col("ny")))
        near = below.groupBy("_px", "_py").agg(F.first("_area").alias("_area"), F.flatten(F.collect_list("items")).alias("_items"))
    near = near.select("_px", "_py", left.alias("_edges"))
    x, y = F.col(lon), F.col(lat)
    spot = F.struct(x.alias("min_x"), y.alias("min_y"), x.alias("max_x"), y.alias("max_y"))
    measured = F.transform(_closest(spot, F.col("_edges")), lambda i: F.struct(
        F.when(G.on_edge(i["edge"], x, y), F.lit(0.0)).otherwise(G.segment_distance(i["edge"], x, y)).alias("distance"),
        i["feature_pos"].alias("feature_pos"), i["name"].alias("name")))
    found = located.join(near, ["_px", "_py"], "left").select(*points.columns, F.array_min(measured).alias("_nearest"))
    return found.select(
        *points.columns,
        F.col("_nearest.feature_pos").alias("nearest_feature_pos"),
        F.col("_nearest.name").alias("nearest_community"),
        F.col("_nearest.distance").alias("distance_deg"),
    )


def grid_counts(incidents: DataFrame, lon: str = "acci_y", lat: str = "acci_x", cells_per_degree: int = 64) -> DataFrame:
    """Incidents per regular grid cell of ``1 / cells_per_degree`` degrees."""
    k = cells_per_degree
    pts = incidents.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    cells = pts.select(
        F.floor(F.col(lon) * k).cast("long").alias("cell_x"), F.floor(F.col(lat) * k).cast("long").alias("cell_y")
    )
    counts = cells.groupBy("cell_x", "cell_y").agg(F.count("*").alias("incident_count"))
    return counts.select(
        "cell_x", "cell_y", "incident_count",
        (F.col("cell_x") / F.lit(float(k))).alias("min_lon"), (F.col("cell_y") / F.lit(float(k))).alias("min_lat"),
    )

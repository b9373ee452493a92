"""Planar geometry as native column expressions.

A polygon part is ``array<array<array<double>>>`` (rings of [lon, lat] vertices,
the first ring outer, the rest holes); a feature is an array of parts.  Edges are
structs ``(x1, y1, x2, y2)``.  Every test is written with Spark's higher-order
functions, so it runs inside the JVM on whole columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelens.functions.lambdas import let

POLYGONS = "array<array<array<array<double>>>>"
EARTH_RADIUS_M = 6378137.0  # EPSG:3857 sphere radius, metres


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_polygons(geometry_type, coordinates) -> Column:
    """GeoJSON coordinates text to an array of parts (a Polygon becomes one part)."""
    t, c = _col(geometry_type), _col(coordinates)
    text = F.when(t == "Polygon", F.concat(F.lit("["), c, F.lit("]"))).when(t == "MultiPolygon", c)
    return F.from_json(text, POLYGONS)


def ring_edges(ring: Column) -> Column:
    """Edges of a ring, closing it from the last vertex back to the first."""
    n = F.size(ring)
    return F.when(n >= 1, F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            ring[i][0].alias("x1"), ring[i][1].alias("y1"),
            ring[(i + 1) % n][0].alias("x2"), ring[(i + 1) % n][1].alias("y2"),
        ),
    )).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def part_edges(part) -> Column:
    """All edges of the rings of one part (outer ring and holes)."""
    return F.flatten(F.transform(_col(part), ring_edges))


def coordinates_of(parts) -> Column:
    """Every vertex of every ring of every part, as ``array<array<double>>``."""
    return F.flatten(F.flatten(_col(parts)))


def bounds(points) -> Column:
    """Bounding box struct of an array of [lon, lat] vertices."""
    p = _col(points)
    xs = F.transform(p, lambda v: v[0])
    ys = F.transform(p, lambda v: v[1])
    return F.struct(
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )


def _cross(e, x: Column, y: Column) -> Column:
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])


def on_edge(e, x: Column, y: Column) -> Column:
    """The point lies on the closed segment (exact when the arithmetic is exact)."""
    return (
        (_cross(e, x, y) == 0)
        & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
    )


def crosses_ray(e, x: Column, y: Column) -> Column:
    """The edge crosses the ray from the point towards +x (half-open in y)."""
    return ((e["y1"] > y) != (e["y2"] > y)) & ((_cross(e, x, y) > 0) == (e["y2"] > e["y1"]))


def strictly_inside(edges, x, y) -> Column:
    """Even-odd rule over the edges, with any point on an edge outside."""
    x, y, edges = _col(x), _col(y), _col(edges)
    return (~F.exists(edges, lambda e: on_edge(e, x, y))) & (
        F.size(F.filter(edges, lambda e: crosses_ray(e, x, y))) % 2 == 1
    )


def strictly_inside_one_pass(edges, x, y) -> Column:
    """``strictly_inside`` in one pass over the edges: -1 marks a point on an edge."""
    x, y = _col(x), _col(y)
    state = F.aggregate(
        _col(edges), F.lit(0),
        lambda acc, e: F.when(acc < 0, acc).when(on_edge(e, x, y), F.lit(-1)).when(
            crosses_ray(e, x, y), acc + 1).otherwise(acc),
    )
    return (state > 0) & (state % 2 == 1)


def touches_box(e, x0, y0, x1, y1) -> Column:
    """The edge's bounding box meets the closed rectangle."""
    return (
        (F.greatest(e["x1"], e["x2"]) >= x0) & (F.least(e["x1"], e["x2"]) <= x1)
        & (F.greatest(e["y1"], e["y2"]) >= y0) & (F.least(e["y1"], e["y2"]) <= y1)
    )


def may_cross_from_box(e, x0, y0, y1) -> Column:
    """The edge can be crossed by a +x ray that starts anywhere in the rectangle."""
    return (F.greatest(e["x1"], e["x2"]) >= x0) & (F.greatest(e["y1"], e["y2"]) >= y0) & (
        F.least(e["y1"], e["y2"]) <= y1
    )


def segment_distance(e, x, y) -> Column:
    """Euclidean distance from the point to the closed segment."""
    x, y = _col(x), _col(y)
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((x - e["x1"]) * dx + (y - e["y1"]) * dy) / len2))
    )
    return let(t, lambda t: let(x - (e["x1"] + t * dx), lambda u: let(y - (e["y1"] + t * dy), lambda v: F.sqrt(u * u + v * v))))


def nearest2(a, b) -> Column:
    """Squared distance between two bounding boxes (0 when they meet)."""
    dx = F.greatest(b["min_x"] - a["max_x"], F.lit(0.0), a["min_x"] - b["max_x"])
    dy = F.greatest(b["min_y"] - a["max_y"], F.lit(0.0), a["min_y"] - b["max_y"])
    return dx * dx + dy * dy


def farthest2(a, b) -> Column:
    """Squared distance between the points of two bounding boxes that lie farthest apart."""
    dx = F.greatest(b["max_x"] - a["min_x"], a["max_x"] - b["min_x"])
    dy = F.greatest(b["max_y"] - a["min_y"], a["max_y"] - b["min_y"])
    return dx * dx + dy * dy


def mercator_x(lon) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.radians(_col(lon))


def mercator_y(lat) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))


def mercator_lon(x) -> Column:
    return F.degrees(_col(x) / F.lit(EARTH_RADIUS_M))


def mercator_lat(y) -> Column:
    return F.degrees(F.atan(F.sinh(_col(y) / F.lit(EARTH_RADIUS_M))))


def make_point(lon, lat) -> Column:
    return F.struct(_col(lon).cast("double").alias("lon"), _col(lat).cast("double").alias("lat"))


def in_degrees(geometry: Column, declared: Column) -> Column:
    """A GeoJSON geometry (type, coordinates text) in degrees, given the text of its file's ``crs`` member.

    Without a declaration the coordinates are degrees already.  Web-mercator polygons are converted; other kinds
    of geometry become null then.  Any further system raises an error when the geometry is read.
    """
    name = F.get_json_object(declared, "$.properties.name")
    code = F.coalesce(F.regexp_replace(F.upper(name), "^(URN:OGC:DEF:CRS:)?(EPSG|OGC):(.*:)?", "$2:"), declared)
    parts = F.transform(parse_polygons(geometry["type"], geometry["coordinates"]), lambda part: F.transform(
        part, lambda ring: F.transform(ring, lambda v: F.array(mercator_lon(v[0]), mercator_lat(v[1])))))
    text = F.when(geometry["type"] == "Polygon", F.to_json(parts[0])).otherwise(F.to_json(parts))
    converted = F.when(text.isNotNull(), F.struct(geometry["type"].alias("type"), text.alias("coordinates")))
    return (F.when(declared.isNull() | code.isin("EPSG:4326", "OGC:CRS84"), geometry).when(code == "EPSG:3857", converted)
            .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate reference system: "), code)).cast(
                "struct<type:string,coordinates:string>")))

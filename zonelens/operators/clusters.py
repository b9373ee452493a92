"""Hotspot clusters: connected groups of busy grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.operators.components import connected_components
from zonelens.operators.spatial import grid_counts

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def hot_cells(cells: DataFrame, factor: float = 3.0) -> DataFrame:
    """Cells with at least ``factor`` times the mean count of non-empty cells."""
    mean = cells.agg(F.avg("incident_count")).scalar()
    return cells.where(F.col("incident_count") >= F.lit(factor) * mean)


def connected_cells(hot: DataFrame) -> DataFrame:
    """Label each hot cell with the smallest (cell_x, cell_y) of its 8-connected component."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    around = hot.select(F.struct("cell_x", "cell_y").alias("a"), F.explode(offsets).alias("o"), "cell_x", "cell_y").select(
        "a", (F.col("cell_x") + F.col("o.dx")).alias("cell_x"), (F.col("cell_y") + F.col("o.dy")).alias("cell_y"))
    links = around.join(hot.select("cell_x", "cell_y"), ["cell_x", "cell_y"]).select("a", F.struct("cell_x", "cell_y").alias("b"))
    return connected_components(links).select("node.cell_x", "node.cell_y", F.col("component").alias("label"))


def hot_cell_clusters(rows: DataFrame, factor: float = 3.0, cells_per_degree: int = 64) -> DataFrame:
    cells = grid_counts(rows, cells_per_degree=cells_per_degree)
    hot = hot_cells(cells, factor).cache()
    labels = connected_cells(hot.select("cell_x", "cell_y"))
    tagged = hot.join(labels, ["cell_x", "cell_y"])
    sizes = tagged.groupBy("label").agg(
        F.count("*").alias("cluster_cells"), F.sum("incident_count").alias("cluster_incidents")
    )
    out = tagged.join(sizes, "label")
    return out.select(
        "cell_x", "cell_y", "incident_count", F.col("label.cell_x").alias("cluster_x"),
        F.col("label.cell_y").alias("cluster_y"), "cluster_cells", "cluster_incidents",
    )

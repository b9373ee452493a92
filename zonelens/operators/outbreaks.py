"""Places and weeks with more incidents than their usual levels explain (a space-time scan).

Every square of grid cells over every run of weeks is a window.  Counts go to blocks of cells with a margin as wide as
the largest window, so that each block finds its best window alone from running sums.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.session import stored

BLOCK = 32  # cells along a block
RANKING = ["score", "cells_wide", "weeks", "cell_x", "cell_y", "first_week"]  # highest score first, then the smallest
WINDOW = "bx long, by long, cell_x long, cell_y long, cells_wide int, first_week int, weeks int, incidents long, expected double, score double"


def scores(counts: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """Log likelihood ratio of each window with more incidents than expected, else minus infinity."""
    high = counts > expected
    c, e = counts[high].astype(float), expected[high]
    outside = total - c
    found = np.full(counts.shape, -np.inf)
    found[high] = c * np.log(c / e) + np.where(outside > 0, outside * np.log(np.where(outside > 0, outside, 1) / np.where(total > e, total - e, 1)), 0)
    return found


def best_window(cells: pd.DataFrame, bx: int, by: int, weekly: np.ndarray, widest: int, longest: int, taken: list) -> tuple | None:
    """The best window whose smallest cell lies in a block and which shares no cell and week with those taken."""
    weeks, total, edge = len(weekly), int(weekly.sum()), BLOCK + widest - 1
    x0, y0 = bx * BLOCK, by * BLOCK
    grid = np.zeros((edge + 1, edge + 1, weeks + 1), np.int64)
    np.add.at(grid, (cells["cell_x"] - x0 + 1, cells["cell_y"] - y0 + 1, cells["week_index"]), cells["n"])
    sums = grid.cumsum(0).cumsum(1).cumsum(2)
    per_week = np.append(0, np.cumsum(weekly))
    best = None
    for k in range(1, widest + 1):
        squares = sums[k : BLOCK + k, k : BLOCK + k] - sums[:BLOCK, k : BLOCK + k] - sums[k : BLOCK + k, :BLOCK] + sums[:BLOCK, :BLOCK]
        for length in range(1, min(longest, weeks) + 1):
            counts = squares[:, :, length:] - squares[:, :, :-length]
            expected = squares[:, :, -1:] * (per_week[length:] - per_week[:-length]) / total
            found = scores(counts, expected, total)
            for w in taken:
                ranges = ((w["cell_x"] - x0 - k + 1, w["cell_x"] - x0 + w["cells_wide"]), (w["cell_y"] - y0 - k + 1, w["cell_y"] - y0 + w["cells_wide"]),
                          (w["first_week"] - length, w["first_week"] + w["weeks"] - 1))
                found[tuple(slice(max(0, a), max(0, b)) for a, b in ranges)] = -np.inf
            at = np.unravel_index(found.argmax(), found.shape)
            if np.isfinite(found[at]) and (best is None or (-found[at], k) < (-best[-1], best[4])):
                best = (bx, by, x0 + at[0], y0 + at[1], k, at[2] + 1, length, counts[at], expected[at], found[at])
    return best


def outbreaks(incidents: DataFrame, top: int = 10, widest: int = 8, longest: int = 8, cells_per_degree: int = 64,
              lon: str = "acci_y", lat: str = "acci_x", last_week: int | None = None) -> DataFrame:
    """The ``top`` windows of up to ``widest`` x ``widest`` cells and ``longest`` weeks with the highest scores, without overlaps.

    ``incidents`` have a point and a week_index from 1 on.  A window's expected number follows from its cells' and its weeks'
    totals.  After each window taken, only the blocks that it touches are searched again.
    """
    place = [F.floor(F.col(c) * cells_per_degree).alias(n) for c, n in ((lon, "cell_x"), (lat, "cell_y"))]
    counts = stored(incidents.where(f"{lon} is not null and {lat} is not null and week_index >= 1").select(*place, "week_index").groupBy(
        "cell_x", "cell_y", "week_index").agg(F.count("*").alias("n")), "cell-weeks")
    known = dict(counts.groupBy("week_index").agg(F.sum("n")).collect())  # one row per week
    weekly = np.zeros(last_week or max(known, default=0), np.int64)
    weekly[[w - 1 for w in known]] = list(known.values())
    spread = counts
    for c in "xy":
        low, high = (F.floor((F.col(f"cell_{c}") - margin) / BLOCK) for margin in (widest - 1, 0))
        spread = spread.withColumn(f"b{c}", F.explode(F.sequence(low, high)))
    spread = stored(spread, "cell-blocks")

    def search(blocks: DataFrame, taken: list) -> DataFrame:
        def best(key, cells):
            found = best_window(cells, *key, weekly, widest, longest, taken)
            return pd.DataFrame([found] if found else [], columns=[f.split()[0] for f in WINDOW.split(", ")])
        return stored(blocks.groupBy("bx", "by").applyInPandas(best, WINDOW), "windows")

    taken, windows = [], search(spread, [])
    while len(taken) < top and (found := windows.orderBy(F.desc("score"), *RANKING[1:]).first()):
        taken.append(found.asDict())
        near = reduce(lambda a, b: a & b, (F.col(f"b{c}").between((found[f"cell_{c}"] - widest + 1) // BLOCK, (found[f"cell_{c}"] + found["cells_wide"] - 1) // BLOCK) for c in "xy"))
        if len(taken) < top:
            windows = windows.where(~near).union(search(spread.where(near), taken))
    columns = ["cell_x", "cell_y", "cells_wide", "first_week", "weeks", "incidents", "expected", "score"]
    return incidents.sparkSession.createDataFrame(
        [(rank, *(w[c] for c in columns)) for rank, w in enumerate(taken, 1)],
        "rank int, cell_x long, cell_y long, cells_wide int, first_week int, weeks int, incidents long, expected double, score double")

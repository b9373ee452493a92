"""Incidents close to one another in space and time."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.timeparts import ntz_micros, parse_time_flexible
from zonelens.session import dealt, stored

MINUTE = 60_000_000  # microseconds
WEEK = 7 * 24 * 60 * MINUTE
RADIUS = 1 / 128  # degrees
BLOCK = 8  # radii along a block that is searched at once
WIDER = 1.001  # cells are a little wider than the radius, so that rounding leaves nobody out


def timed_points(reports: DataFrame) -> DataFrame:
    """Reports with a readable time and both coordinates, with ``incident_time`` and the same in microseconds as ``at``."""
    timed = reports.withColumn("incident_time", parse_time_flexible("acci_time")).where(
        "incident_time is not null and acci_x is not null and acci_y is not null")
    return timed.withColumn("at", ntz_micros("incident_time"))


def _across(low: Column, high: Column, size) -> Column:
    """The grid steps of ``size`` that the range from ``low`` to ``high`` meets: two at most if it is no longer than a step."""
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def close_pairs(asked: DataFrame, given: DataFrame, radius: float, before: int, after: int) -> DataFrame:
    """Pairs of rows within ``radius`` degrees, ``given`` from ``before`` microseconds earlier to ``after`` later.

    Both sides have lon, lat and at; the columns of ``given`` come with the prefix ``other_``.  Cells and time steps are
    twice as wide as the area and time searched, so each asked row looks into three or four of them on average and eight at
    most.  The given rows are sent without their cell, which follows from their place and time.
    """
    cell, step = 4 * radius, max(1, 2 * (before + after))
    looking = asked.withColumn("_x", _across(F.col("lon") - radius, F.col("lon") + radius, cell))
    looking = looking.withColumn("_y", _across(F.col("lat") - radius, F.col("lat") + radius, cell))
    looking = looking.withColumn("_t", _across(F.col("at") - before, F.col("at") + after, step))
    held = given.select(*(F.col(c).alias(f"other_{c}") for c in given.columns))
    together = [F.col(k) == F.floor(F.col(c) / size) for k, c, size in (("_x", "other_lon", cell), ("_y", "other_lat", cell), ("_t", "other_at", step))]
    dx, dy, later = F.col("lon") - F.col("other_lon"), F.col("lat") - F.col("other_lat"), F.col("other_at") - F.col("at")
    pairs = looking.join(held, together).where(later.between(-before, after) & (dx * dx + dy * dy <= radius * radius))
    return pairs.withColumn("distance_deg", F.sqrt(dx * dx + dy * dy)).drop("_x", "_y", "_t")


def _primaries(events: pa.Table, span: int, radius: float) -> pa.Table:
    """For the ``own`` events of a block, the latest earlier event within ``span`` microseconds and ``radius`` degrees.

    Events are listed by cell, each also in the eight cells around its own, in the order of time.  So an event steps
    back through its cell's list until it meets one that is close enough, which takes few steps where incidents are dense.
    """
    events = events.filter(pc.and_(pc.is_finite(events["lon"]), pc.is_finite(events["lat"]))).sort_by([("at", "ascending"), ("acci_id", "ascending")])
    lon, lat, at, own = (events[c].to_numpy() for c in ("lon", "lat", "at", "own"))
    # incidents at one spot and minute: the smallest id stands for all of them as a primary
    order = np.lexsort((lat, lon, at))
    first = np.sort(order[np.append(True, np.any([x[order[1:]] != x[order[:-1]] for x in (at, lon, lat)], axis=0))[: len(at)]])
    column, row = (np.mod(np.floor(x / (radius * WIDER)), 64).astype(np.int64) for x in (lon, lat))
    size = max(1, len(at))
    listed = np.sort(np.concatenate([((column[first] + x) % 64 * 64 + (row[first] + y) % 64) * size + first for x in (-1, 0, 1) for y in (-1, 0, 1)]))
    begins = (column * 64 + row) * size
    place = np.searchsorted(listed, begins + np.searchsorted(at, at)) - 1  # the last one in the cell's list that is earlier
    asked = np.flatnonzero(own)
    primary, distance = np.full(len(at), -1), np.full(len(at), np.inf)
    while len(asked):
        asked = asked[(place[asked] >= 0) & (listed[place[asked]] >= begins[asked])]
        other = listed[place[asked]] - begins[asked]
        latest = np.where(primary[asked] < 0, at[asked] - span, at[primary[asked]])  # once one is found, only others of its minute count
        asked, other = asked[at[other] >= latest], other[at[other] >= latest]
        dx, dy = lon[asked] - lon[other], lat[asked] - lat[other]
        far = np.sqrt(dx * dx + dy * dy)
        # events of one minute come by descending id, so the last of the equally close ones has the smallest
        closer = (dx * dx + dy * dy <= radius * radius) & (far <= distance[asked])
        primary[asked[closer]], distance[asked[closer]] = other[closer], far[closer]
        place[asked] -= 1
    found = np.flatnonzero(primary >= 0)
    return pa.table({"acci_id": events["acci_id"].take(pa.array(found)), "incident_time": pa.array(at[found], pa.timestamp("us")),
                     "primary_id": events["acci_id"].take(pa.array(primary[found])), "minutes_after": (at[found] - at[primary[found]]) / MINUTE,
                     "distance_deg": distance[found]})


def secondary_incidents(current: DataFrame, minutes: int = 120, radius: float = RADIUS) -> DataFrame:
    """Incidents that another one preceded by up to ``minutes`` within ``radius`` degrees, with the latest such one.

    ``current`` has one row per acci_id.  Ties go to the smaller distance, then to the smallest id.  Incidents are dealt out
    once, to blocks of place and week; those near a block's edge go to its neighbours too.  Each block is
    searched alone, so no pairs are made or sent.
    """
    span, block, reach = minutes * MINUTE, BLOCK * radius, WIDER * radius
    events = stored(timed_points(current).select("acci_id", F.col("acci_y").alias("lon"), F.col("acci_x").alias("lat"), "at"), "timed-points")
    home = {"_x": F.floor(F.col("lon") / block), "_y": F.floor(F.col("lat") / block), "_t": F.floor(F.col("at") / WEEK)}
    spread = events.withColumn("_x", _across(F.col("lon") - reach, F.col("lon") + reach, block))
    spread = spread.withColumn("_y", _across(F.col("lat") - reach, F.col("lat") + reach, block))
    spread = spread.withColumn("_t", _across(F.col("at"), F.col("at") + span, WEEK))
    own = reduce(lambda a, b: a & b, (F.col(c) == place for c, place in home.items()))
    blocks = dealt(spread.withColumn("own", own), *home).groupBy(*home)
    return blocks.applyInArrow(lambda found: _primaries(found, span, radius),
                               "acci_id string, incident_time timestamp_ntz, primary_id string, minutes_after double, distance_deg double")

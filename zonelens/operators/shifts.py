"""Lasting changes of a zone's share of all incidents, by penalised change-point search."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLOSE = 1e-9  # gains this close count as equal


def best_runs(counts: np.ndarray, totals: np.ndarray, shortest: int = 4) -> list[int]:
    """Where each run of steady share begins, in the division whose likelihood less 2 ln(m) per cut is greatest.

    Runs have at least ``shortest`` weeks.  Of equally good divisions the one with fewest, then earliest cuts is taken.
    """
    m = len(counts)
    part, whole = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(totals))
    best: list = [None] * (m + 1)  # by end of the last run: value and beginnings
    best[0] = (0.0, ())
    for end in range(min(m, shortest), m + 1):
        for start in [0, *range(shortest, end - shortest + 1)]:
            if best[start] is None:
                continue
            s, e = int(part[end] - part[start]), int(whole[end] - whole[start])
            value = best[start][0] + (s * math.log(s / e) if s else 0.0) - (2 * math.log(m) if start else 0.0)
            cuts = (*best[start][1], start)
            now = best[end]
            if now is None or value > now[0] + CLOSE or abs(value - now[0]) <= CLOSE and (len(cuts), cuts) < (len(now[1]), now[1]):
                best[end] = (value, cuts)
    return list(best[m][1])


def level_shifts(panel: DataFrame, shortest: int = 4, zone: str = "community") -> DataFrame:
    """Runs of weeks in which a zone keeps its share of all incidents, one row per zone and run.

    ``panel`` has every zone's count in every week.  Weeks without any incident are gaps in the data and left out.
    Returns first_week, last_week, incidents, share, and the change from the share of the run before (null for
    the first run and after a run without incidents).
    """
    weeks = panel.groupBy("week_index").agg(F.sum("accident_count").alias("total")).where("total > 0").orderBy("week_index").collect()  # one row per week of the study
    order, totals = [w.week_index for w in weeks], np.array([w.total for w in weeks], np.int64)
    series = panel.groupBy(zone).agg(F.map_from_entries(F.collect_list(F.struct("week_index", "accident_count"))).alias("counts"))

    def runs(frames):
        for frame in frames:
            rows = []
            for name, counts in zip(frame[zone], frame["counts"]):
                counts = dict(counts)
                values = np.array([counts.get(w, 0) for w in order], np.int64)
                starts, before = best_runs(values, totals, shortest) if order else [], None
                for a, b in zip(starts, [*starts[1:], len(order)]):
                    incidents = int(values[a:b].sum())
                    share = incidents / int(totals[a:b].sum())
                    rows.append((name, order[a], order[b - 1], incidents, share, share / before - 1 if before else None))
                    before = share
            yield pd.DataFrame(rows, columns=[zone, "first_week", "last_week", "incidents", "share", "change"]).astype({"change": "float64"})

    return series.mapInPandas(runs, f"{zone} string, first_week int, last_week int, incidents long, share double, change double")

"""The zero-filled zone x week panel and what is derived from it.

Weeks are anchored on the study start date (not on Mondays): week 1 starts on
``start``, and the end date only sets the number of weeks, so the last week is
always whole.  The only shuffle fed by incident rows is the map-side-combined
count per (zone, week); everything after it is at most zones x weeks in size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelens.functions.timeparts import as_date, parse_time_flexible, week_count, week_index, week_start

STUDY_START = dt.date(2023, 3, 9)
STUDY_END = dt.date(2024, 9, 25)


def week_calendar(spark: SparkSession, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Weeks ``1..n`` with their start dates; an end before the start is rejected."""
    n = week_count(start, end)
    weeks = spark.range(1, n + 1).select(F.col("id").cast("int").alias("week_index"))
    return weeks.select("week_index", week_start("week_index", as_date(start)).alias("week_start"))


def with_week(rows: DataFrame, start=STUDY_START, time: Column | None = None) -> DataFrame:
    """Add ``incident_time`` (flexible parse unless ``time`` is given) and ``week_index``."""
    t = parse_time_flexible("acci_time") if time is None else time
    return rows.withColumn("incident_time", t).withColumn("week_index", week_index("incident_time", start))


def in_study(start=STUDY_START, end=STUDY_END) -> Column:
    return F.col("week_index").between(1, week_count(start, end))


def weekly_counts(rows: DataFrame, zone: str = "community", id_col: str = "acci_id",
                  start=STUDY_START, end=STUDY_END, time: Column | None = None) -> DataFrame:
    """Non-null ids per zone and study week; unparsed or out-of-range rows drop, null zones stay."""
    bucketed = with_week(rows, start, time).where(in_study(start, end))
    return bucketed.groupBy(zone, "week_index").agg(F.count(id_col).alias("accident_count"))


def densify(counts: DataFrame, zone: str = "community", start=STUDY_START, end=STUDY_END,
            zones: DataFrame | None = None) -> DataFrame:
    """Zero-fill sparse (zone, week) counts to every zone x week.

    The zones are those of ``counts`` unless a zone list is given.  Each zone's
    counts are gathered into a map of at most n weeks, then the weeks are
    generated; no cross join is planned.
    """
    n = week_count(start, end)
    per_zone = counts.groupBy(zone).agg(
        F.map_from_entries(F.collect_list(F.struct("week_index", "accident_count"))).alias("_m")
    )
    if zones is not None:
        per_zone = zones.select(zone).distinct().join(per_zone, per_zone[zone].eqNullSafe(zones[zone]), "left").select(
            zones[zone].alias(zone), per_zone["_m"]
        )
    grid = per_zone.select(zone, "_m", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("week_index"))
    return grid.select(
        zone,
        F.col("week_index").cast("int").alias("week_index"),
        week_start("week_index", as_date(start)).alias("week_start"),
        F.coalesce(F.try_element_at("_m", F.col("week_index")), F.lit(0)).cast("long").alias("accident_count"),
    )


def weekly_panel(zoned: DataFrame, start=STUDY_START, end=STUDY_END, zone: str = "community",
                 id_col: str = "acci_id", time: Column | None = None, zones: DataFrame | None = None) -> DataFrame:
    """Zero-filled incident counts per zone and week over the study period.

    Columns: community, week_index, week_start, accident_count; rows = zones x n.
    """
    counts = weekly_counts(zoned, zone, id_col, start, end, time)
    return densify(counts, zone, start, end, zones)


def weekly_totals(panel: DataFrame, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Total incidents per study week over all zones; weeks without incidents give 0."""
    calendar = week_calendar(panel.sparkSession, start, end)
    sums = panel.groupBy("week_index").agg(F.sum("accident_count").alias("accident_count"))
    joined = calendar.join(sums, "week_index", "left")
    return joined.select(
        "week_index", "week_start", F.coalesce("accident_count", F.lit(0)).cast("long").alias("accident_count")
    )


def observed_zones(zoned: DataFrame, start=STUDY_START, end=STUDY_END, zone: str = "community",
                   time: Column | None = None) -> DataFrame:
    """Distinct zones with at least one row in the study weeks (ids not required)."""
    return with_week(zoned, start, time).where(in_study(start, end)).select(zone).distinct()


def run_audit(zoned: DataFrame, start=STUDY_START, end=STUDY_END, zone: str = "community",
              id_col: str = "acci_id", time: Column | None = None) -> DataFrame:
    """One-row audit of a panel run: rows read, unparsed times, planned weeks, output sizes."""
    n = week_count(start, end)
    rows = with_week(zoned, start, time)
    ok = in_study(start, end)
    audit = rows.agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("incident_time").isNull()).alias("unparsed_times"),
        F.count_if(ok).alias("rows_in_range"),
        F.count_distinct(F.when(ok, F.struct(F.col(zone)))).alias("_zones"),
        F.count(F.when(ok, F.col(id_col))).alias("panel_total"),
    )
    return audit.select(
        "rows_read", "unparsed_times", F.lit(n).cast("int").alias("planned_weeks"), "rows_in_range",
        (F.col("_zones") * n).cast("long").alias("panel_rows"), F.col("panel_total").cast("long"),
    )


def preview(panel: DataFrame, n: int = 10, keys=("community", "week_index")) -> DataFrame:
    """The first ``n`` panel rows in key order, numbered from 1 (a top-n, not a sample)."""
    first = panel.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)
    order = Window.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return first.select(F.row_number().over(order).cast("int").alias("position"), *panel.columns)

"""Daily, hourly and day-type profiles.

Every profile starts from one map-side-combined pre-aggregate of the incident
rows, keyed by (date, hour[, zone][, category]).  Its size is bounded by the
calendar and the zones, not by the number of incidents, so the distinct-date
counts, averages and peaks are computed on small tables and no window ever
runs over raw incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.timeparts import day_type, iso_weekday, parse_time_strict


def _strict(rows: DataFrame, time: Column | None) -> Column:
    return parse_time_strict("acci_time") if time is None else time


def time_cells(rows: DataFrame, by: list[str] | None = None, time: Column | None = None) -> DataFrame:
    """Parsed rows counted per (date, hour, *by); rows with no time drop out."""
    by = by or []
    t = _strict(rows, time)
    parsed = rows.select(*by, t.alias("_t")).where(F.col("_t").isNotNull())
    return parsed.groupBy(F.to_date("_t").alias("incident_date"), F.hour("_t").cast("int").alias("hour"), *by).agg(
        F.count("*").alias("n")
    )


def _zone_cells(zoned: DataFrame, zone: str, time: Column | None) -> DataFrame:
    return time_cells(zoned.where(F.col(zone).isNotNull()), [zone], time)


def daily_counts(zoned: DataFrame, zone: str = "community", time: Column | None = None) -> DataFrame:
    """Incidents per zone and calendar date, for dates with at least one incident."""
    t = _strict(zoned, time)
    rows = zoned.where(F.col(zone).isNotNull()).select(zone, F.to_date(t).alias("incident_date"))
    rows = rows.where(F.col("incident_date").isNotNull())
    return rows.groupBy(zone, "incident_date").agg(F.count("*").alias("incident_count"))


def active_days(zoned: DataFrame, zone: str = "community", time: Column | None = None) -> DataFrame:
    """Exact distinct incident dates per zone, with the first and last date."""
    daily = daily_counts(zoned, zone, time)
    return daily.groupBy(zone).agg(
        F.count("*").alias("active_days"), F.min("incident_date").alias("first_date"),
        F.max("incident_date").alias("last_date"),
    )


def avg_per_day(zoned: DataFrame, zone: str = "community", time: Column | None = None) -> DataFrame:
    """Mean incidents per active day of each zone (days without incidents do not count)."""
    daily = daily_counts(zoned, zone, time)
    per_zone = daily.groupBy(zone).agg(
        F.count("*").alias("active_days"), F.sum("incident_count").alias("incident_count")
    )
    return per_zone.select(
        zone, "active_days", "incident_count",
        (F.col("incident_count") / F.col("active_days")).alias("avg_per_day"),
    )


def hourly_counts(zoned: DataFrame, zone: str = "community", time: Column | None = None) -> DataFrame:
    """Incidents per zone and hour of day; hours without incidents have no row."""
    cells = _zone_cells(zoned, zone, time)
    return cells.groupBy(zone, "hour").agg(F.sum("n").alias("incident_count"))


def avg_per_hour(zoned: DataFrame, zone: str = "community", time: Column | None = None) -> DataFrame:
    """Incidents per zone and hour divided by the zone's active days."""
    cells = _zone_cells(zoned, zone, time)
    hours = cells.groupBy(zone, "hour").agg(F.sum("n").alias("incident_count"))
    days = cells.groupBy(zone).agg(F.count_distinct("incident_date").alias("active_days"))
    joined = hours.join(days, zone, "inner")
    return joined.select(
        zone, "hour", "incident_count", "active_days",
        (F.col("incident_count") / F.col("active_days")).alias("avg_per_hour"),
    )


def _typed(cells: DataFrame) -> DataFrame:
    return cells.withColumn("day_type", day_type(F.col("incident_date").cast("timestamp_ntz")))


def day_type_dates(rows: DataFrame, time: Column | None = None) -> DataFrame:
    """Distinct observed dates and parsed rows of each day type."""
    cells = _typed(time_cells(rows, None, time))
    return cells.groupBy("day_type").agg(
        F.count_distinct("incident_date").alias("dates"), F.sum("n").alias("rows")
    )


def hourly_profile(rows: DataFrame, categories=None, category_col: str = "category",
                   time: Column | None = None) -> DataFrame:
    """Average incidents per (day type, hour) per observed date of that day type.

    The divisor counts dates over all categories; the category selection (None
    or empty keeps all rows, null never matches) applies only to the numerator.
    """
    cells = _typed(time_cells(rows, [category_col], time))
    days = cells.groupBy("day_type").agg(F.count_distinct("incident_date").alias("days"))
    chosen = cells.where(F.col(category_col).isin(list(categories))) if categories else cells
    counts = chosen.groupBy("day_type", "hour").agg(F.sum("n").alias("incident_count"))
    joined = counts.join(F.broadcast(days), "day_type")
    return joined.select(
        "day_type", "hour", "incident_count", "days",
        (F.col("incident_count") / F.col("days")).alias("avg_incidents"),
    )


def weekday_hour_profile(rows: DataFrame, time: Column | None = None) -> DataFrame:
    """Average incidents per (ISO weekday, hour) per observed date of that weekday."""
    cells = time_cells(rows, None, time).withColumn(
        "weekday", iso_weekday(F.col("incident_date").cast("timestamp_ntz"))
    )
    dates = cells.groupBy("weekday").agg(F.count_distinct("incident_date").alias("dates"))
    counts = cells.groupBy("weekday", "hour").agg(F.sum("n").alias("incident_count"))
    joined = counts.join(F.broadcast(dates), "weekday")
    return joined.select(
        "weekday", "hour", "incident_count", "dates",
        (F.col("incident_count") / F.col("dates")).alias("avg_incidents"),
    )


def peak_hours(rows: DataFrame, time: Column | None = None) -> DataFrame:
    """Busiest and quietest observed hour per day type; ties go to the smaller hour."""
    cells = _typed(time_cells(rows, None, time))
    counts = cells.groupBy("day_type", "hour").agg(F.sum("n").alias("c"))
    return counts.groupBy("day_type").agg(
        F.max_by("hour", F.struct(F.col("c"), -F.col("hour"))).alias("busiest_hour"),
        F.max("c").alias("busiest_count"),
        F.min_by("hour", F.struct(F.col("c"), F.col("hour"))).alias("quietest_hour"),
        F.min("c").alias("quietest_count"),
    )

"""Dashboard views as table operators: selections, category counts, shares and stacks.

A selection is a function argument; ``None`` or an empty set keeps every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelens.functions.timeparts import day_type, parse_time_strict


def select_values(df: DataFrame, field: str, values=None) -> DataFrame:
    """Point selection: rows whose field is one of the values (null never matches)."""
    return df.where(F.col(field).isin(list(values))) if values else df


def select_range(df: DataFrame, field, bounds=None) -> DataFrame:
    """Inclusive interval selection; bounds may be fractional; null fails any range."""
    if not bounds:
        return df
    c = F.col(field) if isinstance(field, str) else field
    return df.where(c.between(bounds[0], bounds[1]))


def select_weeks(df: DataFrame, weeks=None, bounds=None, field: str = "week_start") -> DataFrame:
    """Week brush: a set of week starts, or an inclusive range of them."""
    if weeks:
        df = df.where(F.col(field).isin(list(weeks)))
    if bounds:
        df = df.where(F.col(field).between(bounds[0], bounds[1]))
    return df


def drop_empty_periods(df: DataFrame, measure: str = "accident_count") -> DataFrame:
    return df.where(F.col(measure) > 0)


def category_counts(rows: DataFrame, hours=None, category_col: str = "category",
                    time: Column | None = None) -> DataFrame:
    """Rows per category value (null its own group), optionally within an hour-of-day range."""
    if hours:
        t = parse_time_strict("acci_time") if time is None else time
        rows = select_range(rows, F.hour(t), hours)
    return rows.groupBy(category_col).agg(F.count("*").alias("incident_count"))


def category_share(rows: DataFrame, hours=None, category_col: str = "category",
                   time: Column | None = None) -> DataFrame:
    """Each category's share of the rows left after the hour filter."""
    counts = category_counts(rows, hours, category_col, time)
    total = F.sum("incident_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("incident_count") / total)


def stack_offsets(counts: DataFrame, order: str = "category", measure: str = "incident_count") -> DataFrame:
    """Cumulative start and end of each group for stacking, in ascending order, null last."""
    w = Window.orderBy(F.col(order).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(measure).over(w)
    return counts.select(order, measure, (end - F.col(measure)).alias("stack_start"), end.alias("stack_end"))


def rank_categories(counts: DataFrame, order: str = "category", measure: str = "incident_count") -> DataFrame:
    """Explicit rank by descending count, ties by name ascending, null last."""
    w = Window.orderBy(F.col(measure).desc(), F.col(order).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def zone_totals(panel: DataFrame, weeks=None, bounds=None, zone: str = "community") -> DataFrame:
    """Each zone's total over the selected weeks; zero totals stay."""
    chosen = select_weeks(panel, weeks, bounds)
    return chosen.groupBy(zone).agg(F.sum("accident_count").cast("long").alias("total"))


def attach_geometry(totals: DataFrame, features: DataFrame, zone: str = "community") -> DataFrame:
    """Join zone totals to every feature with that exact name and a geometry; misses drop."""
    feats = features.where(F.col("geometry").isNotNull()).select(
        "feature_pos", F.try_element_at("properties", F.lit("CNAME_E")).alias("_n"),
        F.col("geometry.type").alias("geometry_type"), F.col("geometry.coordinates").alias("coordinates"),
    )
    joined = totals.join(feats, totals[zone] == feats["_n"], "inner")
    return joined.select("feature_pos", totals[zone].alias(zone), "total", "geometry_type", "coordinates")


def zone_map_totals(panel: DataFrame, features: DataFrame, weeks=None, bounds=None) -> DataFrame:
    return attach_geometry(zone_totals(panel, weeks, bounds), features)


def weekly_trend(panel: DataFrame, zones=None, zone: str = "community") -> DataFrame:
    """Incidents per week over the selected zones; weeks summing to 0 are left out."""
    chosen = select_values(panel, zone, zones)
    sums = chosen.groupBy("week_start").agg(F.sum("accident_count").cast("long").alias("accident_count"))
    return drop_empty_periods(sums)


def space_time_views(panel: DataFrame, features: DataFrame, zones=None, bounds=None) -> DataFrame:
    """The linked map and trend as one table with a ``view`` column.

    ``map`` has each zone's total over the weeks within ``bounds`` beside its polygon; ``trend`` has the selected zones' incidents per
    week, without empty weeks.  Each view obeys only the other's selection, and an empty selection keeps everything.
    """
    places = zone_map_totals(panel, features, bounds=bounds).select(
        F.lit("map").alias("view"), "feature_pos", "community", F.lit(None).cast("date").alias("week_start"),
        F.col("total").alias("accident_count"), "geometry_type", "coordinates")
    return places.unionByName(weekly_trend(panel, zones).withColumn("view", F.lit("trend")), allowMissingColumns=True)


def time_of_day_views(rows: DataFrame, categories=None, hours=None) -> DataFrame:
    """The linked hour profile and category mix as one table with a ``view`` column.

    ``hour_profile`` counts the selected categories per day type and hour, per observed date of that day type;
    ``category_mix`` gives each category's share of the rows within the selected hours.  Each view obeys only the
    other's selection, and an empty selection keeps every row.  Both start from one count per date, hour and category.
    """
    t = parse_time_strict("acci_time")
    cells = rows.select(F.to_date(t).alias("date"), F.hour(t).alias("hour"), "category").groupBy("date", "hour", "category").agg(F.count("*").alias("n"))
    parsed = cells.where("date is not null").withColumn("day_type", day_type(F.col("date")))
    dates = parsed.groupBy("day_type").agg(F.count_distinct("date").alias("dates"))
    profile = select_values(parsed, "category", categories).groupBy("day_type", "hour").agg(F.sum("n").alias("incident_count"))
    profile = profile.join(dates, "day_type").select(
        F.lit("hour_profile").alias("view"), "day_type", F.col("hour").cast("int").alias("hour"), F.lit(None).cast("string").alias("category"),
        "incident_count", (F.col("incident_count") / F.col("dates")).alias("value"))
    mix = (select_range(cells, F.col("hour"), hours) if hours else cells).groupBy("category").agg(F.sum("n").alias("incident_count"))
    total = F.sum("incident_count").over(Window.partitionBy())
    return profile.unionByName(mix.select(
        F.lit("category_mix").alias("view"), F.lit(None).cast("string").alias("day_type"), F.lit(None).cast("int").alias("hour"), "category",
        "incident_count", (F.col("incident_count") / total).alias("value")))


def density_views(zoned: DataFrame, population: DataFrame, categories=None) -> DataFrame:
    """The linked category counts and zone densities as one table with a ``view`` column.

    ``categories`` counts all rows per category; ``zones`` counts the selected categories per zone beside its
    published density.  Both start from one count per zone and category.
    """
    cells = zoned.groupBy("community", "category").agg(F.count("*").alias("n"))
    text = F.lit(None).cast("string")
    first = cells.groupBy("category").agg(F.sum("n").alias("incident_count")).select(
        F.lit("categories").alias("view"), "category", text.alias("community"), "incident_count", F.lit(None).cast("double").alias("population_density"))
    density = population.where("name is not null").groupBy(F.col("name").alias("community")).agg(F.max("population_density").alias("population_density"))
    zones = select_values(cells, "category", categories).groupBy("community").agg(F.sum("n").alias("incident_count"))
    return first.unionByName(zones.join(density, "community", "left").select(
        F.lit("zones").alias("view"), text.alias("category"), "community", "incident_count", "population_density"))

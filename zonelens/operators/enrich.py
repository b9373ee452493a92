"""Zone dimension: feature table, area lookup, population and density.

Dimension tables (zones, population rows) are small and fixed by geography, so
their joins are left to Spark's size-checked broadcast; lookups never add rows,
because every dimension is first reduced to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.functions import geometry as G
from zonelens.functions.numeric import population_density, ratio
from zonelens.functions.text import collapsed_key, normalize_key, strip_space
from zonelens.functions.timeparts import parse_time_flexible
from zonelens.operators.spatial import UNSPECIFIED

NAME_KEY = "CNAME_E"
AREA_KEY = "Area Sq Km"


def feature_property(key: str, default=None):
    """A property of the feature's property map, with a default when absent."""
    value = F.try_element_at(F.col("properties"), F.lit(key))
    return value if default is None else F.coalesce(value, F.lit(default))


def area_number():
    """``Area Sq Km`` as a number; null when absent, empty or not numeric."""
    return strip_space(feature_property(AREA_KEY)).try_cast("double")


def feature_table(features: DataFrame) -> DataFrame:
    """One typed row per feature with shape statistics and validity."""
    parts = G.parse_polygons("geometry.type", "geometry.coordinates")
    rows = features.select(
        "feature_pos", feature_property(NAME_KEY).alias("name"), area_number().alias("area"),
        F.col("geometry.type").alias("geometry_type"),
        F.when(F.col("geometry").isNotNull(), parts).alias("_parts"),
        F.col("geometry").isNotNull().alias("_has_geometry"),
    )
    coords = G.coordinates_of("_parts")
    box = G.bounds(coords)
    return rows.select(
        "feature_pos", "name", "area", "geometry_type",
        F.size("_parts").cast("int").alias("parts"),
        F.aggregate("_parts", F.lit(0), lambda acc, p: acc + F.size(p)).cast("int").alias("rings"),
        F.size(coords).cast("int").alias("vertices"),
        box["min_x"].alias("min_lon"), box["min_y"].alias("min_lat"),
        box["max_x"].alias("max_lon"), box["max_y"].alias("max_lat"),
        (F.col("_has_geometry") & F.coalesce(strip_space("name") != "", F.lit(False))).alias("valid"),
    )


def area_lookup(features: DataFrame) -> DataFrame:
    """One valid area per normalised zone name; the valid feature with the largest position wins."""
    rows = features.select("feature_pos", normalize_key(feature_property(NAME_KEY)).alias("name"),
                           area_number().alias("area"))
    valid = rows.where(F.col("name").isNotNull() & (F.col("name") != "") & F.col("area").isNotNull())
    return valid.groupBy("name").agg(
        F.max_by("area", "feature_pos").alias("area"), F.max("feature_pos").alias("feature_pos"),
        F.count("*").alias("features"),
    )


def zone_profile(population: DataFrame, features: DataFrame) -> DataFrame:
    """Population rows with the polygon area looked up and density computed; given area discarded."""
    lookup = area_lookup(features).select("name", "area")
    pop = population.where(F.col("name").isNotNull()).select(
        normalize_key("name").alias("name"), "population_2023"
    )
    joined = pop.join(lookup, "name", "left")
    return joined.select(
        "name", "population_2023", "area",
        population_density("population_2023", "area").alias("population_density"),
    )


def unmatched_zones(population: DataFrame, features: DataFrame) -> DataFrame:
    """Normalised population names that found no polygon area."""
    names = population.where(F.col("name").isNotNull()).select(normalize_key("name").alias("name")).distinct()
    return names.join(area_lookup(features).select("name"), "name", "left_anti")


def name_conflicts(features: DataFrame) -> DataFrame:
    """Normalised zone names carried by two or more features."""
    rows = features.select(
        "feature_pos", normalize_key(feature_property(NAME_KEY)).alias("name"),
        feature_property(AREA_KEY).alias("area_text"),
    ).where(F.col("name").isNotNull() & (F.col("name") != ""))
    grouped = rows.groupBy("name").agg(
        F.count("*").alias("features"),
        F.sort_array(F.collect_list("feature_pos")).alias("feature_positions"),
        F.count_distinct("area_text").alias("distinct_areas"),
    )
    return grouped.where(F.col("features") >= 2)


def collapsed_name_matches(population: DataFrame, features: DataFrame) -> DataFrame:
    """Which population names match a polygon name plainly, and which only once inner spaces collapse."""
    names = features.select(feature_property(NAME_KEY).alias("n")).where(F.col("n").isNotNull())
    plain = names.select(normalize_key("n").alias("_k")).distinct().withColumn("_p", F.lit(True))
    collapsed = names.select(collapsed_key("n").alias("_k")).distinct().withColumn("_c", F.lit(True))
    pop = population.where(F.col("name").isNotNull()).select("name").distinct()
    pop = pop.withColumn("_pk", normalize_key("name")).withColumn("_ck", collapsed_key("name"))
    out = pop.join(plain, pop["_pk"] == plain["_k"], "left").drop("_k")
    out = out.join(collapsed, out["_ck"] == collapsed["_k"], "left")
    return out.select(
        "name", F.coalesce("_p", F.lit(False)).alias("plain_match"),
        F.coalesce("_c", F.lit(False)).alias("collapsed_match"),
    )


def density_check(population: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Recompute density from population and area; flag published values that disagree."""
    computed = population_density("population_2023", "area")
    rows = population.select(
        "name", "population_2023", "area", F.col("population_density").alias("given_density"),
        computed.alias("computed_density"),
    )
    status = (
        F.when(F.col("given_density").isNull() | F.col("computed_density").isNull(), F.lit("missing"))
        .when(F.abs(F.col("given_density") - F.col("computed_density"))
              > F.lit(tolerance) * F.abs(F.col("computed_density")), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return rows.withColumn("status", status)


def zone_totals_all_time(zoned: DataFrame, zone: str = "community") -> DataFrame:
    """All-time incident rows per zone, the Unspecified group included."""
    return zoned.groupBy(zone).agg(F.count("*").alias("incident_count"))


def _population_by_exact_name(population: DataFrame) -> DataFrame:
    return population.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.max("population_density").alias("population_density"), F.count("*").alias("_rows")
    )


def counts_vs_density(zoned: DataFrame, population: DataFrame, categories=None, zone: str = "community",
                      category_col: str = "category") -> DataFrame:
    """Incidents per zone for the selected categories beside the published density.

    The zone is matched to population names exactly.  Aggregating first keeps
    the join at zone size.  ``_rows`` is the number of matching population rows.
    """
    chosen = zoned.where(F.col(category_col).isin(list(categories))) if categories else zoned
    counts = chosen.groupBy(zone).agg(F.count("*").alias("incident_count"))
    pop = _population_by_exact_name(population)
    joined = counts.join(pop, counts[zone] == pop["name"], "left")
    return joined.select(
        counts[zone].alias(zone), "incident_count", "population_density",
        F.coalesce("_rows", F.lit(0)).alias("_rows"),
    )


def density_points(zoned: DataFrame, population: DataFrame, by_category: bool = False, zone: str = "community",
                   category_col: str = "category") -> DataFrame:
    """Zone points (density x, count y) for the density views.

    Kept: zones whose name matches exactly one population row with a density.
    With ``by_category`` there is one point per (category, zone) with rows of
    that category, in a ``group_name`` column.
    """
    pop = _population_by_exact_name(population).where((F.col("_rows") == 1) & F.col("population_density").isNotNull())
    keys = [zone] + ([category_col] if by_category else [])
    rows = zoned.where(F.col(category_col).isNotNull()) if by_category else zoned
    counts = rows.groupBy(*keys).agg(F.count("*").alias("incident_count"))
    joined = counts.join(pop, counts[zone] == pop["name"], "inner")
    cols = [counts[zone].alias(zone), "incident_count", "population_density"]
    if by_category:
        cols.append(F.col(category_col).alias("group_name"))
    return joined.select(*cols)


def incidents_per_thousand(zoned: DataFrame, population: DataFrame, zone: str = "community") -> DataFrame:
    """All-time incidents per thousand residents, on stripped upper-case names."""
    totals = zone_totals_all_time(zoned, zone).where(F.col(zone) != UNSPECIFIED)
    totals = totals.withColumn("_k", normalize_key(zone))
    pop = population.where(F.col("name").isNotNull()).groupBy(normalize_key("name").alias("_k")).agg(
        F.when(F.count("*") == 1, F.first("population_2023")).alias("population_2023")
    )
    joined = totals.join(pop, "_k", "left")
    return joined.select(
        zone, "incident_count", "population_2023",
        ratio(F.col("incident_count") * 1000, "population_2023").alias("per_thousand"),
    )


def incidents_per_km2(zoned: DataFrame, features: DataFrame, zone: str = "community") -> DataFrame:
    """All-time incidents per square kilometre of the zone's looked-up area."""
    totals = zone_totals_all_time(zoned, zone).where(F.col(zone) != UNSPECIFIED)
    totals = totals.withColumn("_k", normalize_key(zone))
    lookup = area_lookup(features).select(F.col("name").alias("_k"), "area")
    joined = totals.join(lookup, "_k", "left")
    return joined.select(zone, "incident_count", "area", ratio("incident_count", "area").alias("per_km2"))


def zone_list_coverage(zone_list: DataFrame, features: DataFrame, zoned: DataFrame, zone: str = "community") -> DataFrame:
    """Each listed zone: whether it has a polygon, and its all-time incident count (0 when none)."""
    with_poly = features.where(F.col("geometry").isNotNull()).select(
        feature_property(NAME_KEY).alias("_n")
    ).where(F.col("_n").isNotNull()).distinct().withColumn("_p", F.lit(True))
    totals = zone_totals_all_time(zoned, zone)
    out = zone_list.join(with_poly, zone_list["community"] == with_poly["_n"], "left")
    out = out.join(totals, out["community"] == totals[zone], "left")
    return out.select(
        zone_list["community"].alias("community"), F.coalesce("_p", F.lit(False)).alias("has_polygon"),
        F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count"),
    )


def mercator_bounds(features: DataFrame) -> DataFrame:
    """Each feature's bounding box in web-mercator metres (EPSG:3857)."""
    table = feature_table(features).where(F.col("min_lon").isNotNull())
    return table.select(
        "feature_pos",
        G.mercator_x("min_lon").alias("min_x"), G.mercator_y("min_lat").alias("min_y"),
        G.mercator_x("max_lon").alias("max_x"), G.mercator_y("max_lat").alias("max_y"),
    )


def per_capita_trend(zoned: DataFrame, population: DataFrame, zone: str = "community") -> DataFrame:
    """Yearly incidents per thousand residents of each zone, and the change from the year before.

    Rates are scaled to 365 days by the year's dates with any incident in any zone, so partly covered years compare.  The
    population is that of the one row with the zone's name (white space around it and case don't count) in that
    year; several or none give no rate.  Incidents without a readable time and those outside all zones are left out.
    """
    date = F.to_date(parse_time_flexible("acci_time"))
    daily = zoned.select(zone, date.alias("date")).where("date is not null").groupBy(zone, "date").agg(F.count("*").alias("n")).withColumn("year", F.year("date"))
    days = daily.groupBy("year").agg(F.count_distinct("date").alias("observed_days"))
    yearly = daily.where(F.col(zone) != UNSPECIFIED).groupBy(zone, "year").agg(F.sum("n").alias("incidents"))
    residents = population.groupBy(normalize_key("name").alias("_key"), "year").agg(F.when(F.count("*") == 1, F.max("population")).alias("population"))
    rates = yearly.join(days, "year").withColumn("_key", normalize_key(zone)).join(residents, ["_key", "year"], "left").withColumn(
        "per_thousand", ratio(F.col("incidents") * 1000, "population") * 365 / F.col("observed_days"))
    before = F.max("per_thousand").over(Window.partitionBy(zone).orderBy("year").rangeBetween(-1, -1))
    return rates.select(zone, "year", "incidents", "observed_days", "population", "per_thousand", (F.try_divide("per_thousand", before) - 1).alias("change"))

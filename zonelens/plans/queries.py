"""The named queries: each takes a session and a folder of tables and returns a DataFrame.

Queries whose job writes tables publish them under the session's shared
folder (``spark.checkpoint.dir``), in a sub-folder keyed by the input folder.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.timeparts import parse_time_flexible, time_form, week_count
from zonelens.operators import (
    clusters, enrich, history, learn, nearby, neighbours, outbreaks, panel, profiles, quality, roads, shifts, sketches, spatial, views,
)
from zonelens.operators.spatial import ZoneIndex
from zonelens.session import balanced, input_version, output_folder, stored
from zonelens.sources.tables import read_table, read_report_stream

START, END = panel.STUDY_START, panel.STUDY_END
PUBLISHED = dt.datetime(2024, 9, 19)  # the published panel knows the reports received before
HOURS = (7, 9)  # hour-of-day selection of the category views, inclusive


def _reports(spark, d):
    return balanced(read_table(spark, d, "incident_reports"))


def _features(spark, d):
    return read_table(spark, d, "zone_features")


def _population(spark, d):
    return read_table(spark, d, "zone_population")


_INDEXES: dict = {}


def _index(spark, d) -> ZoneIndex:
    """The zone index of a folder, built once per application while its zone file stays the same."""
    key = (spark.sparkContext.applicationId, input_version(spark, f"{d.rstrip('/')}/zone_features.parquet"))
    if key not in _INDEXES:
        _INDEXES[key] = ZoneIndex.build(_features(spark, d))
    return _INDEXES[key]


def _zoned(spark, d) -> DataFrame:
    return spatial.assign_zones(_reports(spark, d), _index(spark, d))


def _panel(spark, d) -> DataFrame:
    return panel.weekly_panel(_zoned(spark, d), START, END)


def _totals(spark, d) -> DataFrame:
    return panel.weekly_totals(_panel(spark, d), START, END)


def _points(spark, d) -> DataFrame:
    return enrich.density_points(_zoned(spark, d), _population(spark, d))


# Zone assignment and the spatial audits


def overlapping_zone_incidents(spark, d):
    return spatial.overlap_pair_counts(_reports(spark, d), _index(spark, d))


def boundary_incident_audit(spark, d):
    return spatial.boundary_counts(_reports(spark, d), _index(spark, d))


def unspecified_nearest_zone(spark, d):
    outside = spatial.unzoned_points(_reports(spark, d), _index(spark, d)).select("acci_id", "acci_x", "acci_y")
    return spatial.nearest_zones(stored(outside, "outside-zones"), _features(spark, d))


def spatial_grid_counts(spark, d):
    return spatial.grid_counts(_reports(spark, d))


def hot_cell_clusters(spark, d):
    return clusters.hot_cell_clusters(_reports(spark, d))


def road_segment_hotspots(spark, d):
    return roads.segment_hotspots(_reports(spark, d), read_table(spark, d, "road_segments"))


def secondary_incidents(spark, d):
    return nearby.secondary_incidents(quality.latest_reports(_reports(spark, d)))


def neighbouring_zone_clusters(spark, d):
    return neighbours.zone_clusters(_reports(spark, d), _features(spark, d))


def space_time_outbreaks(spark, d):
    current = panel.with_week(quality.latest_reports(_reports(spark, d)), START).where(panel.in_study(START, END))
    return outbreaks.outbreaks(current, last_week=week_count(START, END))


# The weekly panel and what is derived from it


def weekly_totals(spark, d):
    return _totals(spark, d)


def observed_zone_list(spark, d):
    return panel.observed_zones(_zoned(spark, d), START, END)


def weekly_run_audit(spark, d):
    return panel.run_audit(_zoned(spark, d), START, END)


def panel_preview(spark, d):
    return panel.preview(_panel(spark, d), 10)


def zone_map_totals(spark, d):
    return views.zone_map_totals(_panel(spark, d), _features(spark, d))


def weekly_trend(spark, d):
    return views.weekly_trend(_panel(spark, d))


def zone_level_shifts(spark, d):
    return shifts.level_shifts(_panel(spark, d))


def weekly_count_forecast(spark, d):
    return learn.forecast_weekly(_panel(spark, d), horizon=4, last_week=week_count(START, END), study_start=START)


def approx_distinct_ids_per_zone_week(spark, d):
    rows = panel.with_week(_zoned(spark, d), START).where(panel.in_study(START, END))
    out = sketches.approx_distinct_ids(rows, ("community", "week_index"))
    return out.select("community", F.col("week_index").cast("int"), F.col("distinct_ids").cast("long"))


def zone_incident_totals(spark, d):
    return enrich.zone_totals_all_time(_zoned(spark, d))


# Daily and hourly profiles


def zone_daily_counts(spark, d):
    return profiles.daily_counts(_zoned(spark, d))


def zone_hourly_counts(spark, d):
    return profiles.hourly_counts(_zoned(spark, d))


def zone_active_days(spark, d):
    return profiles.active_days(_zoned(spark, d))


def weekday_weekend_hourly_profile(spark, d):
    return profiles.hourly_profile(_reports(spark, d))


def major_incident_hourly_profile(spark, d):
    return profiles.hourly_profile(_reports(spark, d), categories={"Major"})


def day_type_date_counts(spark, d):
    return profiles.day_type_dates(_reports(spark, d))


def weekday_hour_heatmap(spark, d):
    return profiles.weekday_hour_profile(_reports(spark, d))


def peak_hours(spark, d):
    return profiles.peak_hours(_reports(spark, d))


# Category views

def hour_range_category_counts(spark, d):
    return views.category_counts(_reports(spark, d), HOURS)


def hour_range_category_share(spark, d):
    return views.category_share(_reports(spark, d), HOURS)


def category_stack_offsets(spark, d):
    return views.stack_offsets(views.category_counts(_reports(spark, d)))


def ranked_categories(spark, d):
    return views.rank_categories(views.category_counts(_reports(spark, d)))


# Zones, population and density

def zone_feature_table(spark, d):
    return enrich.feature_table(_features(spark, d))


def zone_area_lookup(spark, d):
    return enrich.area_lookup(_features(spark, d))


def unmatched_population_zones(spark, d):
    return enrich.unmatched_zones(_population(spark, d), _features(spark, d))


def zone_name_conflicts(spark, d):
    return enrich.name_conflicts(_features(spark, d))


def collapsed_name_matches(spark, d):
    return enrich.collapsed_name_matches(_population(spark, d), _features(spark, d))


def density_consistency_check(spark, d):
    return enrich.density_check(_population(spark, d))


def zone_bounds_web_mercator(spark, d):
    return enrich.mercator_bounds(_features(spark, d))


def zone_list_coverage(spark, d):
    return enrich.zone_list_coverage(read_table(spark, d, "zone_list"), _features(spark, d), _zoned(spark, d))


def incidents_per_thousand_residents(spark, d):
    return enrich.incidents_per_thousand(_zoned(spark, d), _population(spark, d))


def incidents_per_square_km(spark, d):
    return enrich.incidents_per_km2(_zoned(spark, d), _features(spark, d))


def counts_vs_density(spark, d):
    return enrich.counts_vs_density(_zoned(spark, d), _population(spark, d)).drop("_rows")


def time_of_day_views(spark, d):
    """Linked views with Minor and Other selected on one side and the hours from 7 to 19 on the other."""
    return views.time_of_day_views(_reports(spark, d), ["Minor", "Other"], (7, 19))


def density_views(spark, d):
    """Linked views with Major incidents selected."""
    return views.density_views(_zoned(spark, d), _population(spark, d), ["Major"])


def space_time_views(spark, d):
    """Linked views with half a year of weeks selected on one side and three zones on the other."""
    return views.space_time_views(_panel(spark, d), _features(spark, d), ["DUNE 1", "CAFÉ ROW", spatial.UNSPECIFIED],
                                  (dt.date(2024, 3, 7), dt.date(2024, 8, 29)))


def zone_per_capita_trend(spark, d):
    return enrich.per_capita_trend(_zoned(spark, d), read_table(spark, d, "zone_population_yearly"))


# Report quality

def strict_time_check(spark, d):
    return quality.strict_time_offenders(_reports(spark, d))


def flexible_time_parse(spark, d):
    r = _reports(spark, d)
    return r.select("acci_id", "acci_time", parse_time_flexible("acci_time").alias("incident_time"),
                    time_form("acci_time").alias("form"))


def ingest_incident_reports(spark, d):
    out = output_folder(spark, d)
    typed, _ = quality.ingest_reports(_reports(spark, d), f"{out}/typed_incidents", f"{out}/quarantine")
    return spark.read.parquet(typed)


def quarantine_bad_reports(spark, d):
    out = output_folder(spark, d)
    _, bad = quality.ingest_reports(_reports(spark, d), f"{out}/typed_incidents", f"{out}/quarantine")
    return spark.read.parquet(bad)


def duplicate_report_audit(spark, d):
    return quality.duplicate_audit(_reports(spark, d))


def latest_incident_reports(spark, d):
    return quality.upsert_current_reports(_reports(spark, d), output_folder(spark, d, "current_reports"), "whole table")


def weekly_reporting_completeness(spark, d):
    return history.reporting_completeness(_reports(spark, d))


def revise_published_panel(spark, d):
    """The panel as published with the reports until 18 September 2024, then revised by the later deliveries."""
    out, reports, later = output_folder(spark, d, "revised_panel", uuid.uuid4().hex), _reports(spark, d), F.col("received_at") >= F.lit(PUBLISHED)
    history.deliver_reports(reports.where(~later), out, "published")
    published = history.refresh_panel(spark, out, _index(spark, d))
    for _ in range(2):  # a repeated delivery has no effect
        history.deliver_reports(reports.where(later), out, "later")
        revised = history.refresh_panel(spark, out, _index(spark, d))
    return history.panel_changes(published, revised)


def normalized_incident_names(spark, d):
    return quality.normalized_names(_reports(spark, d))


def categorize_incidents(spark, d):
    out = quality.categorize(_reports(spark, d), read_table(spark, d, "category_rules"))
    return out.select("acci_id", "acci_name", "rule_id", "derived_category")


def category_name_disagreement(spark, d):
    return quality.category_disagreement(_reports(spark, d), read_table(spark, d, "category_rules"))


def category_name_classifier(spark, d):
    reports = _reports(spark, d)
    model = learn.naive_bayes_train(reports)
    todo = reports.where(F.col("category").isNull() & F.col("acci_name").isNotNull()).select("acci_id", "acci_name")
    return learn.naive_bayes_predict(todo, model).select("acci_id", "acci_name", "predicted_category")


def report_delay_summary(spark, d):
    return quality.delay_summary(_reports(spark, d))


def approx_report_delay_quantiles(spark, d):
    return sketches.approx_quantiles(quality.delay_rows(_reports(spark, d)), "delay", "month")


def frequent_incident_names(spark, d):
    return sketches.frequent_values(_reports(spark, d), "acci_name", 0.01)


def event_calendar_parse(spark, d):
    return quality.parse_calendar(read_table(spark, d, "traffic_calendar"))


def calendar_event_incidents(spark, d):
    return quality.event_incidents(_reports(spark, d), read_table(spark, d, "traffic_calendar"))


def event_uplift(spark, d):
    return quality.event_uplift(_reports(spark, d), read_table(spark, d, "traffic_calendar"))


def incident_location_kmeans(spark, d):
    return learn.kmeans_locations(_reports(spark, d), k=8)


# Streaming and incremental jobs

def streaming_zone_week_counts(spark, d):
    from zonelens.streaming import jobs as stream
    out = output_folder(spark, d, "stream_zone_week")
    reports = read_report_stream(spark, f"{d.rstrip('/')}/incident_reports.parquet")
    stream.zone_week_counts_stream(reports, _index(spark, d), out, START, END)
    return stream.zone_week_counts_result(spark, out, START)


def streaming_hourly_profile(spark, d):
    from zonelens.streaming import jobs as stream
    out = output_folder(spark, d, "stream_hourly")
    stream.hourly_profile_stream(read_report_stream(spark, f"{d.rstrip('/')}/incident_reports.parquet"), out)
    return stream.hourly_profile_result(spark, out)


def streaming_arrival_lateness(spark, d):
    from zonelens.streaming import jobs as stream
    out = output_folder(spark, d, "stream_lateness")
    stream.arrival_lateness_stream(read_report_stream(spark, f"{d.rstrip('/')}/incident_reports.parquet"), out)
    stream.close_arrival_windows(spark, out)
    return stream.arrival_lateness_result(spark, out)


def restartable_zone_assignment(spark, d, runs: int = 4):
    from zonelens.streaming import incremental
    out = output_folder(spark, d, "incremental_zones")
    reports = read_table(spark, d, "incident_reports")
    files = incremental.delivered_files(reports)
    incremental.zone_all_files(balanced(reports), _index(spark, d), out, max(1, math.ceil(files.count() / runs)), files=files)
    return incremental.zoned_so_far(spark, out)

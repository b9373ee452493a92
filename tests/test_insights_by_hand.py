"""Small tables whose results are worked out by hand, with ties and nulls."""

import datetime as dt
import math

import pytest

from zonelens.operators import enrich, panel, profiles

DAY = dt.date(2024, 1, 4)
POINTS = "community string, incident_count long, population_density double"


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def weekly(spark):
    counts = {"A": [3, 0, 5], "B": [3, 0, 7], "C": [1, 0, 5], None: [4, 0, 0]}
    return spark.createDataFrame([(z, w, DAY + dt.timedelta(weeks=w - 1), n) for z, c in counts.items() for w, n in enumerate(c, 1)],
                                 "community string, week_index int, week_start date, accident_count long")


def totals(spark, counts):
    return spark.createDataFrame([(w, DAY + dt.timedelta(weeks=w - 1), n) for w, n in enumerate(counts, 1)], "week_index int, week_start date, accident_count long")


def test_counts_beside_density(spark):
    zoned = spark.createDataFrame([("A", "Major"), ("A", "Minor"), ("A", None), ("B", "Major"), ("Unspecified", "Major")], "community string, category string")
    people = spark.createDataFrame([("A", 3.0), ("A", 5.0), ("b", 1.0), (None, 2.0)], "name string, population_density double")
    assert rows(enrich.counts_vs_density(zoned, people), "community") == [("A", 3, 5.0, 2), ("B", 1, None, 0), ("Unspecified", 1, None, 0)]
    assert rows(enrich.counts_vs_density(zoned, people, ["Major"]), "community") == [("A", 1, 5.0, 2), ("B", 1, None, 0), ("Unspecified", 1, None, 0)]
    assert rows(enrich.zone_totals_all_time(zoned), "community") == [("A", 3), ("B", 1), ("Unspecified", 1)]


def test_zones_days_and_hours(spark):
    times = [("A", "1/2/2024 10:59"), ("A", "01/02/2024 10:00"), ("A", "3/2/2024 0:05"), ("B", "2/2/2024 23:00"), ("B", "junk"), ("C", None), (None, "1/2/2024 1:00"), ("D", "1/2/2020 1:00")]
    zoned = spark.createDataFrame(times, "community string, acci_time string")
    assert rows(profiles.active_days(zoned), "community") == [("A", 2, dt.date(2024, 2, 1), dt.date(2024, 2, 3)), ("B", 1, dt.date(2024, 2, 2), dt.date(2024, 2, 2)),
                                                              ("D", 1, dt.date(2020, 2, 1), dt.date(2020, 2, 1))]
    assert rows(profiles.hourly_counts(zoned), "community", "hour") == [("A", 0, 1), ("A", 10, 2), ("B", 23, 1), ("D", 1, 1)]
    assert rows(panel.observed_zones(zoned), "community") == [(None,), ("A",), ("B",)]


def test_preview_is_in_key_order(weekly):
    assert [(r[0], r[1], r[2]) for r in rows(panel.preview(weekly, 4), "position")] == [(1, "A", 1), (2, "A", 2), (3, "A", 3), (4, "B", 1)]

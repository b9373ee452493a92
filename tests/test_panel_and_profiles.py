import datetime as dt

import pytest

from zonelens.functions.timeparts import parse_time_strict
from zonelens.operators import panel as P
from zonelens.operators import profiles as R
from zonelens.operators import views as V

START, END = "2024-01-04", "2024-01-24"

# Nine incidents (id, time, zone, category) covering the edges of a three-week study period.
NINE = [
    ("1", "03/01/2024 23:59", "A", "Minor"),
    ("2", "04/01/2024 0:00", "A", "Minor"),
    ("3", "04/01/2024 08:15", "A", "Major"),
    ("4", "06/01/2024 08:30", "B", "Minor"),
    (None, "07/01/2024 08:45", "B", "Other"),
    ("6", "10/01/2024 23:59", None, "Minor"),
    ("7", "24/01/2024 08:00", "A", "Minor"),
    ("8", "25/01/2024 0:00", "C", "Major"),
    ("9", "31/02/2024 10:00", "A", "Minor"),
]


@pytest.fixture()
def nine(spark):
    return spark.createDataFrame(NINE, "acci_id string, acci_time string, community string, category string")


def as_map(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_weekly_panel_zero_fills_and_keeps_the_null_zone(nine):
    panel = P.weekly_panel(nine, START, END)
    got = as_map(panel, ["community", "week_index"], "accident_count")
    assert got == {("A", 1): 2, ("A", 2): 0, ("A", 3): 1, ("B", 1): 1, ("B", 2): 0, ("B", 3): 0,
                   (None, 1): 1, (None, 2): 0, (None, 3): 0}
    starts = {r["week_index"]: r["week_start"] for r in panel.collect()}
    assert starts == {1: dt.date(2024, 1, 4), 2: dt.date(2024, 1, 11), 3: dt.date(2024, 1, 18)}


def test_last_week_is_kept_whole(nine):
    short = as_map(P.weekly_panel(nine, START, "2024-01-18"), ["community", "week_index"], "accident_count")
    assert short == as_map(P.weekly_panel(nine, START, END), ["community", "week_index"], "accident_count")


def test_totals_keep_zero_weeks_and_trend_drops_them(nine):
    panel = P.weekly_panel(nine, START, END)
    assert as_map(P.weekly_totals(panel, START, END), ["week_index"], "accident_count") == {(1,): 4, (2,): 0, (3,): 1}
    trend = as_map(V.weekly_trend(panel), ["week_start"], "accident_count")
    assert trend == {(dt.date(2024, 1, 4),): 4, (dt.date(2024, 1, 18),): 1}


def test_totals_exist_for_an_empty_input(spark):
    empty = spark.createDataFrame([], "acci_id string, acci_time string, community string")
    totals = P.weekly_totals(P.weekly_panel(empty, START, "2024-02-14"), START, "2024-02-14")
    assert [r["accident_count"] for r in totals.orderBy("week_index").collect()] == [0] * 6


def test_run_audit(nine):
    row = P.run_audit(nine, START, END).first().asDict()
    assert row == {"rows_read": 9, "unparsed_times": 1, "planned_weeks": 3, "rows_in_range": 6,
                   "panel_rows": 9, "panel_total": 5}


def test_daily_and_hourly_averages(nine):
    rows = nine.where("acci_id IS NULL OR acci_id != '9'")
    daily = as_map(R.avg_per_day(rows), ["community"], "avg_per_day")
    assert daily == {("A",): pytest.approx(4 / 3), ("B",): 1.0, ("C",): 1.0}
    hourly = {k: v for k, v in as_map(R.avg_per_hour(rows), ["community", "hour"], "avg_per_hour").items() if k[0] == "A"}
    assert hourly == {("A", 0): pytest.approx(1 / 3), ("A", 8): pytest.approx(2 / 3), ("A", 23): pytest.approx(1 / 3)}
    total = sum(v for (z, _), v in as_map(R.avg_per_hour(rows), ["community", "hour"], "avg_per_hour").items() if z == "A")
    assert total == pytest.approx(daily[("A",)])


def test_day_type_profile_divides_by_all_dates(nine):
    dates = as_map(R.day_type_dates(nine), ["day_type"], "dates")
    assert dates == {("Weekday",): 5, ("Weekend",): 2}
    profile = as_map(R.hourly_profile(nine), ["day_type", "hour"], "avg_incidents")
    assert profile == {("Weekday", 0): 0.4, ("Weekday", 8): 0.4, ("Weekday", 23): 0.4, ("Weekend", 8): 1.0}
    major = as_map(R.hourly_profile(nine, {"Major"}), ["day_type", "hour"], "avg_incidents")
    assert major == {("Weekday", 0): 0.2, ("Weekday", 8): 0.2}


def test_category_share_after_the_hour_filter(nine):
    share = as_map(V.category_share(nine, (7.5, 8.5), time=parse_time_strict("acci_time")), ["category"], "share")
    assert share == {("Minor",): 0.5, ("Major",): 0.25, ("Other",): 0.25}


def test_stack_offsets_and_ranks(nine):
    counts = V.category_counts(nine)
    stack = {r["category"]: (r["stack_start"], r["stack_end"]) for r in V.stack_offsets(counts).collect()}
    assert stack == {"Major": (0, 2), "Minor": (2, 8), "Other": (8, 9)}
    ranks = {r["category"]: r["rank"] for r in V.rank_categories(counts).collect()}
    assert ranks == {"Minor": 1, "Major": 2, "Other": 3}


def test_peak_hours_tie_to_the_smaller_hour(nine):
    got = {r["day_type"]: (r["busiest_hour"], r["busiest_count"], r["quietest_hour"], r["quietest_count"])
           for r in R.peak_hours(nine).collect()}
    assert got == {"Weekday": (0, 2, 0, 2), "Weekend": (8, 2, 8, 2)}

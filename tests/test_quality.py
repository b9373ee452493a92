import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from frames import diff, rows_of
from zonelens.operators import quality as Q
from zonelens.sources import read_table


def test_every_row_lands_in_exactly_one_output(spark, odd):
    reports = read_table(spark, odd, "incident_reports")
    typed, bad = Q.typed_reports(reports), Q.quarantined_reports(reports)
    assert typed.count() + bad.count() == reports.count()
    reasons = dict(Counter(r["reason"] for r in bad.collect()))
    assert set(reasons) <= {"missing_id", "bad_time", "missing_point"}


def test_duplicate_audit_on_made_up_rows(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 12)
    rows = [
        ("1", "01/01/2024 10:00", "Fire", 1.0, 2.0, "Major", t, "a"),
        ("1", "01/01/2024 10:00", "Fire", 1.0, 2.0, "Major", t, "a"),
        ("1", "01/01/2024 10:00", "Fire", 1.0, 2.0, "Major", t + dt.timedelta(days=1), "b"),
        ("2", "01/01/2024 10:00", None, 1.0, 2.0, "Minor", t, "a"),
        ("2", "01/01/2024 10:05", None, 1.0, 2.0, "Minor", t, "b"),
        ("3", None, None, None, None, None, t, "a"),
        (None, "x", None, None, None, None, t, "a"),
        (None, "x", None, None, None, None, t, "a"),
    ]
    from zonelens.sources.tables import INCIDENT_REPORTS
    df = spark.createDataFrame(rows, INCIDENT_REPORTS)
    assert Q.duplicate_audit(df).first().asDict() == {
        "total_rows": 8, "null_ids": 2, "exact_repeats": 2, "repeated_ids": 2, "conflicting_ids": 1}


def test_upsert_in_any_batches_equals_one_pass(spark, small, scratch):
    reports = read_table(spark, small, "incident_reports")
    one_pass = rows_of(Q.latest_reports(reports))
    for order in ((0, 1, 2), (2, 1, 0)):
        table = f"{scratch}/current-{order[0]}"
        for part in order:  # rows of one file fall into several batches
            batch = reports.where(F.pmod(F.xxhash64("acci_id", "received_at", "acci_time"), F.lit(3)) == part)
            out = Q.upsert_current_reports(batch, table, f"batch {part}")
        assert diff(rows_of(out), one_pass) is None
        assert diff(rows_of(Q.upsert_current_reports(batch, table, f"batch {part}")), one_pass) is None


def test_categorize_with_thousands_of_rules(spark):
    rules = spark.createDataFrame([(k, k, f"word{k}.", f"L{k}") for k in range(2500)], "rule_id bigint, priority int, keyword string, label string")
    names = spark.createDataFrame([("a word2400. word7.",), ("word2499.",)], "acci_name string")
    assert [r["rule_id"] for r in Q.categorize(names, rules).collect()] == [7, 2499]


def test_categorize_prefers_priority_then_rule_id(spark):
    rules = spark.createDataFrame([(5, 20, "fire", "Major"), (3, 10, "vehicle", "Other"), (1, 10, "car", "Minor")],
                                  "rule_id bigint, priority int, keyword string, label string")
    names = spark.createDataFrame([("Car FIRE",), ("vehicle fire",), ("car vehicle",), ("nothing",), (None,)], "acci_name string")
    got = [(r["rule_id"], r["derived_category"]) for r in Q.categorize(names, rules).collect()]
    assert got == [(1, "Minor"), (3, "Other"), (1, "Minor"), (None, "Other"), (None, "Other")]


def test_category_does_not_depend_on_name_case(spark, small):
    reports = read_table(spark, small, "incident_reports")
    rules = read_table(spark, small, "category_rules")
    a = Q.categorize(reports, rules).select("derived_category")
    b = Q.categorize(reports.withColumn("acci_name", F.upper("acci_name")), rules).select("derived_category")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_normalized_names_ignore_case_and_spacing(spark):
    names = spark.createDataFrame([("Rear-end  collision",), (" rear-end collision ",), ("REAR-END COLLISION",), (None,)],
                                  "acci_name string")
    got = {r["name_key"]: (r["incidents"], r["spellings"]) for r in Q.normalized_names(names).collect()}
    assert got == {"rear-end collision": (3, 3), None: (1, 0)}


def test_calendar_parse_and_event_counts(spark):
    cal = spark.createDataFrame([("01/01/2024 8:00", "01/01/2024 9:59", "Rush", "x"), ("02/01/2024 10:00", "01/01/2024 10:00", "Bad", None),
                                 ("31/02/2024 1:00", "01/03/2024 1:00", "Impossible", None), ("01/01/2024 8:00", "01/01/2024 9:59", "Rush", "x")],
                                "start_text string, end_text string, event string, traffic_impact string")
    parsed = Q.parse_calendar(cal).collect()
    assert [(r["event"], r["duration_minutes"], r["valid"]) for r in parsed] == [
        ("Rush", 119, True), ("Bad", -1440, False), ("Impossible", None, False), ("Rush", 119, True)]
    reports = spark.createDataFrame([("01/01/2024 8:00",), ("01/01/2024 9:59",), ("01/01/2024 10:00",), ("01/01/2024 9:00",)],
                                    "acci_time string")
    got = [(r["event"], r["incidents"], r["incidents_per_hour"]) for r in Q.event_incidents(reports, cal).collect()]
    assert got == [("Rush", 3, pytest.approx(3 / (119 / 60 + 1 / 60)))]


def test_event_uplift_compares_with_the_weeks_around(spark):
    calendar = spark.createDataFrame([
        ("match", "10/01/2024 10:00", "10/01/2024 11:59", "high"), ("match", "10/01/2024 10:00", "10/01/2024 11:59", "high"),
        ("fair", "10/01/2024 00:00", "17/01/2024 00:00", None), ("quiet", "01/06/2024 00:00", "01/06/2024 01:00", None),
        ("backwards", "10/01/2024 10:00", "09/01/2024 10:00", None)],
        "event string, start_text string, end_text string, traffic_impact string")
    times = ["10/01/2024 10:00", "10/01/2024 11:59", "10/01/2024 11:59", "10/01/2024 12:00", "03/01/2024 10:30", "no time", None]
    rows = spark.createDataFrame([(t,) for t in times], "acci_time string")
    got = {r["event"]: tuple(r)[3:] for r in Q.event_uplift(rows, calendar).collect()}
    assert got["match"] == (3, 1.5, 1, 0.5, 3.0)  # the week after has no reports at all, so its hours don't count
    assert got["fair"] == (4, 4 / 24, 0, 0.0, None)  # moved by two weeks, as one would share its last minute
    assert got["quiet"] == (0, None, 0, None, None)
    assert set(got) == {"match", "fair", "quiet"}

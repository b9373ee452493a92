import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonelens.functions import timeparts as T

D = dt.datetime


def parse(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_strict_parse_accepts_day_first_with_short_parts(spark):
    got = parse(spark, ["04/01/2024 0:00", "5/3/2024 7:05", "29/02/2024 23:59", "03/01/2024 23:59"], T.parse_time_strict)
    assert got == [D(2024, 1, 4, 0, 0), D(2024, 3, 5, 7, 5), D(2024, 2, 29, 23, 59), D(2024, 1, 3, 23, 59)]


def test_a_final_line_break_is_not_part_of_a_time(spark):
    assert parse(spark, ["12/03/2024 10:30\n", "12/03/2024 10:30\r\n"], T.parse_time_strict) == [None, None]


def test_strict_parse_rejects_everything_else(spark):
    bad = ["31/02/2024 10:00", "29/02/2023 10:00", "01/13/2024 10:00", "1/1/2024 24:00", "1/1/2024 23:60",
           " 1/1/2024 10:00", "1/1/2024 10:00:00", "2024-01-01 10:00:00", "", "unknown", None, "1/1/24 10:00",
           "001/1/2024 10:00", "1/1/20244 10:00"]
    assert parse(spark, bad, T.parse_time_strict) == [None] * len(bad)


def test_flexible_parse_forms_in_order(spark):
    texts = ["  5/3/2024 7:05  ", "05/03/2024 07:05:09", "2024-03-05 07:05:09", "2024-3-5 7:05", "31/02/2024 10:00",
             " 05/03/2024 07:05\t", "1/1/2024 10:00:60", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(T.parse_time_flexible("t"), T.time_form("t")).collect()]
    assert got == [
        (D(2024, 3, 5, 7, 5), "day_first"), (D(2024, 3, 5, 7, 5, 9), "day_first_seconds"),
        (D(2024, 3, 5, 7, 5, 9), "iso"), (D(2024, 3, 5, 7, 5), "iso"), (None, None),
        (D(2024, 3, 5, 7, 5), "day_first"), (None, None), (None, None),
    ]


def test_strict_text_parses_to_the_same_instant_flexibly(spark, small):
    from zonelens.sources import read_table
    r = read_table(spark, small, "incident_reports")
    mismatched = r.where(T.parse_time_strict("acci_time").isNotNull()).where(
        ~T.parse_time_strict("acci_time").eqNullSafe(T.parse_time_flexible("acci_time"))).count()
    assert mismatched == 0


def test_strict_run_stops_on_bad_times(spark):
    ok = spark.createDataFrame([("1/1/2024 10:00",)], "acci_time string")
    T.require_strict_times(ok)
    bad = spark.createDataFrame([("1/1/2024 10:00",), ("31/02/2024 10:00",)], "acci_time string")
    with pytest.raises(ValueError):
        T.require_strict_times(bad)


def test_week_index_anchors_on_start_and_day_minus_one_is_week_zero(spark):
    df = spark.createDataFrame([(D(2024, 1, 3, 23, 59),), (D(2024, 1, 4, 0, 0),), (D(2024, 1, 10, 23, 59),),
                                (D(2024, 1, 11),), (D(2024, 1, 24, 8),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(T.week_index("ts", "2024-01-04")).collect()]
    assert got == [0, 1, 1, 2, 3]
    assert T.week_count("2024-01-04", "2024-01-24") == 3
    assert T.week_count("2024-01-04", "2024-01-18") == 3
    assert T.week_count("2023-03-09", "2024-09-25") == 81
    with pytest.raises(ValueError):
        T.week_count("2024-01-24", "2024-01-04")


def test_day_type_and_iso_weekday(spark):
    df = spark.createDataFrame([(D(2024, 1, 6),), (D(2024, 1, 7),), (D(2024, 1, 8),)], "ts timestamp_ntz")
    got = [tuple(r) for r in df.select(T.day_type("ts"), T.iso_weekday("ts")).collect()]
    assert got == [("Weekend", 6), ("Weekend", 7), ("Weekday", 1)]


def test_wall_clock_instant_round_trip_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(D(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
        back = df.select(T.instant_wall_clock(T.wall_clock_instant("ts"))).first()[0]
        assert back == D(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_differences_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(D(2024, 3, 10, 1, 30), D(2024, 3, 10, 2, 30, 15))], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(T.micros_between("a", "b")).first()[0] == 3_615_000_000
        assert df.select(T.micros_to_ntz(T.ntz_micros("b"))).first()[0] == D(2024, 3, 10, 2, 30, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_keeps_wall_clock_inside_a_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = parse(spark, ["10/03/2024 2:30", " 2024-03-10 02:30:15 "], T.parse_time_flexible)
        assert got == [D(2024, 3, 10, 2, 30), D(2024, 3, 10, 2, 30, 15)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

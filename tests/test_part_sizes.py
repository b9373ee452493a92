"""What one task reads or keeps must not grow with the table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from frames import diff, rows_of
from zonelens import session
from zonelens.operators import history, learn, nearby, quality
from zonelens.sources import committed
from zonelens.sources.tables import INCIDENT_REPORTS, read_csv


def reports(spark, n):
    """Reports in one partition; every fourth id comes twice."""
    return spark.createDataFrame([(str(i * 3 // 4), "01/02/2024 10:00", f"a\n{i}", i / 64, i / 32, "Minor", dt.datetime(2024, 2, 2, 0, i // 60, i % 60), "f") for i in range(n)],
                                 INCIDENT_REPORTS).coalesce(1)


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_current_reports_are_merged_in_small_parts(spark, monkeypatch):
    rows = reports(spark, 1200)
    whole = rows_of(quality.latest_reports(rows))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    merged = quality.latest_reports(rows)
    assert len(whole) == 900 and diff(rows_of(merged), whole) is None and largest_part(merged) < 40


def test_completeness_sorts_each_report_once(spark, monkeypatch):
    rows = reports(spark, 400)
    whole = rows_of(history.reporting_completeness(rows, "2024-01-25", "2024-02-20", 2))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    computed = []
    monkeypatch.setattr(history, "stored", lambda df, name: computed.append(name) or session.stored(df, name))
    assert diff(rows_of(history.reporting_completeness(rows, "2024-01-25", "2024-02-20", 2)), whole) is None and computed == ["held-spans"]


def test_a_merged_part_may_hold_an_id_twice(spark, scratch):
    rows = reports(spark, 40)
    for k in range(2):
        quality.upsert_current_reports(rows.where(F.second("received_at") % 2 == k), scratch, str(k))
    assert committed.compact(spark, scratch, spark.read.parquet(*committed.committed_paths(spark, scratch)).schema) == 1
    assert diff(rows_of(quality.current_reports(spark, scratch)), rows_of(quality.latest_reports(rows))) is None


def test_a_delivery_alone_is_not_merged_again(spark, scratch, monkeypatch):
    quality.upsert_current_reports(reports(spark, 40), scratch, "all")
    monkeypatch.setattr(quality, "merge_versions", None)
    assert quality.current_reports(spark, scratch).count() == 30


def test_points_are_clustered_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert largest_part(learn.dealt(reports(spark, 1200))) < 20
    assert sum(r.incidents for r in learn.kmeans_locations(reports(spark, 400), k=2).collect()) == 400


def test_csv_files_stay_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(committed, "CSV_ROWS", 10)
    rows = reports(spark, 95)
    path = committed.publish(rows, scratch, fmt="csv")
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 10
    assert diff(rows_of(read_csv(spark, path, INCIDENT_REPORTS, multi_line=True)), rows_of(rows)) is None


def test_secondary_incidents_make_no_pairs(spark, monkeypatch):
    rows = reports(spark, 600).withColumn("acci_time", F.format_string("01/02/2024 10:%02d", F.second("received_at"))).withColumn("acci_x", F.col("acci_x") % 1 / 32).withColumn("acci_y", F.lit(0.0))
    current = quality.latest_reports(rows)
    whole = rows_of(nearby.secondary_incidents(current))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    found = nearby.secondary_incidents(current)
    assert diff(rows_of(found), whole) is None and len(whole) > 100
    assert "Join" not in found._jdf.queryExecution().toString()

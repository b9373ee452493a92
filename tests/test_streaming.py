import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import diff, rows_of
from zonelens.operators import panel as P
from zonelens.operators import profiles as R
from zonelens.operators import spatial as S
from zonelens.sources import read_table
from zonelens.sources.tables import read_report_stream
from zonelens.streaming import incremental
from zonelens.streaming import jobs as J


def land(source: str, landing: str, groups: int, only=None):
    """Split the report table into delivery files by source file, as they would land."""
    table = pq.read_table(os.path.join(source, "incident_reports.parquet"))
    files = sorted(set(table.column("source_file").to_pylist()))
    chunks = [files[i * len(files) // groups:(i + 1) * len(files) // groups] for i in range(groups)]
    os.makedirs(landing, exist_ok=True)
    for i, chunk in enumerate(chunks):
        if only is not None and i not in only:
            continue
        part = table.filter(pc.is_in(table.column("source_file"), value_set=__import__("pyarrow").array(chunk)))
        pq.write_table(part, os.path.join(landing, f"delivery_{i:03d}.parquet"))


@pytest.fixture()
def landing(scratch):
    return os.path.join(scratch, "landing")


def test_zone_week_counts_survive_a_restart(spark, small, landing, scratch):
    feats = read_table(spark, small, "zone_features")
    out = os.path.join(scratch, "counts")
    land(small, landing, 5, only={0, 1, 2})
    J.zone_week_counts_stream(read_report_stream(spark, landing, max_files_per_trigger=1), feats, out)
    land(small, landing, 5, only={3, 4})
    J.zone_week_counts_stream(read_report_stream(spark, landing, max_files_per_trigger=2), feats, out)
    J.zone_week_counts_stream(read_report_stream(spark, landing, max_files_per_trigger=2), feats, out)
    batch = P.weekly_panel(S.assign_zones(read_table(spark, small, "incident_reports"), feats)).where("accident_count > 0")
    assert diff(rows_of(J.zone_week_counts_result(spark, out)), rows_of(batch)) is None


def test_hourly_profile_stream_equals_batch(spark, small, landing, scratch):
    out = os.path.join(scratch, "profile")
    land(small, landing, 4, only={0, 1})
    J.hourly_profile_stream(read_report_stream(spark, landing, max_files_per_trigger=1), out)
    land(small, landing, 4, only={2, 3})
    J.hourly_profile_stream(read_report_stream(spark, landing, max_files_per_trigger=1), out)
    batch = R.hourly_profile(read_table(spark, small, "incident_reports"))
    assert diff(rows_of(J.hourly_profile_result(spark, out)), rows_of(batch)) is None


def test_arrival_lateness_windows(spark, small, landing, scratch):
    from zonelens.functions.timeparts import micros_between, parse_time_flexible
    out = os.path.join(scratch, "late")
    land(small, landing, 3)
    J.arrival_lateness_stream(read_report_stream(spark, landing, max_files_per_trigger=1), out)
    r = read_table(spark, small, "incident_reports")
    t = parse_time_flexible("acci_time")
    want = r.groupBy(F.date_trunc("hour", "received_at").alias("window_start")).agg(
        F.count("*"), F.count_if(micros_between(t, F.col("received_at")) > 86_400_000_000), F.count_if(t.isNull()))
    assert J.arrival_lateness_result(spark, out).count() == want.count() - 1  # the last hour is still open
    J.close_arrival_windows(spark, out)
    assert diff(rows_of(J.arrival_lateness_result(spark, out)), rows_of(want)) is None


def test_restartable_assignment_redoes_a_cut_run(spark, small, scratch):
    reports = read_table(spark, small, "incident_reports")
    feats = read_table(spark, small, "zone_features")
    out = os.path.join(scratch, "incremental")
    assert incremental.zone_all_files(reports, feats, out, files_per_run=50, max_runs=2) == 2
    # A run stopped before its commit: rows written, no marker.
    reports.limit(10).write.parquet(os.path.join(out, "99999999999999999999-cut", "rows"))
    incremental.zone_all_files(reports, feats, out, files_per_run=80)
    assert incremental.zone_next_files(reports, feats, out, 80) == 0
    got = rows_of(incremental.zoned_so_far(spark, out))
    assert diff(got, rows_of(S.assign_zones(reports, feats))) is None


def deliver(spark, table: str, *hours: int) -> None:
    """Add one file with a report that arrived in each of the given hours."""
    from zonelens.sources.tables import INCIDENT_REPORTS
    rows = [("1", "01/03/2024 10:00", None, None, None, None, f"2024-03-01 {h:02d}:30:00", f"{h:02d}") for h in hours]
    frame = spark.createDataFrame(rows, "acci_id string, acci_time string, acci_name string, acci_x double, acci_y double, category string, received_at string, source_file string")
    frame.select(*(frame[f.name].cast(f.dataType).alias(f.name) for f in INCIDENT_REPORTS)).coalesce(1).write.mode("append").parquet(table)


def test_lateness_windows_are_emitted_as_they_close_and_again_when_they_grow(spark, scratch):
    from zonelens.sources.committed import read_all
    table, out = f"{scratch}/incident_reports.parquet", f"{scratch}/late"

    def emitted_after(*hours):
        deliver(spark, table, *hours)
        J.arrival_lateness_stream(read_report_stream(spark, table), out)
        return sorted((r.window_start.hour, r.records) for r in read_all(spark, f"{out}/windows", J.WINDOW_COUNTS).collect())

    assert emitted_after(1) == []
    assert emitted_after(2, 3) == [(1, 1), (2, 1)]
    assert emitted_after(1, 3) == [(1, 1), (1, 2), (2, 1)]
    assert emitted_after(9) == [(1, 1), (1, 2), (2, 1), (3, 2)]
    J.close_arrival_windows(spark, out)
    J.close_arrival_windows(spark, out)
    assert sorted((r.window_start.hour, r.records) for r in J.arrival_lateness_result(spark, out).collect()) == [(1, 2), (2, 1), (3, 2), (9, 1)]


def test_a_batch_that_runs_again_counts_once(spark, scratch):
    table, out = f"{scratch}/incident_reports.parquet", f"{scratch}/stopped"
    deliver(spark, table, 1, 1, 4)
    J.arrival_lateness_stream(read_report_stream(spark, table), out)
    # The same state without the note that the batch has ended, as a stop right before it leaves behind.
    out = shutil.copytree(out, f"{scratch}/restarted", ignore=shutil.ignore_patterns("commits"))
    J.arrival_lateness_stream(read_report_stream(spark, table), out)
    J.close_arrival_windows(spark, out)
    assert sorted((r.window_start.hour, r.records) for r in J.arrival_lateness_result(spark, out).collect()) == [(1, 2), (4, 1)]


def test_a_run_reads_only_the_range_of_its_files(spark, scratch):
    table = f"{scratch}/incident_reports.parquet"
    deliver(spark, table, 1, 2, 2, 5)
    reports = spark.read.parquet(table)
    reports = reports.unionByName(reports.limit(1).withColumn("source_file", F.lit(None).cast("string")))  # belongs to no file
    zones = spark.createDataFrame([(0, "Feature", {"CNAME_E": "A"}, ("Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]"))],
                                  "feature_pos long, feature_type string, properties map<string,string>, geometry struct<type string, coordinates string>")
    assert incremental.zone_all_files(reports, zones, f"{scratch}/zoned", 2) == 2
    assert sorted(r.source_file for r in incremental.zoned_so_far(spark, f"{scratch}/zoned").collect()) == ["01", "02", "02", "05"]


def test_named_stream_queries_read_a_table_of_one_file(spark, small):
    from zonelens.plans import queries
    total = read_table(spark, small, "incident_reports").count()
    assert sum(r.records for r in queries.streaming_arrival_lateness(spark, small).collect()) == total

import datetime as dt

from frames import diff, rows_of
from zonelens.operators import history, quality
from zonelens.operators.panel import STUDY_END, STUDY_START, weekly_counts
from zonelens.operators.spatial import ZoneIndex, assign_zones
from zonelens.sources.tables import read_table


def test_a_revised_panel_equals_one_from_all_reports(spark, small, scratch):
    reports, zones = read_table(spark, small, "incident_reports"), ZoneIndex.build(read_table(spark, small, "zone_features"))

    def afresh(rows):
        return weekly_counts(assign_zones(quality.latest_reports(rows), zones), start=STUDY_START, end=STUDY_END)

    days = [dt.datetime(2024, 6, 1), dt.datetime(2024, 8, 1)]
    parts = [reports.where(reports.received_at < days[0]), reports.where(reports.received_at >= days[1]),
             reports.where((reports.received_at >= days[0]) & (reports.received_at < days[1]))]
    for k, part in enumerate(parts):  # the last two arrive in the wrong order
        history.deliver_reports(part, scratch, str(k))
        revised = history.refresh_panel(spark, scratch, zones)
        if k == 0:
            published = revised
            assert diff(rows_of(revised), rows_of(afresh(part))) is None
    assert diff(rows_of(revised), rows_of(afresh(reports))) is None
    history.deliver_reports(parts[1], scratch, "1")
    assert history.panel_changes(revised, history.refresh_panel(spark, scratch, zones)).count() == 0
    changes = history.panel_changes(published, revised)
    assert changes.where("published_count = 0").count() > 0
    total = changes.selectExpr("sum(revised_count - published_count)").first()[0]
    assert total == revised.selectExpr("sum(accident_count)").first()[0] - published.selectExpr("sum(accident_count)").first()[0]


def test_text_profile(spark):
    rows = spark.createDataFrame([(" a", "1", None), ("a", "-2.5e3", None), (" ", "1.", None), ("", "٣", None), (None, "1", None), ("a", " 7", None)], "`the name` string, n string, x string")
    assert sorted(tuple(r) for r in quality.text_profile(rows).collect()) == [(0, "the name", 6, 1, 2, 1, 4, 0), (1, "n", 6, 0, 0, 1, 5, 3), (2, "x", 6, 6, 0, 0, 0, 0)]
    assert [tuple(r)[2:] for r in quality.text_profile(rows.limit(0)).collect()] == [(0,) * 6] * 3

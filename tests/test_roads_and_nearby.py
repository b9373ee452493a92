import datetime as dt
import math
import random

from pyspark.sql import functions as F

from zonelens.operators import enrich, history, nearby, roads
from zonelens.sources.tables import INCIDENT_REPORTS, ROAD_SEGMENTS, ZONE_POPULATION_YEARLY

KM = 1 / 1024  # degrees; well within reach of a road


def reports(spark, rows):
    """(id, time text, lon, lat[, arrival]) as delivered reports."""
    return spark.createDataFrame([(i, t, "n", lat, lon, None, arrival[0] if arrival else dt.datetime(2024, 1, 1), "f") for i, t, lon, lat, *arrival in rows], INCIDENT_REPORTS)


def distance(x, y, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = 0 if dx == dy == 0 else max(0, min(1, ((x - a[0]) * dx + (y - a[1]) * dy) / (dx * dx + dy * dy)))
    return math.hypot(x - a[0] - t * dx, y - a[1] - t * dy)


def test_nearest_segments_match_brute_force(spark):
    rng = random.Random(4)
    paths = [[(rng.randrange(64) / 512, rng.randrange(64) / 512) for _ in range(rng.randrange(1, 4))] for _ in range(150)]
    segments = [(i, f"r{i}", "street", 100, [{"lon": x, "lat": y} for x, y in p]) for i, p in enumerate(paths)]
    segments += [(900, "a", "main", 5, None), (901, "b", "main", 5, []), (902, "c", "main", 5, [{"lon": 0.0, "lat": 0.0}, {"lon": None, "lat": 0.1}]), (903, "d", "main", 5, [None, None])]
    spots = [(rng.randrange(2048) / 16384, rng.randrange(2048) / 16384) for _ in range(600)] + [(-5.0, 70.0)]
    table = reports(spark, [(str(i), None, x, y) for i, (x, y) in enumerate(spots)] + [("n", None, None, 0.1)])
    for limit in (roads.DEFAULT_BROADCAST_BYTES, 0):
        found = {r.acci_id: r.segment_id for r in roads.nearest_segments(table, spark.createDataFrame(segments, ROAD_SEGMENTS), max_broadcast_bytes=limit).collect()}
        want = {}
        for k, (x, y) in enumerate(spots):
            each = [(min(distance(x, y, a, b) for a, b in zip(p, p[1:])), i) for i, p in enumerate(paths) if len(p) > 1]
            if min(each)[0] <= 1 / 512:
                want[str(k)] = min(i for d, i in each if d < min(each)[0] + 1e-12)
        assert found == want and len(found) > 100


def test_hot_segments(spark):
    def road(i, length, y):
        return i, f"road {i}", "main", length, [{"lon": 0.0, "lat": y}, {"lon": 0.1, "lat": y}]
    # segment 8 lies on segment 3's line; 5 has no length; 6 is long and empty: 8 incidents on 11 km make 0.73 a km
    table = spark.createDataFrame([road(3, 1000, 0.0), road(8, 1000, 0.0), road(4, 2000, 0.1), road(5, 0, 0.2), road(6, 7000, 0.3)], ROAD_SEGMENTS)
    rows = reports(spark, [(None, None, 0.05, KM)] * 6 + [("a", None, 0.05, 0.1), ("b", None, 0.06, 0.1)] + [("c", None, 0.01, 0.2)] * 9 + [("d", None, 0.0, 0.9)])
    assert sorted(tuple(r) for r in roads.segment_hotspots(rows, table).collect()) == [
        (3, "road 3", "main", 6, 6.0, True), (4, "road 4", "main", 2, 1.0, False), (5, "road 5", "main", 9, None, False)]
    assert roads.segment_hotspots(rows.limit(0), table).count() == 0 == roads.segment_hotspots(rows, table.limit(0)).count()


def test_secondary_incidents_match_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for i in range(700):
        busy = i % 2  # half of the incidents share one cell
        x, y = (rng.randrange(64 if busy else 4000) / 16384 for _ in range(2))
        rows.append((f"{i:03d}", f"01/02/2024 {rng.randrange(20)}:{rng.randrange(60)}", x, y))
    rows += [("x", "junk", 0.0, 0.0), ("y", None, 0.0, 0.0), ("z", "01/02/2024 3:00", None, 0.0), ("0a", rows[1][1], *rows[1][2:])]
    timed = [(i, dt.datetime.strptime(t, "%d/%m/%Y %H:%M"), x, y) for i, t, x, y in rows if t and t != "junk" and x is not None]
    want = set()
    for i, t, x, y in timed:
        earlier = [((t - s).total_seconds() / 60, math.hypot(x - u, y - v), j) for j, s, u, v in timed if dt.timedelta() < t - s <= dt.timedelta(hours=2) and math.hypot(x - u, y - v) <= 1 / 128]
        if earlier:
            minutes, far, primary = min(earlier)
            want.add((i, t, primary, minutes, far))
    assert {tuple(r) for r in nearby.secondary_incidents(reports(spark, rows)).collect()} == want and len(want) > 300


def test_limits_of_a_secondary_incident(spark):
    rows = [("a", "01/02/2024 10:00", 0.0, 0.0), ("b", "01/02/2024 12:00", 1 / 128, 0.0), ("c", "01/02/2024 14:01", 1 / 128, 0.0), ("d", "01/02/2024 10:00", 0.0, 0.0),
            ("e", "01/02/2024 12:00", -1 / 128 - 1 / 16384, 0.0)]
    assert [tuple(r)[0:4:2] for r in nearby.secondary_incidents(reports(spark, rows)).collect()] == [("b", "a")]


def test_reporting_completeness(spark):
    def at(day):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    rows = reports(spark, [
        ("a", "02/01/2024 10:00", 0.0, 0.0, at(2)), ("a", "02/01/2024 10:00", 0.0, 0.0, at(2)),
        ("b", "03/01/2024 10:00", 0.0, 0.0, at(7)),  # arrives as the second week begins, so it is known from the third on
        ("c", "04/01/2024 10:00", 0.0, 0.0, at(4)), ("c", "09/01/2024 10:00", 0.0, 0.0, at(15)),  # corrected into the second week
        ("d", "05/01/2024 10:00", 0.0, 0.0, at(5)), ("d", "junk", 0.0, 0.0, at(60)), (None, "05/01/2024 10:00", 0.0, 0.0, at(5))])
    found = {(r.week_index, r.weeks_later): tuple(r)[2:] for r in history.reporting_completeness(rows, "2024-01-01", "2024-01-20", 3).collect()}
    assert found == {
        (1, 1): (at(7), 3, 2, 1.5), (1, 2): (at(14), 4, 2, 2.0), (1, 3): (at(21), 3, 2, 1.5),
        (2, 1): (at(14), 0, 1, 0.0), (2, 2): (at(21), 1, 1, 1.0), (2, 3): (at(28), 1, 1, 1.0),
        (3, 1): (at(21), 0, 0, None), (3, 2): (at(28), 0, 0, None), (3, 3): (at(35), 0, 0, None)}


def test_per_capita_trend(spark):
    rows = [("A", "1/1/2022 1:00"), ("A", "1/1/2022 2:00"), ("A", "2/1/2022 1:00"), ("A", "5/5/2023 1:00"), ("A", "1/1/2024 1:00"), ("B", "3/1/2022 1:00"), ("B", "1/1/2024 1:00"),
            ("Unspecified", "4/1/2022 1:00"), ("A", "junk"), ("A", None)]
    zoned = spark.createDataFrame(rows, "community string, acci_time string")
    people = spark.createDataFrame([(" a", 2022, 1000), ("A", 2023, 500), ("B", 2022, 0), ("b ", 2024, 5), ("B", 2024, 5)], ZONE_POPULATION_YEARLY)
    found = {(r.community, r.year): (r.incidents, r.observed_days, r.population, r.per_thousand, r.change) for r in enrich.per_capita_trend(zoned, people).collect()}
    # 2022 has four dates with incidents, 2023 and 2024 one each
    assert found == {("A", 2022): (3, 4, 1000, 3 * 365 / 4, None), ("A", 2023): (1, 1, 500, 730.0, 730 / (3 * 365 / 4) - 1), ("A", 2024): (1, 1, None, None, None),
                     ("B", 2022): (1, 4, 0, None, None), ("B", 2024): (1, 1, None, None, None)}

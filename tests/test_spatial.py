import json
import math
import random
from collections import Counter

import pytest

from geo import features, points, square
from zonelens.operators import spatial as S
from zonelens.sources import read_table

# Zone P: square (0,0)-(4,4) with a hole (1,1)-(2,2); zone Q: square (3,3)-(6,6), overlapping P.
ZONES = [("P", "16", "Polygon", [square(0, 0, 4, 4), square(1, 1, 2, 2)]), ("Q", "9", "Polygon", [square(3, 3, 6, 6)])]

CASES = [
    ((0.5, 0.5), ["P"]),
    ((0.5, 1.0), ["P"]),
    ((3.5, 3.5), ["P", "Q"]),
    ((4.0, 3.5), ["Q"]),
    ((1.5, 1.5), ["Unspecified"]),
    ((1.0, 1.5), ["Unspecified"]),
    ((0.0, 0.0), ["Unspecified"]),
    ((0.0, 2.0), ["Unspecified"]),
    ((9.0, 9.0), ["Unspecified"]),
    ((None, 1.0), ["Unspecified"]),
]


@pytest.mark.parametrize("cell", [1.0 / 64, 0.5, 1.0, 3.0])
def test_holes_edges_and_overlaps(spark, cell):
    feats = features(spark, ZONES)
    pts = points(spark, [p for p, _ in CASES])
    got = Counter((r["acci_id"], r["community"]) for r in S.assign_zones(pts, feats, cell_size=cell).collect())
    want = Counter((str(i), z) for i, (_, zs) in enumerate(CASES) for z in zs)
    assert got == want


def test_multipolygon_triangle_and_missing_names(spark):
    zones = [
        (None, "1", "MultiPolygon", [[square(0, 0, 1, 2)], [square(2, 0, 3, 2)]]),
        ("T", "1", "Polygon", [[[10, 0], [12, 0], [10, 2], [10, 0]]]),
        ("gone", "1", None, None),
    ]
    feats = features(spark, zones)
    pts = points(spark, [(0.5, 1), (1.5, 1), (2.5, 1), (10.5, 0.5), (11, 1), (11.5, 1.0)])
    got = [(r["acci_id"], r["community"]) for r in S.assign_zones(pts, feats).orderBy("acci_id").collect()]
    assert got == [("0", "Unspecified"), ("1", "Unspecified"), ("2", "Unspecified"), ("3", "T"),
                   ("4", "Unspecified"), ("5", "Unspecified")]
    pairs = S.boundary_counts(pts, feats).collect()
    assert sorted((r["feature_pos"], r["boundary_points"]) for r in pairs) == [(1, 1)]


def _brute(reports, feats):
    def polys(g):
        c = json.loads(g["coordinates"])
        return [c] if g["type"] == "Polygon" else c

    def inside(x, y, part):
        n_cross = 0
        for ring in part:
            for i in range(len(ring)):
                (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % len(ring)]
                cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
                if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return False
                if (y1 > y) != (y2 > y) and (cross > 0) == (y2 > y1):
                    n_cross += 1
        return n_cross % 2 == 1

    def box(ps):
        xs = [v[0] for p in ps for ring in p for v in ring]
        ys = [v[1] for p in ps for ring in p for v in ring]
        return min(xs), min(ys), max(xs), max(ys)

    zones = [(f["properties"].get("CNAME_E"), polys(f["geometry"])) for f in feats if f["geometry"] is not None]
    zones = [(n, ps, box(ps)) for n, ps in zones]
    out = Counter()
    for r in reports:
        lat, lon = r["acci_x"], r["acci_y"]
        names = []
        if lat is not None and lon is not None:
            names = [n if n is not None else "Unspecified" for n, ps, (x0, y0, x1, y1) in zones
                     if x0 <= lon <= x1 and y0 <= lat <= y1 and any(inside(lon, lat, p) for p in ps)]
        for n in names or ["Unspecified"]:
            out[(r["acci_id"], lat, lon, n)] += 1
    return out


def test_matches_brute_force_on_odd_tables(spark, odd):
    reports = read_table(spark, odd, "incident_reports")
    feats = read_table(spark, odd, "zone_features")
    got = Counter((r["acci_id"], r["acci_x"], r["acci_y"], r["community"]) for r in
                  S.assign_zones(reports, feats).select("acci_id", "acci_x", "acci_y", "community").collect())
    assert got == _brute(reports.collect(), feats.collect())


def test_rows_pass_through_and_no_row_is_lost(spark, small):
    reports = read_table(spark, small, "incident_reports")
    zoned = S.assign_zones(reports, read_table(spark, small, "zone_features"))
    assert zoned.columns == reports.columns + ["community"]
    assert zoned.select(*reports.columns).distinct().count() == reports.distinct().count()
    assert zoned.count() >= reports.count()


def test_plan_is_a_broadcast_equi_join_without_python(spark, small):
    reports = read_table(spark, small, "incident_reports")
    zoned = S.assign_zones(reports, read_table(spark, small, "zone_features"))
    plan = zoned._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_large_index_falls_back_to_a_shuffled_join(spark):
    feats = features(spark, ZONES)
    index = S.ZoneIndex.build(feats, max_broadcast_bytes=1)
    assert not index.broadcast
    pts = points(spark, [p for p, _ in CASES])
    got = Counter((r["acci_id"], r["community"]) for r in S.assign_zones(pts, index).collect())
    assert got == Counter((str(i), z) for i, (_, zs) in enumerate(CASES) for z in zs)


def test_overlap_pairs_and_nearest_zone(spark):
    feats = features(spark, ZONES)
    pts = points(spark, [p for p, _ in CASES])
    pairs = [tuple(r) for r in S.overlap_pair_counts(pts, feats).collect()]
    assert pairs == [("P", "Q", 1)]
    outside = S.unzoned_points(pts, feats)
    near = {r["acci_id"]: (r["nearest_community"], r["distance_deg"]) for r in S.nearest_zones(outside, feats).collect()}
    assert near["4"] == ("P", pytest.approx(0.5))
    assert near["5"] == ("P", 0.0)
    assert near["8"] == ("Q", pytest.approx(3 * 2 ** 0.5))
    assert "9" not in near


def test_nearest_zone_equals_measuring_every_edge(spark):
    rng = random.Random(5)
    zones = [("Z%d" % i, None, "Polygon", [square(x, y, x + 0.25, y + 0.5), square(x + 0.125, y + 0.125, x + 0.1875, y + 0.25)])
             for i, (x, y) in enumerate((rng.randrange(-40, 40) / 2, rng.randrange(-40, 40) / 2) for _ in range(60))]
    zones += [("far", None, "Polygon", [square(100, 60, 101, 61)]), zones[0], ("none", None, None, None)]
    spots = [(rng.uniform(-30, 30), rng.uniform(-30, 30)) for _ in range(150)]
    spots += [(zones[0][3][0][0][0], zones[0][3][0][0][1]), (500.0, -500.0), (99.0, 60.5), (0.0, 0.0), (0.0, 0.0), (None, 1.0)]

    def away(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)))
        return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)

    got = {int(r["acci_id"]): r for r in S.nearest_zones(points(spark, spots), features(spark, zones)).collect()}
    assert len(got) == len(spots)
    for i, p in enumerate(spots[:-1]):
        all_zones = [min(away(p, a, b) for ring in z[3] for a, b in zip(ring, ring[1:])) for z in zones if z[3]]
        least = min(all_zones)
        assert got[i]["distance_deg"] == pytest.approx(least, abs=1e-12)
        assert all_zones[got[i]["nearest_feature_pos"]] == pytest.approx(least, abs=1e-12)
    assert got[150]["nearest_feature_pos"] == 0 and got[150]["distance_deg"] == 0
    assert got[len(spots) - 1]["nearest_feature_pos"] is None
    empty = S.nearest_zones(points(spark, spots[:3]), features(spark, zones[-1:])).collect()
    assert [r["distance_deg"] for r in empty] == [None] * 3


def test_grid_counts_use_floor_cells(spark):
    pts = points(spark, [(0.0, 0.0), (0.015625, 0.0), (-0.001, 0.5), (None, 1.0)])
    got = sorted(tuple(r) for r in S.grid_counts(pts).collect())
    assert got == [(-1, 32, 1, -1 / 64, 0.5), (0, 0, 1, 0.0, 0.0), (1, 0, 1, 1 / 64, 0.0)]
